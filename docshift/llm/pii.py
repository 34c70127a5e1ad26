"""Personal data: fixed patterns, completed by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The field then
labels every token that holds a digit or an at sign.  Neighbouring tokens share a
potential, and so do the occurrences of one token wherever they stand in the document
(similar ones too: letter case, punctuation and separators don't count).  Loopy message
passing spreads labels along both, so what a pattern found once is also found where it is
written without the plus sign, split or cut.  Token potentials and both kinds of pair potentials are
learnt from what the patterns find in a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import runs

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
MOST_DIGITS = {2: 19, 3: 15}  # of cards and phone numbers
#: Documents, at most, that the field is trained on.
TRAINING_DOCUMENTS = 20_000
SURE = 0.9  # how likely a label must be to add a span
ROUNDS = 12

_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, leftmost first for each kind, in code points."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and _MAIL_NAME.match(text[start - 1]):
            start -= 1
        if start < at and (m := _MAIL_HOST.match(text, at)):
            found.append((start, 0, m.end()))
            free = m.end()
        # a run of name characters is walked once: what follows an at sign starts a new one
        free = max(free, at + 1)
        at = text.find("@", free)
    if not _MARK.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 3 or len(part.lstrip("0")) == 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least in ((2, _CARD, 12), (3, _PHONE, 9)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m[0] if "0" <= c <= "9")
            if least <= len(digits) <= MOST_DIGITS[kind] and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


class Tokens(NamedTuple):
    spans: list[tuple[int, int]]
    features: list[tuple[str, str]]  # shape, with a mark if a card's check digit is wrong, and the word before
    label: np.ndarray  # what the patterns say; OTHER if nothing
    near: np.ndarray  # pairs of neighbours
    same: np.ndarray  # pairs of consecutive occurrences of one token


def tokens(text: str, found: list[Span]) -> Tokens:
    """The tokens with a digit or an at sign, and the pairs that share a potential."""
    spans, features, place, last, same = [], [], [], {}, []
    before = ""
    for k, m in enumerate(_TOKEN.finditer(text)):
        word = m[0].strip(".,;:()[]<>\"'!?")
        if word and _MARK.search(word):
            start = m.start() + m[0].index(word)
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", word))[:24]
            if _CARD.fullmatch(word) and 12 <= _digits(word) <= MOST_DIGITS[2] and not _luhn(re.sub(r"[^0-9]", "", word)):
                shape += " wrong"
            key = re.sub(r"[\W_]+", "", word).lower()
            if len(key) > 3:
                if key in last:
                    same.append((last[key], len(spans)))
                last[key] = len(spans)
            spans.append((start, start + len(word)))
            features.append((shape, before[:24]))
            place.append(k)
        before = word.lower()
    label = np.full(len(spans), OTHER)
    k = 0
    for start, kind, end in found:
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        i = k
        while i < len(spans) and spans[i][0] < end:
            label[i] = min(label[i], kind)
            i += 1
    near = [(i, i + 1) for i in range(len(place) - 1) if place[i + 1] == place[i] + 1]
    return Tokens(spans, features, label, np.array(near, int).reshape(-1, 2), np.array(same, int).reshape(-1, 2))


class Field(NamedTuple):
    shape: dict[str, np.ndarray]  # log potentials of the labels
    before: dict[str, np.ndarray]
    prior: np.ndarray
    near: np.ndarray  # log potentials of label pairs
    same: np.ndarray

    def likely(self, t: Tokens) -> np.ndarray:
        """Probability of every label of every token, the patterns' own labels given."""
        none = np.zeros(OTHER + 1)
        own = np.array([self.prior + self.shape.get(s, none) + self.before.get(b, none) for s, b in t.features])
        fixed = t.label < OTHER
        own[fixed] = -30.0
        own[fixed, t.label[fixed]] = 0
        pairs = np.concatenate([t.near, t.same])
        table = np.concatenate([np.repeat(self.near[None], len(t.near), 0), np.repeat(self.same[None], len(t.same), 0)])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        table = np.concatenate([table, table.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + table, axis=1)
            new -= new.max(1, keepdims=True)
            change, sent = np.abs(new - sent).max(initial=0), (new + sent) / 2
            if change < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def fit(docs: DataFrame) -> Field:
    """A field trained on at most ``TRAINING_DOCUMENTS`` of the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in (t for part, _, _ in runs(batch) for t in part.column("text").to_pylist()):
                t = tokens(text, pattern_spans(text))
                for (shape, before), label in zip(t.features, t.label, strict=True):
                    seen.update((("shape", shape, int(label)), ("before", before, int(label))))
                for kind, pairs in (("near", t.near), ("same", t.same)):
                    seen.update((kind, str(t.label[i]), int(t.label[j])) for i, j in pairs)
            kind, value, label = zip(*seen, strict=True) if seen else ((), (), ())
            columns = [pa.array(kind, pa.string()), pa.array(value, pa.string()), pa.array(label, pa.int32()), pa.array(list(seen.values()), pa.int64())]
            yield pa.record_batch(columns, ["kind", "value", "label", "n"])

    texts = docs.where("text is not null").select("text")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, texts.count()))
    rows = texts.sample(share, seed=11).limit(TRAINING_DOCUMENTS).mapInArrow(count, "kind string, value string, label int, n bigint")
    seen = {"shape": {}, "before": {}, "near": {}, "same": {}}
    for r in rows.groupBy("kind", "value", "label").agg(F.sum("n").alias("n")).where("kind in ('near', 'same') or n > 2").collect():
        seen[r.kind].setdefault(r.value, np.zeros(OTHER + 1))[r.label] = r.n
    total = sum(seen["shape"].values(), np.ones(OTHER + 1))
    prior = np.log(total / total.sum())
    odds = lambda n: np.log((n + total / total.sum()) / (n.sum() + 1)) - prior
    pair = lambda kind: np.stack([odds(seen[kind].get(str(k), np.zeros(OTHER + 1))) for k in range(OTHER + 1)])
    return Field({s: odds(n) for s, n in seen["shape"].items()}, {b: odds(n) for b, n in seen["before"].items()}, prior, pair("near"), pair("same"))


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and what the field adds to it in any text with a token that they leave unlabelled."""
    found = pattern_spans(text)
    if not _MARK.search(text):
        return found, []
    t = tokens(text, found)
    if not (t.label == OTHER).any():
        return found, []
    likely = field.likely(t)
    label = likely.argmax(1)
    new = (t.label == OTHER) & (label < OTHER) & (likely.max(1) >= SURE)
    return found, _joined(text, [(t.spans[k][0], int(label[k]), t.spans[k][1]) for k in np.flatnonzero(new)])


def _joined(text: str, spans: list[Span]) -> list[Span]:
    """Neighbouring parts of one card or phone number as one span, as far as its digits go."""
    out = []
    for start, kind, end in spans:
        if out and kind == out[-1][1] and kind in MOST_DIGITS and text[start] != "+":
            first, _, last = out[-1]
            if not re.search(r"\w", text[last:start]) and _digits(text[first:end]) <= MOST_DIGITS[kind]:
                out[-1] = first, kind, end
                continue
        out.append((start, kind, end))
    return out


def find_personal_data(docs: DataFrame, field: Field, columns: list[str], mask: bool = False) -> DataFrame:
    """The named columns with ``found`` and ``added``: arrays of (start, kind, end), in code points, end exclusive.

    With ``mask``, ``text`` comes back too, each span replaced by its kind in angle brackets.  A null text
    has no spans and stays null.
    """
    span = "array<struct<start:int,kind:string,end:int>>"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    named = lambda lists: pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans] for spans in lists], spans_type)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a run at a time: texts as Python strings, beside those with their spans replaced, take several times their room
        for part in (part for batch in batches for part, _, _ in runs(batch, "_text")):
            texts = part.column("_text").to_pylist()
            both = [all_spans(t or "", field) for t in texts]
            out = {k: part.column(k) for k in keys}
            if mask:
                out["_masked"] = pa.array([t and masked(t, f + a) for t, (f, a) in zip(texts, both, strict=True)], pa.string())
            yield pa.RecordBatch.from_pydict(out | {"found": named(f for f, _ in both), "added": named(a for _, a in both)})

    keys = [f"_c{k}" for k in range(len(columns))]
    source = docs.select(*(F.col(f"`{c}`").alias(k) for c, k in zip(columns, keys, strict=True)), F.col("text").alias("_text"))
    kept = "".join(f"{k} {source.schema[k].dataType.simpleString()}, " for k in keys) + "_masked string, " * mask
    found = source.mapInArrow(find, f"{kept}found {span}, added {span}")
    return found.select(*(F.col(k).alias(c) for c, k in zip(columns, keys, strict=True)), *([F.col("_masked").alias("text")] if mask else []), "found", "added")


def masked(text: str, spans: list[Span]) -> str:
    """The text with its spans replaced; of overlapping ones the first, and the longest of those."""
    out, at = [], 0
    for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]
