"""Toxicity by two Kneser-Ney bigram models, one per class.

``p(w | v)`` of a class is its discounted count of the pair, backed off to its discounted count of
``w``, backed off to how many different words precede ``w`` in both classes together.
Words seen fewer than ``LEAST_COUNT`` times, or after few different words (as in copies of one text), are one
word to both models, and pairs as rare are left to the backoff: only shared counts speak for them.  A text's raw score is the
mean log-likelihood ratio of its words; of each ratio only what goes beyond a factor of two and
beyond chance counts, as the rest tells what the labelled texts are about rather than their tone.

The models are Spark tables that grow with the corpus.  What an expression tells is one row of ``evidence``; texts
send only the expressions that a bit table of fixed size says may be there, and meet their values in a join.
Words are told apart by 32 bits of their hash, which keeps pairs small: of ten million known words, one in 400
shares its counts with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from docshift.llm.bits import bit_table, may_hold
from docshift.llm.calibration import Logistic, fit_logistic
from docshift.llm.components import saved
from docshift.llm.text import ALPHANUMERIC, lists, mix, runs, words

LEAST_COUNT = 5
#: Of 64 hashed kinds of preceding word, how many a known word or pair must follow.
LEAST_CONTEXTS = 4
DISCOUNT = 0.75
MARGIN = float(np.log(2))
#: Labelled texts, at most, on which the curve from ratios to probabilities is fitted.
CALIBRATION_ROWS = 20_000
BITS = 1 << 26  # of each bit table: 8 MB
RUNS = 16  # runs of text whose pairs are counted together
CLASSES = "toxic", "plain"
_LOW = (1 << 32) - 1


class ToxicityModel(NamedTuple):
    known: np.ndarray  # bit table of the words that are not one with all others
    evidence: DataFrame  # (key, value): what each pair, word (0 before it) and word before others (0 after it) adds to the log ratio
    telling: np.ndarray  # bit table of its keys
    scale: Logistic


def _beyond_chance(ratio: Column, expected: Column) -> Column:
    """Log ratios less the margin and three standard errors of a count that small."""
    return F.signum(ratio) * F.greatest(F.abs(ratio) - MARGIN - 3 / F.sqrt(expected + 1), F.lit(0.0))


def _spread(ratio: np.ndarray) -> np.ndarray:
    """Brings texts with one toxic word in hundreds and texts of little else into one range."""
    return np.sign(ratio) * np.log1p(100 * np.abs(ratio))


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << 32) | (word & _LOW)


def _folded(key):
    """The bits of both words of a key, array or column, where a bit table looks."""
    return key ^ (key >> 32) if isinstance(key, np.ndarray) else key.bitwiseXOR(F.shiftright(key, 32))


def _pairs(data: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word before, word) of every word as 32-bit numbers; other words, and what is before a text, are 0."""
    found = words(data, bounds, ALPHANUMERIC)
    word = found.hash.view(np.int64)
    word = np.where(may_hold(known, word), word >> 32, 0)
    before = np.roll(word, 1)
    before[np.flatnonzero(np.diff(found.row, prepend=-1))] = 0
    return found.row, before, word


def _contexts(which: np.ndarray, before: np.ndarray, n: int) -> np.ndarray:
    """Per expression, a bit for each of 64 kinds of word before it."""
    bits = np.zeros(n, np.uint64)
    np.bitwise_or.at(bits, which, np.uint64(1) << (mix(before) & np.uint64(63)))
    return bits.view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in runs(batch):
            found = words(data, bounds, ALPHANUMERIC).hash
            key, which = np.unique(found, return_inverse=True)
            columns = key.view(np.int64), np.bincount(which, minlength=len(key)), _contexts(which, np.roll(found, 1), len(key))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["key", "n", "contexts"])


def _count_pairs(known: np.ndarray, tables: list[np.ndarray] | None = None):
    """Counts pairs of texts by their column ``toxic``, or those of texts whose ``mark`` is in one of the label tables only."""

    def counted(parts: list) -> pa.RecordBatch:
        pair, earlier, toxic = (np.concatenate(c) for c in zip(*parts, strict=True))
        key, which = np.unique(pair, return_inverse=True)
        counts = [np.bincount(which[m], minlength=len(key)) for m in (toxic, ~toxic)]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (key, *counts, _contexts(which, earlier, len(key)))], ["key", *CLASSES, "contexts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            if tables:
                unlabelled, plain, toxic = (may_hold(t, batch.column("mark").to_numpy()) for t in tables)
                batch = pa.record_batch([batch.column("text"), pa.array(toxic.astype(np.int32))], ["text", "toxic"])
                batch = batch.filter(pa.array(~unlabelled & (plain != toxic)))
            for part, data, bounds in runs(batch):
                row, v, w = _pairs(data, bounds, known)
                parts.append((_key(v, w), np.roll(v, 1).view(np.uint64), part.column("toxic").to_numpy(zero_copy_only=False)[row] == 1))
                if len(parts) == RUNS:
                    yield counted(parts)
                    parts = []
        if parts:
            yield counted(parts)

    return count


def _label_tables(docs: DataFrame, labels: DataFrame) -> list[np.ndarray]:
    """Bit tables of the documents without label, labelled plain, and labelled toxic; those with several labels are in the last two.

    Every document is in one at least, so one that is in a single table belongs there.
    """
    own = labels.groupBy("doc_id").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high"), F.count("*").alias("n"))
    known = docs.select("doc_id").join(own, "doc_id", "left").select(F.xxhash64("doc_id").alias("mark"), "low", "high", "n")
    known = saved(known, "label-marks")
    return [bit_table(known.where(kind).select("mark"), BITS) for kind in ("n is null", "low = 0 or n > 1", "high = 1 or n > 1")]


def _pair_counts(docs: DataFrame, labels: DataFrame, known: np.ndarray) -> DataFrame:
    """(v, w, toxic, plain, diverse) of every pair of words in labelled texts.

    Texts are counted where they lie.  Only those whose label the tables leave open move to their labels.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    tables = _label_tables(docs, labels)

    def left_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unlabelled, plain, toxic = (may_hold(t, batch.column("mark").to_numpy()) for t in tables)
            yield batch.select(["doc_id", "text"]).filter(pa.array((plain & toxic) | (unlabelled & (plain | toxic))))

    texts = docs.select("doc_id", "text")
    marked = texts.withColumn("mark", F.xxhash64("doc_id"))
    # labels may be as many as documents: both sides are sorted, whatever their size
    moved = marked.mapInArrow(left_open, texts.schema).join(labels.hint("merge"), "doc_id").select("text", "toxic")
    columns = "key bigint, toxic bigint, plain bigint, contexts bigint"
    seen = marked.select("mark", "text").mapInArrow(_count_pairs(known, tables), columns).union(moved.mapInArrow(_count_pairs(known), columns))
    seen = seen.groupBy("key").agg(*(F.sum(c).alias(c) for c in CLASSES), (F.bit_count(F.bit_or("contexts")) >= LEAST_CONTEXTS).alias("diverse"))
    # most pairs are seen once; words stored one by one take the few bits of a dictionary
    v, w = F.shiftright("key", 32).cast("int"), F.shiftright(F.shiftleft("key", 32), 32).cast("int")
    return saved(seen.select(v.alias("v"), w.alias("w"), *CLASSES, "diverse"), "pair-counts")


def _evidence(seen: DataFrame, counts: DataFrame) -> DataFrame:
    """(key, value) of all expressions that tell something, from counted pairs (v, w, toxic, plain, diverse) and known words (w)."""
    seen = seen.withColumns({"v": F.col("v").cast("bigint"), "w": F.col("w").cast("bigint")})
    seen = seen.withColumn("key", F.shiftleft("v", 32).bitwiseOR(F.col("w").bitwiseAND(F.lit(_LOW))))
    by_word = saved(seen.groupBy("w").agg(*(F.sum(c).alias(c) for c in CLASSES), F.count("*").alias("leaders")), "counts-by-word")
    over = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    total = by_word.agg(*(F.sum(c).alias(c) for c in CLASSES), *(F.sum(over(c)).alias(f"{c}_taken") for c in CLASSES), (F.sum("leaders") + F.count("*")).alias("leaders")).first()
    size = {c: max(total[c] or 0, 1) for c in CLASSES}
    rarer = min(size.values()) / sum(size.values())
    shared = (F.col("leaders") + 1) / (total["leaders"] or 1)
    lower = {f"{c}_lower": over(c) / size[c] + (1 - (total[f"{c}_taken"] or 0) / size[c]) * shared for c in CLASSES}
    both = F.col("toxic") + F.col("plain")
    alone = _beyond_chance(F.log(F.col("toxic_lower") / F.col("plain_lower")), both * rarer)
    by_word = by_word.where("w <> 0").join(counts, "w", "left_semi").withColumns(lower)
    by_word = saved(by_word.select("w", *lower, alone.alias("alone")), "words-alone")

    after = seen.groupBy("v").agg(*(F.sum(c).alias(f"{c}_after") for c in CLASSES))
    kept = seen.where((both >= LEAST_COUNT) & F.col("diverse")).where("v <> 0 and w <> 0").join(after, "v")
    kept = saved(kept.withColumns({f"{c}_taken": over(c) / F.greatest(F.col(f"{c}_after"), F.lit(1)) for c in CLASSES}), "known-pairs")
    # what pairs too rare to keep would take stays with the backoff, alike for both classes
    before = after.join(kept.groupBy("v").agg(*(F.sum(f"{c}_taken").alias(f"{c}_taken") for c in CLASSES)), "v", "left")
    rest = {f"{c}_rest": F.greatest(1 - F.coalesce(f"{c}_taken", F.lit(0.0)), DISCOUNT / (F.col(f"{c}_after") + 1)) for c in CLASSES}
    backoff = _beyond_chance(F.log(F.col("toxic_rest") / F.col("plain_rest")), (F.col("toxic_after") + F.col("plain_after")) * rarer)
    before = saved(before.withColumns(rest).select("v", *rest, backoff.alias("backoff")), "words-before")

    p = [F.col(f"{c}_taken") + F.col(f"{c}_rest") * F.col(f"{c}_lower") for c in CLASSES]
    ratio = _beyond_chance(F.log(p[0] / p[1]), both * rarer)
    pairs = kept.join(before, "v").join(by_word, "w")
    pairs = pairs.select("key", (ratio - F.col("backoff") - F.col("alone")).alias("value"))
    alone = by_word.select(F.col("w").bitwiseAND(F.lit(_LOW)), "alone")
    return saved(pairs.union(alone).union(before.select(F.shiftleft("v", 32), "backoff")).where("value <> 0"), "evidence")


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from all texts (``doc_id``, ``text``) and some labels (``doc_id``, ``toxic``: 0 or 1, others are ignored).

    Which words are known comes from all texts, what they tell from the labelled ones.  Null and empty texts add
    nothing; repeated rows count again.  Without labels of both classes every text scores by the prior.
    """
    counts = docs.select("text").mapInArrow(_count_words, "key bigint, n bigint, contexts bigint")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n"), F.bit_or("contexts").alias("contexts"))
    counts = saved(counts.where((F.col("n") >= LEAST_COUNT) & (F.bit_count("contexts") >= LEAST_CONTEXTS)).select("key"), "known-words")
    known = bit_table(counts, BITS)
    evidence = _evidence(_pair_counts(docs, labels, known), counts.select(F.shiftright("key", 32).alias("w")))
    model = ToxicityModel(known, evidence, bit_table(evidence.select(_folded(F.col("key"))), BITS), Logistic(1.0, 0.0))

    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = usable.sample(min(1.0, CALIBRATION_ROWS / max(usable.count(), 1)), seed=7).limit(CALIBRATION_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    points = with_ratio(texts, model, ["toxic"]).select("toxic", "ratio").toPandas()
    return model._replace(scale=fit_logistic(_spread(points["ratio"].to_numpy(float)), points["toxic"].to_numpy(float)))


def with_ratio(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """The named columns with ``ratio`` (mean log-likelihood ratio) and ``score`` (probability) of ``text``.

    Null and empty texts score by the prior.
    """
    known, telling = model.known, model.telling

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in runs(batch):
                row, v, w = _pairs(data, bounds, known)
                whole = (v != 0) & (w != 0)
                key = np.concatenate([w[w != 0] & _LOW, v << 32, _key(v, w)[whole]])
                of = np.concatenate([row[w != 0], row, row[whole]])
                may = may_hold(telling, _folded(key))
                key, of = key[may], of[may]
                order = np.lexsort((key, of))
                key, of = key[order], of[order]
                first = np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(of, prepend=-1) != 0))
                times = np.diff(np.append(first, len(key)))
                found = [lists(x, of[first], part.num_rows) for x in (key[first], times)]
                yield pa.record_batch([part.column("own"), pa.array(np.bincount(row, minlength=part.num_rows)), *found], ["own", "n", "keys", "times"])

    source = docs.select(F.struct(*columns).alias("own"), "text")
    schema = StructType([source.schema["own"]]).add("n", LongType()).add("keys", ArrayType(LongType())).add("times", ArrayType(LongType()))
    found = saved(source.mapInArrow(find, schema).withColumn("id", F.monotonically_increasing_id()), "telling-expressions")
    each = found.select("id", F.explode(F.arrays_zip("keys", "times")).alias("x")).select("id", F.col("x.keys").alias("key"), "x.times")
    sums = each.join(model.evidence, "key").groupBy("id").agg(F.sum(F.col("value") * F.col("times")).alias("sum"))
    ratio = F.coalesce("sum", F.lit(0.0)) / F.greatest("n", F.lit(1))
    rated = found.select("id", "own", "n").join(sums, "id", "left").select("own", ratio.alias("ratio"))
    height = model.scale.slope * F.signum("ratio") * F.log1p(100 * F.abs("ratio")) + model.scale.offset
    return rated.select("own.*", "ratio", (1 / (1 + F.exp(-F.greatest(F.least(height, F.lit(40.0)), F.lit(-40.0))))).alias("score"))
