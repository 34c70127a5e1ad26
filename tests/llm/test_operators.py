"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docshift.llm import decontamination, embeddings, licences, links, mixing, pii, quality, repeats, toxicity
from docshift.llm.bits import bit_table, may_hold
from docshift.llm.components import components, saved
from docshift.llm.decontamination import find_test_items
from docshift.llm.jaccard import near_copies
from docshift.llm.suffixes import suffix_array
from docshift.llm.text import RUN_BYTES


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def _words(rng, n, kinds=5000):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_saved_tables_and_bit_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = saved(counts, "counts")
    assert may_hold(bit_table(counts.select("k"), 1 << 12), np.arange(7)).all()
    end = time.monotonic() + 5  # files go in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert sorted(table.collect()) == sorted(counts.collect())  # what was saved can be computed again


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    pairs = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(100, 101), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    expected = {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)}
    assert {r.node: r.component for r in found.collect()} == expected
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "one two", "one  two", "x" * 5000]
    for _ in range(6):
        base = _words(rng, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 80)) for _ in range(20)]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    low[i] = min(low[i], low[j])
    found = near_copies(_table(spark, texts), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), low[k]) for k, s in enumerate(sets)}


def _assert_repeats(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for k, d in enumerate(data):
        for i in range(len(d) - 199):
            seen.setdefault(d[i : i + 200], []).append((k, i))
    gone = [set() for _ in data]
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                gone[k].update(range(i, i + 200))
    found = {r.doc_id: r for r in repeats.remove_repeats(_table(spark, texts)).collect()}
    for k, d in enumerate(data):
        assert bytes(found[k].kept) == bytes(b for i, b in enumerate(d) if i not in gone[k])
        assert (found[k].n_removed, found[k].n_spans) == (len(gone[k]), sum(i - 1 not in gone[k] for i in gone[k]))


def test_repeats_equal_all_strings(spark):
    rng = random.Random(5)
    shared = " ".join(_words(rng, 60))
    texts = [None, "", "short", "é" * 300, "ab" * 200, shared, f"start {shared} end", f"é{shared[:250]}é"]
    texts += [" ".join(_words(rng, 90)) for _ in range(5)]
    _assert_repeats(spark, texts)


@pytest.mark.parametrize("line", [150, 199])
def test_repeats_around_a_line_that_most_texts_share(spark, monkeypatch, line):
    monkeypatch.setattr(repeats, "GROUP", 6)
    sizes = []
    grown = repeats.parted

    def watched(pieces, length):
        parts = grown(pieces, length)
        sizes.extend(r["count"] for r in parts.select("part", "kind").distinct().groupBy("part").count().collect())
        return parts

    monkeypatch.setattr(repeats, "parted", watched)
    rng = random.Random(line)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(line))
    ends = [" ".join(_words(rng, 30)) for _ in range(8)]
    texts = [f"{' '.join(_words(rng, 30))}{shared}{' '.join(_words(rng, 30))}" for _ in range(30)]
    texts += [f"{rng.choice(ends)}{shared}{rng.choice(ends)}" for _ in range(12)]
    _assert_repeats(spark, texts + texts[:2])
    assert sizes and max(sizes) <= 6


def test_test_items_in_documents(spark):
    item = "a b c d e f g h i j k"
    docs = _table(spark, [None, "", "x A b, c d e f g h i j y", "two words here", item + " " + item, "a b c d e f g h i"])
    items = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (2, "two words"), (4, item)], "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in find_test_items(docs.withColumn("n_words", F.lit(0)), items).collect()}
    assert found == {0: (0, [], []), 1: (0, [], []), 2: (12, [*range(1, 11)], [1, 4]), 3: (3, [0, 1], [2]), 4: (22, [*range(22)], [1, 4]), 5: (9, [], [])}


def test_each_scan_for_test_items_runs_alone(spark, monkeypatch):
    docs = _table(spark, [f"some words and w{k} w{k + 1}" for k in range(12)] + [None])
    items = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(0, 12, 2)], "item_id bigint, text string")
    once = find_test_items(docs, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "SCAN_WORDS", 8)
    found = find_test_items(docs, items)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert found.orderBy("doc_id").collect() == once and sum(len(r.hit_items) for r in once) == 6


def test_patterns_and_consistent_labels(spark):
    # made-up personal data
    text = "mail a.b@c-d.org, card 4111 1111 1111 1111, ip 1.2.3.255 not 1.2.3.256; call +1 (555) 010-9999"
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.pattern_spans(text)] == [
        ("email", "a.b@c-d.org"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "1.2.3.255"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert pii.pattern_spans("a" * 200_000 + "@") == []
    docs = _table(spark, [None, "", text, "nothing here"] + ["reach +15550109999 or again 15550109999 now"] * 3)
    found = pii.find_personal_data(docs, pii.fit(docs), ["doc_id"], mask=True).orderBy("doc_id").collect()
    assert [r.text for r in found[:2]] == [None, ""] and found[3].text == "nothing here"
    assert found[2].text.startswith("mail <email>, card <card>, ip <ip> not")


def test_personal_data_is_masked_a_run_of_texts_at_a_time(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "call"), ((1 << 60) + 1, "mail a@b.org")], "doc_id bigint, text string")  # made-up address
    used, whole = [], type(docs).mapInArrow
    field = pii.fit(docs)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, f, schema: used.append(f) or whole(self, f, schema))
    found = pii.find_personal_data(docs, field, ["doc_id"], mask=True)
    assert {(r.doc_id, r.text) for r in found.collect()} == {(None, "call"), ((1 << 60) + 1, "mail <email>")}
    texts = [f"{'word ' * 1000}a@b.org"] * 1000
    parts = list(used[0](iter([pa.record_batch([pa.array(range(1000)), pa.array(texts)], ["_c0", "_text"])])))
    assert sum(p.num_rows for p in parts) == 1000 and max(p.nbytes for p in parts) < 2 * RUN_BYTES


def test_field_judges_texts_without_repeats_or_pattern_matches(spark):
    # made-up phone numbers; the digits that follow the last two hide them from the pattern
    known = [f"call +1 (555) 010-{k} now, room {k % 7}" for k in range(1000, 1060)]
    hidden = ["call +1 (555) 010-9999 10.20.30.40", "call +1 (555) 010-9999 0000000"]
    field = pii.fit(_table(spark, known))
    for text in hidden:
        found, added = pii.all_spans(text, field)
        assert all(pii.KINDS[k] != "phone" for _, k, _ in found)
        assert (5, pii.KINDS.index("phone"), 22) in added
    assert pii.all_spans("room 5", field) == ([], [])


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(7)
    rows = [(k, ["a", "b", None][k % 3], rng.randrange(0, 900)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    first, second = (sorted(mixing.words_taken(mixing.mix(docs, F.col("size"), block=16)).collect()) for _ in range(2))
    assert first == second and len(first) == 300
    assert all(r.taken <= 3 * r["size"] for r in first)
    total = {t: sum(r.taken for r in first if r.target == t) for t in {r.target for r in first}}
    assert all(abs(taken - target) <= 48 for target, taken in total.items())


def test_permutation_is_one():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    x = np.concatenate([base + rng.normal(0, 0.12, base.shape) for _ in range(5)] + [base])
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 0.9).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    assert sum(r.n_links for r in found.values()) >= 0.9 * near.sum() and all(found[k].n_links <= near[k].sum() for k in range(len(x)))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 904))


def test_vectors_of_every_length_and_their_copies(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", 8)
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(4)
    rows = [[1.0], [2.0], [-1.0], [1.0], [0.5, float("inf")], [None, 1.0], []]
    for size in (3, 8):
        base = rng.standard_normal((12, size))
        rows += [v.tolist() for v in np.concatenate([base, base, base + rng.normal(0, 0.05, base.shape), *[base[:1]] * 40])]
    low, n = list(range(len(rows))), [0] * len(rows)
    usable = lambda v: len(v) > 0 and None not in v and np.isfinite(v).all()
    pairs = [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i != j and len(a) == len(b) and usable(a) and usable(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)]
    for i, _ in pairs:
        n[i] += 1
    for _ in rows:
        for i, j in pairs:
            low[i] = min(low[i], low[j])
    found = embeddings.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>"), 0.9).collect()
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found) >= 0.99 * sum(n) and all(r.n_links <= n[r.vec_id] for r in found)
    assert sum(r.component_id == low[r.vec_id] and r.kept == (low[r.vec_id] == r.vec_id) for r in found) >= 0.97 * len(rows)
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>"), 0.9).count() == 0


def test_number_of_visits_counts_nearer_cells():
    rng = np.random.default_rng(6)
    x, y = rng.standard_normal((2, 50, 6))
    grid = embeddings.Grid((rng.standard_normal((7, 3)), rng.standard_normal((7, 3))), 1)
    assert grid.rank(x, y).tolist() == ((grid.nearest(x, 49) == grid.nearest(y, 1)).argmax(1) + 1).tolist()


def test_url_parts_rules_and_graph(spark):
    rules = [links.Rule("block", "bad.net", "/"), links.Rule("allow", "good.org", "/"), links.Rule("allow", "bad.net", "/ok/")]
    pages = [
        (1, "http://A.bad.net/ok/x?q", ""),
        (2, "http://bad.net/y", ""),
        (3, "http://friend.com/", '<a href="http://bad.net/1">x</a>'),
        (4, "https://good.org/", '<a href="//cited.com/">x</a>'),
        (5, "http://cited.com#a", None),
        (6, None, None),
        (7, "nothing", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in links.judge(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()}
    assert found[1] == ("a.bad.net", "/ok/x", "bad.net/ok/", "allow") and found[2][3] == "block"
    assert found[3] == ("friend.com", "/", None, "block") and found[5] == ("cited.com", "", None, "allow")
    assert found[6] == found[7] == ("", "", None, "allow")


def test_distrust_fades_along_a_chain_of_links(spark):
    pages = [(0, "http://bad.net/", "")] + [(k, f"http://h{k}.com/", f'<a href="http://{f"h{k - 1}.com" if k > 1 else "bad.net"}/">x</a>') for k in range(1, 15)]
    found = links.judge(spark.createDataFrame(pages, "page_id int, url string, html string"), [links.Rule("block", "bad.net", "/")]).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0, 1, 2, 3, 4}
    assert all(abs(r.distrust - 0.15 * 0.85**r.page_id) < 1e-4 for r in found)


def test_licences_by_canonical_text(spark):
    known = licences.known(spark)
    mit = known.where("licence = 'MIT'").orderBy(F.desc(F.length("text"))).first().text
    docs = _table(spark, [mit.upper().replace("MIT LICENSE", "MIT Licence\n\nCopyright (c) 2020 Someone"), "text\nreleased under the MIT licence\nmore", None, ""])
    found = {r.doc_id: (r.licence, r.notices) for r in licences.match(docs, known).collect()}
    assert found == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_whole_licences_with_and_without_title(spark):
    known = licences.known(spark)
    longest = {r.licence: r.text for r in known.groupBy("licence").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"} <= set(longest)
    begins = {"MIT": "Permission is", "BSD-3-Clause": "Redistribution and", "Apache-2.0": "TERMS AND CONDITIONS FOR", "MPL-2.0": "1. Definitions", "GPL-3.0": "Everyone is permitted"}
    texts = [t for name, begin in begins.items() for t in (longest[name], longest[name][longest[name].index(begin) :])]
    found = {r.doc_id: r.licence for r in licences.match(_table(spark, texts), known).collect()}
    assert [found[k] for k in range(len(texts))] == [name for name in begins for _ in range(2)]


@pytest.mark.parametrize("column", ["quality", "toxic"])
def test_held_out_labels(spark, data_dir, column):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    train, test = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    if column == "quality":
        rows = quality.with_statistics(docs, ["doc_id"])
        scores = quality.scored(rows, quality.fit(rows.join(train, "doc_id")), ["doc_id"])
    else:
        scores = toxicity.with_ratio(docs, toxicity.fit(docs, train), ["doc_id"])
    right = scores.join(test, "doc_id").agg(F.avg(((F.col("score") >= 0.5) == (F.col(column) == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark):
    none = _table(spark, ["x"]).where("doc_id < 0")
    assert near_copies(none).count() == repeats.remove_repeats(none).count() == 0
    assert mixing.words_taken(mixing.mix(none.withColumn("source", F.lit("a")), F.length("text"))).count() == 0
    assert find_test_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    model = toxicity.fit(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.with_ratio(_table(spark, ["a b", None]), model, ["doc_id"]).count() == 2
