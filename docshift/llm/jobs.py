"""Corpus jobs: each applies one operator to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import copies, embeddings, licences, links, mixing, pii, quality, repeats, toxicity
from docshift.llm.components import saved
from docshift.llm.decontamination import find_test_items
from docshift.llm.jaccard import near_copies
from docshift.session import read_table


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in a 10-word passage of a test item."""
    found = find_test_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), 10, ["doc_id"])
    n_hit = F.size("hit_words").cast("bigint")
    ids = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _held_out(parts: int, part: int):
    """Whether a document's checksum puts it among those whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    rows = saved(quality.with_statistics(docs, ["doc_id"]), "statistics")
    known = labels.where(~_held_out(4, 2)).select("doc_id", "quality")
    model = quality.fit(rows.join(known, "doc_id"))
    held_out = F.coalesce(_held_out(4, 2), F.lit(False))
    return quality.scored(rows, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    known = labels.where(~_held_out(5, 0)).select("doc_id", "toxic")
    model = toxicity.fit(docs, known)
    held_out = F.coalesce(_held_out(5, 0), F.lit(False))
    return toxicity.with_ratio(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share nine tenths of their 3-word shingles."""
    return near_copies(read_table(spark, base, "documents"), size=3, percent=90)


#: Hosts (with all below them) and path prefixes whose verdict is known.
URL_RULES = [
    links.Rule("block", "net", "/"),
    links.Rule("allow", "example.net", "/en/"),
    links.Rule("block", "example.com", "/de/"),
    links.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep each page, by rules and by what its host links to."""
    return links.judge(read_table(spark, base, "pages"), URL_RULES)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return mixing.words_taken(mixing.mix(read_table(spark, base, "documents"), size))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = read_table(spark, base, "documents")
    rows = pii.find_personal_data(docs, pii.fit(docs), ["doc_id"])
    order = F.array(*(F.lit(k) for k in pii.KINDS))
    placed = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s.start, F.array_position(order, s.kind), s.end, s.kind)))
    text = lambda spans: F.array_join(F.transform(placed(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda k: lambda s: s.kind == k
    counts = [F.size(F.filter("found", of_kind(k))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    every = text(F.array_union("found", "added"))
    return rows.select("doc_id", *counts, F.sha2(text("found"), 256).alias("base_sha256"), every.alias("spans"))


def embedding_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of vectors with a cosine of at least 0.9."""
    return embeddings.near_vectors(read_table(spark, base, "embeddings"), 0.9)


def licence_matches(spark: SparkSession, base: str) -> DataFrame:
    """The licence that each document is, and those that its lines grant."""
    return licences.match(read_table(spark, base, "documents"), licences.known(spark))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document once all 200-byte strings that occur twice are gone."""
    rows = repeats.remove_repeats(read_table(spark, base, "documents"), 200)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts, and the document of each that stays."""
    found = copies.exact_copies(read_table(spark, base, "documents"), every_digest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
