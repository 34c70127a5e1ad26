"""Licence scan by canonical digest.

Letter case, punctuation, copyright lines and spellings that mean the same are evened
out; then the digest of the whole text is joined with those of known licences.  Single lines are
looked up too, as documents grant a licence in one.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same, each to one of them; between words of canonical text.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "http": "https",
}

#: One-line grants in common use.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them, without copyright lines."""
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\(c\)|©|[0-9]{4})[^\n]*$", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def wordings(text: str) -> list[str]:
    """The text with and without each of the parts marked optional, such as titles and instructions for use."""
    parts = re.split(r"<<(?:begin|end)Optional>>\n", text)
    choices = product(*((part, "") if k % 2 else (part,) for k, part in enumerate(parts)))
    return ["".join(c) for c in choices]


def known(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences that come with the library, in all their wordings.

    A file is named after its licence; what follows an underscore tells several files of one licence apart.
    """
    names = [f for f in files("docshift.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    texts = [(f.name.removesuffix(".txt").split("_")[0], text) for f in names for text in wordings(f.read_text(encoding="utf-8"))]
    return spark.createDataFrame(sorted(texts) + sorted(NOTICES.items()), "licence string, text string")


def match(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """(doc_id, digest, licence, notices), one row per row of ``docs``.

    ``licence`` is the known one whose text the whole document is, else null; ``notices`` has the known ones that single
    lines are, in order of name.  Of two licences with one canonical text the first by name counts.
    Null and empty texts have the digest of the empty text and no licence.
    """
    digests = licences.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"), F.length(canonical(F.col("text"))).alias("size"))
    digests = digests.where("size > 0").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    whole = rows.select("doc_id", "key", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    lines = rows.select("key", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike("(?i)licen[cs]|copyright|public domain"))
    lines = lines.select("key", F.sha2(canonical(F.col("line")), 256).alias("digest")).distinct()
    notices = lines.join(digests, "digest").groupBy("key").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    found = whole.join(digests, "digest", "left").join(notices, "key", "left")
    return found.select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
