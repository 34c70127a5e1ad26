"""Exact copies of texts by progressive refinement.

1. Texts are grouped by their length and a hash of their head; both come from one scan that looks at
   the first characters only.  A text alone in its group has no copy.
2. Only texts of the other groups are read in full.  They are told apart by the SHA-256 of their bytes.

Texts never move.  Which groups are left is a bit table of fixed size that goes to every task; two groups
that share a bit only cause a text to be hashed that needn't be.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.bits import bit_table, may_hold
from docshift.llm.components import saved

HEAD = 64  # characters
BITS = 1 << 24  # of the table of groups: 2 MB


def exact_copies(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest), one row per row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical after lower-casing A-Z; a null text is empty.  Of equal texts the
    largest ``doc_id`` stays; rows that repeat an id stay or go together.  A row without an id never stays if
    another has one.  ``digest`` is the SHA-256 of the lower-cased UTF-8 text, null where no other text
    has the same length and head, unless ``every_digest`` asks for all.
    """
    text = F.coalesce("text", F.lit(""))
    head = F.translate(F.substring(text, 1, HEAD), ascii_uppercase, ascii_lowercase)
    marked = docs.select("doc_id", text.alias("text"), F.xxhash64(F.octet_length(text), head).alias("mark"))
    left = bit_table(marked.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), BITS)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = may_hold(left, batch.column("mark").to_numpy())
            texts = batch.column("text")
            digests = [sha256(texts[k].as_buffer().to_pybytes().lower()).digest() if read else None for k, read in enumerate((shared | every_digest).tolist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(shared)], ["doc_id", "digest", "shared"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(marked.mapInArrow(digest, f"doc_id {key}, digest binary, shared boolean"), "text-digests")
    shared = rows.where("shared")
    groups = shared.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = saved(groups, "equal-texts")
    found = shared.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest"
    )
    alone = rows.where("not shared").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest")
    return found.union(alone).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
