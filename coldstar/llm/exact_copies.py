"""Finds documents with equal texts while shuffling only rows that may have a copy.

Pass one puts a digest of every text into a filter that remembers which of its
bits were set once and which again.  Pass two asks the filter: a digest with a
bit that was set only once has no copy and passes straight through; only the
rest are shuffled and compared by their full digests.  Rows of a very frequent
text aren't gathered: the few groups of that size are sent to them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from coldstar.llm.bit_filter import key_filter, may_pass, one_of_each
from coldstar.llm.common import in_small_batches, stored, with_group_values, with_row_key

@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    return pa.array([hashlib.sha256(text.as_buffer()).digest() for text in lowered], pa.binary())


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the id of the row that stays, group size, kept, and the digest in hex.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the one with the largest id stays.  Rows without an
    id stay only when no copy has one; rows that share the largest id all stay.
    """
    digests = stored(in_small_batches(docs).select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    key = F.xxhash64("digest")
    marked = digests.withColumn("repeats", may_pass(key_filter(digests.select(key), least=2), key))
    single = marked.where(~F.col("repeats")).select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    suspects = marked.where("repeats")
    groups = stored(suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = with_group_values(suspects.select("doc_id", "digest"), groups, ["digest"], "group_size")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group with equal texts, the one with the largest id, with all its columns.

    Ids may be missing or shared: every text stays once.
    """
    rows, key = with_row_key(docs)
    groups = exact_copies(rows, key, text_col).where("group_size > 1").select("doc_id", "keep_id")
    return one_of_each(rows, key, groups, id_col, largest=True)
