"""Turns the raw ``documents`` table into training tokens, one stage after the other.

Every stage is a function of a session, the documents that its predecessor
kept, and the folder of the tables.  ``run`` writes each stage's result to the
shared scratch folder and reads it back for the next, so a lost executor never
sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldstar.llm import exact_copies, leaks, near_copies, pieces, quality
from coldstar.llm.common import read_table, stored
from coldstar.llm.jobs import piece_model


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't call junk."""
    return quality.drop_junk(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal texts."""
    return near_copies.drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document as SentencePiece ids."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality classifier", keep_prose),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", keep_unleaked),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
