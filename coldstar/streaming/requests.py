"""Bias-baseline scores for final requests arriving on a stream.

The static side (global mean, user and business biases) is computed once and
written to a table, so micro-batches join against a small materialised table
instead of recomputing it.  Answers are keyed by the whole request (review
id, user, business); a review id that arrives with two different pairs keeps
its smallest pair when the answers are read, so the result does not depend
on arrival order or batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldstar.functions import columns as C
from coldstar.operators import baselines, prepare
from coldstar.sources import schemas
from coldstar.sources.tables import Tables
from coldstar.streaming import batches

ANSWER = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


def static_biases(t: Tables, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(mu, user biases, business biases), each written once under ``work_dir``."""
    mu = baselines.global_mean(t.rated_reviews())
    mu = batches.materialize(mu, os.path.join(work_dir, "mu"))
    users = prepare.clean_user_profiles(t.reviewers_in("training"))
    ub = batches.materialize(baselines.user_biases(users, mu), os.path.join(work_dir, "user_bias"))
    bb = batches.materialize(baselines.business_biases(t.businesses_in("training"), mu), os.path.join(work_dir, "business_bias"))
    return mu, ub, bb


def score_batch(batch: DataFrame, mu: DataFrame, ub: DataFrame, bb: DataFrame) -> DataFrame:
    req = batch.filter(F.col("split") == "final").select("review_id", "user_id", "business_id").distinct()
    raw = F.col("mu") + F.coalesce("ub", F.lit(0.0)) + F.coalesce("bb", F.lit(0.0))
    return (
        req.join(ub, "user_id", "left")
        .join(bb, "business_id", "left")
        .crossJoin(F.broadcast(mu))
        .select("review_id", "user_id", "business_id", C.clip(raw).alias("stars"))
    )


def run_request_stream(spark: SparkSession, data_dir: str, source: str, work_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Score every request file in ``source`` as a stream; return the result.

    ``scores_without_review_id`` reads the scores of pairs requested without one.
    """
    t = Tables(spark, data_dir)
    mu, ub, bb = static_biases(t, os.path.join(work_dir, "static"))
    stream = batches.file_stream(spark, source, schemas.REQUESTS, files_per_batch)
    out = os.path.join(work_dir, "answers")
    batches.answer_stream(
        stream, lambda b: score_batch(b, mu, ub, bb), ["review_id", "user_id", "business_id"], ANSWER,
        out, os.path.join(work_dir, "checkpoint"),
    )
    return final_scores(spark, out)


def final_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One score per review id: the answer of its smallest (user, business) pair."""
    a = batches.read_answers(spark, out_dir, ANSWER).where("review_id is not null")
    best = a.groupBy("review_id").agg(F.min(F.struct("user_id", "business_id", "stars")).alias("p"))
    return best.select("review_id", F.col("p.stars").alias("stars"))


def scores_without_review_id(spark: SparkSession, out_dir: str) -> DataFrame:
    """``user_id, business_id, stars`` of the pairs that were requested without a review id."""
    answers = batches.read_answers(spark, out_dir, ANSWER).where("review_id is null")
    return answers.select("user_id", "business_id", "stars").dropDuplicates(["user_id", "business_id"])


def streaming_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests table of ``data_dir`` through the scorer."""
    from coldstar.session import scratch_path

    return run_request_stream(spark, data_dir, os.path.join(data_dir, "requests.parquet"), scratch_path(spark, "request-stream"))
