"""Nearby recommendations for queries arriving on a stream.

The static side (best business per category and postcode, and the rated
candidates for the own-review rule) is written once; each micro-batch of
queries is answered against it with the same as-of lookup as the batch job.
Query ids answered by earlier batches are not answered again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coldstar.operators import recommend
from coldstar.sources import schemas
from coldstar.sources.tables import Tables
from coldstar.streaming import batches

ANSWER = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.LongType()),
        T.StructField("distance", T.LongType()),
        T.StructField("r_stars", T.LongType()),
        T.StructField("b_stars", T.DoubleType()),
    ]
)


def run_query_stream(spark: SparkSession, data_dir: str, source: str, work_dir: str, files_per_batch: int = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    best, mine = recommend.nearby_index(t.rated_reviews(), t.businesses_in("training"))
    best = batches.materialize(best, os.path.join(work_dir, "static", "best"))
    mine = batches.materialize(mine, os.path.join(work_dir, "static", "mine"))
    stream = batches.file_stream(spark, source, schemas.REC_QUERIES, files_per_batch)
    out = os.path.join(work_dir, "answers")
    batches.answer_stream(
        stream, lambda b: recommend.recommend_nearby_with(b, best, mine), ["query_id"], ANSWER,
        out, os.path.join(work_dir, "checkpoint"),
    )
    return batches.read_answers(spark, out, ANSWER)


def streaming_nearby_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recommendation queries of ``data_dir`` through the nearby rule."""
    from coldstar.session import scratch_path

    return run_query_stream(spark, data_dir, os.path.join(data_dir, "rec_queries.parquet"), scratch_path(spark, "query-stream"))
