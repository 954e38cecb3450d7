"""Observed rating profiles of users and businesses, kept current while reviews arrive.

Spark's own state holds the review ids seen so far and the running sums of
every user and business, so a batch costs as much as it brings, however long
the history is.  After each batch the profiles that it changed are written to
a folder of its own; a batch that is repeated after a stop writes the same
folder again.  The latest row of an entity is its current profile.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.session import scratch_path
from coldstar.sources import schemas
from coldstar.streaming import batches

PROFILE = "entity string, id string, n_reviews bigint, mean_stars double, cool bigint, funny bigint, useful bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def profiles_of(reviews: DataFrame) -> DataFrame:
    """One row per user and per business in ``reviews``, where copies of a review id count once."""
    sides = F.array(*[F.struct(F.lit(side).alias("entity"), F.col(f"{side}_id").alias("id")) for side in ("user", "business")])
    once = reviews.where("review_id is not null").dropDuplicates(["review_id"])
    rows = once.select(F.explode(sides).alias("of"), "stars", "votes").select("of.*", "stars", "votes").where("id is not null")
    votes = [F.sum(F.coalesce(f"votes.{kind}", F.lit(0))).alias(kind) for kind in ("cool", "funny", "useful")]
    return rows.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"), *votes)


def current_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profiles as of the last finished batch."""
    written = spark.read.schema(f"{PROFILE}, batch bigint").parquet(out_dir)
    latest = written.groupBy("entity", "id").agg(F.max_by(F.struct("n_reviews", "mean_stars", "cool", "funny", "useful"), "batch").alias("latest"))
    return latest.select("entity", "id", "latest.*")


def run_profile_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Take in the review files that are new in ``source`` and return the current profiles.

    ``work_dir`` holds profiles and progress; calling again with the same
    folder goes on where the last call ended or was stopped.
    """
    out = os.path.join(work_dir, "profiles")

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    # An empty batch before the first, so that the folder can always be read.
    spark.createDataFrame([], PROFILE).write.mode("ignore").parquet(os.path.join(out, "batch=-1"))
    # State for all review ids doesn't fit the executors' memory.
    spark.conf.set(STATE_STORE, ON_DISK)
    changes = profiles_of(batches.file_stream(spark, source, schemas.REVIEWS, files_per_batch)).writeStream.outputMode("update")
    progress = changes.option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    progress.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()
    return current_profiles(spark, out)


def streaming_entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of everyone in the reviews table, read as a stream."""
    return run_profile_stream(spark, os.path.join(data_dir, "reviews.parquet"), scratch_path(spark, "profile-stream"))


STREAMING_ENTITY_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE review_id IS NOT NULL),
e AS (SELECT 'user' AS entity, user_id AS id, stars, votes FROM r UNION ALL SELECT 'business', business_id, stars, votes FROM r)
SELECT entity, id, count(*) AS n_reviews, avg(stars) AS mean_stars, sum(coalesce(votes.cool, 0))::BIGINT AS cool,
       sum(coalesce(votes.funny, 0))::BIGINT AS funny, sum(coalesce(votes.useful, 0))::BIGINT AS useful
FROM e WHERE id IS NOT NULL GROUP BY entity, id
"""
