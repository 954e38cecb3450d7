"""Typed access to the entity tables of one data folder.

A folder holds one Parquet dataset per table (``<name>.parquet``).  ``Tables``
reads each lazily with its declared schema and offers the de-duplicated views
that nearly every job starts from: exact repeated rows count once, and each
table keeps the rows of the split a job asks for.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldstar.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows, also for tables holding map columns.

    Spark cannot compare maps, so each map column is compared through its
    entries sorted by key.  Partial aggregation collapses repeats before the
    shuffle, so a hot group of copies never reaches one task whole.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df
    for m in maps:
        keyed = keyed.withColumn(f"__cmp_{m}", F.array_sort(F.map_entries(F.col(m))))
    cols = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(cols).select(*df.columns)


def one_request_per_review(requests: DataFrame) -> DataFrame:
    """One request per non-NULL review_id.

    When copies of a review_id name different user and business pairs the
    smallest pair is kept, so the choice never depends on row order.
    """
    pair = F.struct("user_id", "business_id")
    return (
        requests.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.min(pair).alias("p"), F.first("split").alias("split"))
        .select("review_id", "p.user_id", "p.business_id", "split")
    )


class Tables:
    """Lazy, typed handles on every table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- de-duplicated entity tables --------------------------------------
    @cached_property
    def businesses(self) -> DataFrame:
        """Businesses of every split; copies share (business_id, split)."""
        return self.raw("businesses").dropDuplicates(["business_id", "split"])

    @cached_property
    def reviewers(self) -> DataFrame:
        """Reviewer profiles of every split; copies share (user_id, split)."""
        return self.raw("reviewers").dropDuplicates(["user_id", "split"])

    @cached_property
    def reviews(self) -> DataFrame:
        """Training reviews; copies share review_id."""
        return self.raw("reviews").dropDuplicates(["review_id"])

    @cached_property
    def checkins(self) -> DataFrame:
        """Check-in histograms of every split; copies share (business_id, split)."""
        return self.raw("checkins").dropDuplicates(["business_id", "split"])

    @cached_property
    def model_predictions(self) -> DataFrame:
        """Saved model outputs; copies share (model, review_id)."""
        return self.raw("model_predictions").dropDuplicates(["model", "review_id"])

    def businesses_in(self, *splits: str) -> DataFrame:
        return self.businesses.filter(F.col("split").isin(*splits))

    def reviewers_in(self, *splits: str) -> DataFrame:
        return self.reviewers.filter(F.col("split").isin(*splits))

    def checkins_in(self, *splits: str) -> DataFrame:
        return self.checkins.filter(F.col("split").isin(*splits))

    def final_requests(self) -> DataFrame:
        """Final requests, one per review_id."""
        return one_request_per_review(
            self.raw("requests").filter(F.col("split") == "final")
        )

    def rated_reviews(self) -> DataFrame:
        """Distinct reviews that carry a star rating."""
        return self.reviews.filter(F.col("stars").isNotNull())

    # -- fixed lookups ------------------------------------------------------
    @property
    def stop_words(self) -> DataFrame:
        return self.raw("stop_words")

    @property
    def sentiment_words(self) -> DataFrame:
        return self.raw("sentiment_words")

    @property
    def name_labels(self) -> DataFrame:
        return self.raw("name_labels")

    @property
    def rec_queries(self) -> DataFrame:
        return self.raw("rec_queries")

    @property
    def recommendation_ids(self) -> DataFrame:
        return self.raw("recommendation_ids")

    @property
    def requests(self) -> DataFrame:
        return self.raw("requests")


def known_ids(profiles: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ids whose profile has a non-NULL review_count, with a true flag."""
    return (
        profiles.filter(F.col("review_count").isNotNull())
        .select(key)
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def flag_or_false(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False)).alias(name)
