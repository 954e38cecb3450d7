"""Rating baselines: the global mean and mean-plus-bias predictors.

The global mean is a one-row aggregate that is broadcast into the request
table, so plans stay lazy and no value passes through the driver.  Biases are
computed per entity and left-joined to the requests; a missing bias is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import features


def global_mean(rated_reviews: DataFrame) -> DataFrame:
    """One row, column ``mu``: mean stars over rated reviews."""
    return rated_reviews.agg(F.avg(F.col("stars").cast("double")).alias("mu"))


def user_biases(users: DataFrame, mu: DataFrame) -> DataFrame:
    """``user_id, ub`` from cleaned (repaired) user profiles."""
    return features.entity_bias(users, "u_average_stars", mu, "ub").select("user_id", "ub")


def business_biases(businesses: DataFrame, mu: DataFrame) -> DataFrame:
    """``business_id, bb`` from training business profiles."""
    return features.entity_bias(businesses, "stars", mu, "bb").select("business_id", "bb")


def zip_biases(zip_means: DataFrame, mu: DataFrame) -> DataFrame:
    """``business_id, zb``: bias of the business's postcode."""
    return features.entity_bias(zip_means, "avg_stars_zip", mu, "zb").select("business_id", "zb")


def mean_baseline(requests: DataFrame, mu: DataFrame) -> DataFrame:
    """Every request gets the global mean."""
    return requests.crossJoin(F.broadcast(mu)).select("review_id", F.col("mu").alias("stars"))


def bias_terms(requests: DataFrame, mu: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Requests with ``mu``, ``ub`` and ``bb`` attached (missing biases 0)."""
    return (
        requests.join(user_biases(users, mu), "user_id", "left")
        .join(business_biases(businesses, mu), "business_id", "left")
        .crossJoin(F.broadcast(mu))
        .withColumn("ub", F.coalesce("ub", F.lit(0.0)))
        .withColumn("bb", F.coalesce("bb", F.lit(0.0)))
    )


def bias_baseline(
    requests: DataFrame,
    mu: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    lo: float = 1.0,
    hi: float = 5.0,
    keep: tuple[str, ...] = ("review_id",),
) -> DataFrame:
    """mu + user bias + business bias, clipped to [lo, hi]."""
    t = bias_terms(requests, mu, users, businesses)
    raw = F.col("mu") + F.col("ub") + F.col("bb")
    return t.select(*keep, C.clip(raw, lo, hi).alias("stars"))


def zip_baseline(
    requests: DataFrame, mu: DataFrame, users: DataFrame, zip_means: DataFrame
) -> DataFrame:
    """mu + user bias + postcode bias, clipped; joined by business id."""
    t = (
        requests.join(user_biases(users, mu), "user_id", "left")
        .join(zip_biases(zip_means, mu), "business_id", "left")
        .crossJoin(F.broadcast(mu))
    )
    raw = F.col("mu") + F.coalesce("ub", F.lit(0.0)) + F.coalesce("zb", F.lit(0.0))
    return t.select("review_id", C.clip(raw).alias("stars"))


def sentiment_baseline(
    requests: DataFrame,
    mu: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    entity_scores: DataFrame,
) -> DataFrame:
    """Unclipped bias baseline minus user and business mean sentiment, clipped."""
    us = entity_scores.filter(F.col("entity") == "user").select(
        F.col("id").alias("user_id"), F.col("mean_score").alias("us")
    )
    bs = entity_scores.filter(F.col("entity") == "business").select(
        F.col("id").alias("business_id"), F.col("mean_score").alias("bs")
    )
    t = bias_terms(requests, mu, users, businesses).join(us, "user_id", "left").join(bs, "business_id", "left")
    raw = (
        F.col("mu") + F.col("ub") + F.col("bb") - F.coalesce("us", F.lit(0.0)) - F.coalesce("bs", F.lit(0.0))
    )
    return t.select("review_id", C.clip(raw).alias("stars"))
