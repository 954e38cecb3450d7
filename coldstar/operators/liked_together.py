"""Finds the businesses that are liked by the same users."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Likes of one user in a block; a task pairs one block with another.
LIKES_AT_ONCE = 1_000
#: Pairs that a task forms, and that it counts.
PAIRS_FORMED, PAIRS_COUNTED = 10_000_000, 2_000_000


def common_likes(likes: DataFrame, least: int) -> DataFrame:
    """``a, b, common_users`` for every two businesses, a before b, that at least ``least`` users like.

    ``likes`` has distinct rows of ``user_id, business_id, can_list``; pairs of
    two businesses that can't be listed are left out.  The likes of a user are
    dealt out in blocks, and every two blocks meet by themselves, so no task
    forms all pairs of a user with very many.  The number of tasks follows the
    number of pairs, which bounds what each of them has to keep.
    """
    per_user = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    expected = per_user.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    cores = likes.sparkSession.sparkContext.defaultParallelism
    forming, counting = (max(cores, ceil(expected / at_once)) for at_once in (PAIRS_FORMED, PAIRS_COUNTED))
    blocks = F.ceil(F.col("n") / LIKES_AT_ONCE).cast("int")
    rows = likes.join(per_user.select("user_id", blocks.alias("blocks")), "user_id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("business_id"), "blocks").cast("int"))

    def side(name: str, first: Column, last: Column) -> DataFrame:
        met = rows.withColumn("met", F.explode(F.sequence(first, last)))
        cell = F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")
        business = F.struct("business_id", "can_list").alias(name)
        return met.select("user_id", *cell, business).repartition(forming, "user_id", "low", "high")

    one = side("one", F.col("block"), F.col("blocks") - 1)
    other = side("other", F.lit(0), F.col("block"))
    met = one.join(other, ["user_id", "low", "high"]).where("(low < high or one.business_id < other.business_id) and (one.can_list or other.can_list)")
    pairs = met.select(F.least("one.business_id", "other.business_id").alias("a"), F.greatest("one.business_id", "other.business_id").alias("b"))
    counted = pairs.repartition(counting, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_users"))
    return counted.where(F.col("common_users") >= least)


def also_liked(reviews: DataFrame, businesses: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For every business the ``k`` open ones that share the largest part of their likers with it.

    A user likes what any of their reviews gives four stars or more.  Only
    businesses with at least ``least`` likers can share as many, so all others
    are dropped before pairs are formed.
    """
    likes = reviews.where("stars >= 4 and user_id is not null and business_id is not null").select("user_id", "business_id").distinct()
    likers = likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("likers")).where(F.col("likers") >= least)
    listed = businesses.where("open").select("business_id", F.lit(True).alias("can_list")).distinct()
    sizes = likers.join(listed, "business_id", "left").withColumn("can_list", F.coalesce("can_list", F.lit(False)))
    common = common_likes(likes.join(sizes.drop("likers"), "business_id"), least)
    directions = [F.struct(F.col(x).alias("business_id"), F.col(y).alias("similar_id")) for x, y in ("ab", "ba")]
    both_ways = common.select(F.explode(F.array(*directions)).alias("pair"), "common_users").select("pair.*", "common_users")
    similar = sizes.where("can_list").select(F.col("business_id").alias("similar_id"), F.col("likers").alias("similar_likers"))
    scored = both_ways.join(similar, "similar_id").join(sizes.select("business_id", "likers"), "business_id")
    share = F.col("common_users") / (F.col("likers") + F.col("similar_likers") - F.col("common_users"))
    order = Window.partitionBy("business_id").orderBy(F.desc("similarity"), F.asc("similar_id"))
    ranked = scored.withColumn("similarity", share).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("business_id", "rank", "similar_id", "common_users", "similarity")
