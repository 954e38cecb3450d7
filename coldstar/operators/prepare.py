"""Cleaning, projection and the joins between reviews and profiles.

Profiles are cleaned at entity grain and only then joined to reviews, so each
join adds columns to the fact table without multiplying it.  One-row
aggregates (means used to repair bad values) are broadcast, which is bounded
by construction; every other join is left to adaptive execution, which turns
it into a broadcast only when the runtime size of a side allows it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstar.functions import columns as C

VOTE_FIELDS = ("cool", "funny", "useful")


# -- projections and value repairs -------------------------------------------
def repair_with_mean(df: DataFrame, cols: Sequence[str], below: float = 1.0) -> DataFrame:
    """Replace values below ``below`` with the column mean; results are doubles.

    The mean is taken over every non-NULL value, the bad ones included, as
    the profiles were built that way.  NULL stays NULL.
    """
    means = df.agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    for c in cols:
        out = out.withColumn(
            c,
            F.when(F.col(c) < below, F.col(f"__mean_{c}")).otherwise(F.col(c).cast("double")),
        )
    return out.drop(*[f"__mean_{c}" for c in cols])


def flatten_votes(df: DataFrame, prefix: str, votes: str = "votes") -> DataFrame:
    """Lift the cool, funny and useful counts out of the votes struct."""
    lifted = [F.col(f"{votes}.{v}").alias(f"{prefix}{v}") for v in VOTE_FIELDS]
    return df.select(*[c for c in df.columns if c != votes], *lifted)


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prefix every column except the kept keys."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def project(df: DataFrame, pattern: str | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Drop named columns, or keep only those whose name matches ``pattern``."""
    out = df.drop(*drop)
    if pattern is not None:
        rx = re.compile(pattern)
        out = out.select(*[c for c in out.columns if rx.search(c)])
    return out


def fill_missing(df: DataFrame, cols: Sequence[str] | None = None, value: float = 0) -> DataFrame:
    """Zero-fill numeric gaps; booleans are cast to 0/1 first so they are filled too."""
    cols = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    out = df
    for c in cols:
        if types[c] == "boolean":
            out = out.withColumn(c, F.col(c).cast("int"))
    numeric = [c for c in cols if dict(out.dtypes)[c] in ("int", "bigint", "double", "float", "smallint", "tinyint")]
    return out.fillna(value, subset=numeric)


def clip_ratings(df: DataFrame, col: str = "stars", lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Clamp a prediction column to [lo, hi], keeping NULL as NULL."""
    return df.withColumn(col, C.clip(col, lo, hi))


def shift_ratings(df: DataFrame, cols: Sequence[str], by: int = -1) -> DataFrame:
    """Shift star columns, e.g. 1-5 stars to classes 0-4."""
    return df.withColumns({c: F.col(c) + F.lit(by) for c in cols})


def filter_candidates(df: DataFrame, category: str | Column, is_open: bool = True) -> DataFrame:
    """Businesses with the given open status listing the category exactly."""
    cat = F.lit(category) if isinstance(category, str) else category
    return df.filter((F.col("open") == F.lit(is_open)) & F.array_contains("categories", cat))


# -- entity cleaning ----------------------------------------------------------
def clean_user_profiles(reviewers: DataFrame) -> DataFrame:
    """Repaired, flattened, prefixed training reviewer profiles.

    ``reviewers`` holds one row per user (one split).  Averages and counts
    below 1 become the column mean; votes are lifted into columns.
    """
    base = reviewers.select(
        "user_id",
        F.col("name").alias("u_name"),
        F.col("review_count").alias("u_review_count"),
        F.col("average_stars").alias("u_average_stars"),
        *[F.col(f"votes.{v}").alias(f"u_{v}") for v in VOTE_FIELDS],
    )
    return repair_with_mean(base, ["u_review_count", "u_average_stars"]).select(
        "user_id", "u_name", "u_review_count", "u_average_stars", "u_cool", "u_funny", "u_useful"
    )


def clean_business_profiles(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Prefixed business profiles with the total check-in count attached.

    Both inputs hold one row per (business_id, split).
    """
    totals = checkins.select(
        "business_id", "split", C.checkin_total("checkin_info").alias("b_sum_checkins")
    )
    keep = [
        "name", "full_address", "city", "state", "latitude", "longitude",
        "stars", "review_count", "open", "categories",
    ]
    profiles = businesses.select("business_id", "split", *[F.col(c).alias(f"b_{c}") for c in keep])
    return profiles.join(totals, ["business_id", "split"], "left").withColumn(
        "b_sum_checkins", F.coalesce("b_sum_checkins", F.lit(0).cast("bigint"))
    )


# -- shared category flags ------------------------------------------------------
def shared_categories(train_b: DataFrame, test_b: DataFrame) -> DataFrame:
    """Non-NULL categories present in both splits, compared exactly."""

    def cats(df: DataFrame) -> DataFrame:
        return df.select(F.explode("categories").alias("category"))

    return shared_keys(cats(train_b), cats(test_b), "category")


def shared_category_flags(train_b: DataFrame, test_b: DataFrame) -> DataFrame:
    """Flag name of every shared category.

    Names are ``b_categories_`` plus the lower-cased a-z and 0-9 of the
    category; when several categories clean to one name they are taken in
    code-point order and the second and later get ``_2``, ``_3``.
    """
    shared = shared_categories(train_b, test_b).withColumn(
        "__base", C.category_flag_name("category")
    )
    rank = F.row_number().over(Window.partitionBy("__base").orderBy("category"))
    return shared.withColumn("__r", rank).select(
        "category",
        F.when(F.col("__r") == 1, F.col("__base"))
        .otherwise(F.concat("__base", F.lit("_"), F.col("__r").cast("string")))
        .alias("flag"),
    )


def business_flag_lists(businesses: DataFrame, flags: DataFrame) -> DataFrame:
    """Sorted distinct flag names per business; empty when none apply."""
    exploded = businesses.select(
        "business_id", F.explode_outer(F.array_distinct("categories")).alias("category")
    )
    named = exploded.join(flags, "category", "left")
    return named.groupBy("business_id").agg(
        F.array_sort(F.collect_set("flag")).alias("b_shared_categories")
    )


# -- joins between facts and profiles -----------------------------------------
FLAT_COLUMNS = [
    "review_id", "user_id", "business_id", "r_stars", "r_text", "r_cool", "r_funny", "r_useful",
    "u_name", "u_review_count", "u_average_stars", "u_cool", "u_funny", "u_useful",
    "b_name", "b_city", "b_state", "b_latitude", "b_longitude", "b_stars", "b_review_count",
    "b_open", "b_sum_checkins", "b_shared_categories",
]


def denormalize(
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    business_flags: DataFrame,
) -> DataFrame:
    """One wide row per review; reviews without a profile keep NULL columns.

    ``users`` is the output of ``clean_user_profiles``, ``businesses`` the
    training rows of ``clean_business_profiles`` and ``business_flags`` the
    output of ``business_flag_lists``.  The business side is assembled at
    business grain, and both profiles meet only the ids of the reviews; texts
    are shuffled once, by their unique review id.
    """
    r = reviews.select(
        "review_id", "user_id", "business_id",
        F.col("stars").alias("r_stars"), F.col("text").alias("r_text"),
        *[F.col(f"votes.{v}").alias(f"r_{v}") for v in VOTE_FIELDS],
    )
    b = businesses.drop("split", "b_full_address", "b_categories").join(
        business_flags, "business_id", "left"
    )
    profiled = r.select("review_id", "user_id", "business_id").join(users, "user_id", "left").join(b, "business_id", "left")
    out = profiled.join(r.drop("user_id", "business_id"), "review_id")
    return out.select(
        *[c for c in FLAT_COLUMNS if c not in ("b_shared_categories", "b_sum_checkins")],
        F.coalesce("b_sum_checkins", F.lit(0).cast("bigint")).alias("b_sum_checkins"),
        F.coalesce("b_shared_categories", F.array().cast("array<string>")).alias("b_shared_categories"),
    )


def matched_reviews(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews whose user and business both have profiles, with profile values."""
    u = users.select(
        "user_id",
        F.col("review_count").alias("u_review_count"),
        F.col("average_stars").alias("u_average_stars"),
    )
    b = businesses.select(
        "business_id", F.col("stars").alias("b_stars"), F.col("review_count").alias("b_review_count")
    )
    return (
        reviews.select("review_id", "user_id", "business_id", F.col("stars").alias("r_stars"))
        .join(u, "user_id", "inner")
        .join(b, "business_id", "inner")
        .select(
            "review_id", "user_id", "business_id", "r_stars",
            "u_review_count", "u_average_stars", "b_stars", "b_review_count",
        )
    )


def known_pairs(requests: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Requests whose user and business both have profiles (two semi-joins)."""
    return (
        requests.join(users.select("user_id"), "user_id", "left_semi")
        .join(businesses.select("business_id"), "business_id", "left_semi")
        .select("review_id", "user_id", "business_id")
    )


def orphans(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key has no row in the dimension."""
    return facts.join(dim.select(key), key, "left_anti")


# -- set operations -------------------------------------------------------------
def stack(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; absent columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def shared_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys present in both tables."""
    return a.select(key).filter(F.col(key).isNotNull()).intersect(b.select(key))


def distinct_entities(flat: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per entity recovered from a wide table; the entity's columns are constant."""
    return flat.select(key, *cols).filter(F.col(key).isNotNull()).dropDuplicates([key])


# -- dense ids ---------------------------------------------------------------------
def dense_ids(values: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Map distinct string ids to 0..n-1 in code-point order, reversibly.

    Ids are range-partitioned, numbered within each partition, and shifted by
    the counts of the partitions before it; only one row per partition moves
    between stages.  The numbered table is checkpointed so that every later
    use, and any recomputation after a lost executor, sees the same numbers.
    """
    from coldstar.session import shared_dir

    spark = values.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(F.col(key).alias("id")).filter(F.col("id").isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n, "id").withColumn("__p", F.spark_partition_id())
    local = ranged.withColumn(
        "__i", F.row_number().over(Window.partitionBy("__p").orderBy("id")) - 1
    ).checkpoint(eager=True)
    counts = local.groupBy("__p").agg(F.count("*").alias("__c"))
    # One row per partition: a bounded, unpartitioned running sum.
    offsets = counts.select(
        "__p", (F.sum("__c").over(Window.orderBy("__p")) - F.col("__c")).alias("__o")
    )
    return local.join(F.broadcast(offsets), "__p").select(
        "id", (F.col("__o") + F.col("__i")).cast("int").alias("dense_id")
    )


def running_sum_within(
    df: DataFrame,
    groups: list[str],
    order: list[F.Column],
    weight: F.Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` within each group in ``order``,
    the current row included (``weight`` 1 gives the row number from 1).

    No group is gathered in one task: rows are range-partitioned by group and
    order, summed within each partition, and shifted by the group's totals in
    the partitions before it (one row per partition and group moves).  The
    partitioned rows are checkpointed so both uses of them, and any
    recomputation after a lost executor, see the same partitions.  Rows tied
    on the whole order key may take either order among themselves.
    """
    from coldstar.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    ranged = df.withColumn("__w", weight).repartitionByRange(n, *keys).withColumn("__p", F.spark_partition_id())
    within = Window.partitionBy("__p", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__s", F.sum("__w").over(within)).checkpoint(eager=True)
    totals = local.groupBy("__p", *groups).agg(F.sum("__w").alias("__t"))
    earlier = Window.partitionBy(*groups).orderBy("__p")
    offsets = totals.select("__p", *groups, (F.sum("__t").over(earlier) - F.col("__t")).alias("__o"))
    return local.join(offsets, ["__p", *groups]).withColumn(out, F.col("__o") + F.col("__s")).drop(
        "__p", "__w", "__s", "__o"
    )


def to_dense(df: DataFrame, mapping: DataFrame, key: str, out: str) -> DataFrame:
    """Replace string ids with dense ids; rows without a mapping are dropped."""
    m = mapping.select(F.col("id").alias(key), F.col("dense_id").alias(out))
    return df.join(m, key, "inner")


def from_dense(df: DataFrame, mapping: DataFrame, dense: str, key: str) -> DataFrame:
    """Map dense ids back to their string ids."""
    m = mapping.select(F.col("dense_id").alias(dense), F.col("id").alias(key))
    return df.join(m, dense, "inner")

