"""Per-entity features: check-in shapes, categories, votes, postcodes, names.

Features are computed at entity grain (one row per business or reviewer) and
joined to reviews or requests afterwards.  Check-in features are per-row
expressions over the histogram map, so they need no shuffle.  Category
vocabularies are numbered with range partitioning rather than a global
window, and category encodings stay sparse.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import prepare


# -- check-ins ------------------------------------------------------------------
def checkin_grid(checkins: DataFrame) -> DataFrame:
    """168 zero-filled slot columns; key ``H-D`` becomes ``c_D_HH``."""
    slots = [
        F.coalesce(F.col("checkin_info").getItem(f"{h}-{d}"), F.lit(0)).cast("bigint").alias(f"c_{d}_{h:02d}")
        for d in range(7)
        for h in range(24)
    ]
    return checkins.select("business_id", "split", *slots)


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Sum of every slot of each histogram, as ``b_sum_checkins``."""
    return checkins.select("business_id", "split", C.checkin_total("checkin_info").alias("b_sum_checkins"))


def checkin_dayparts(checkins: DataFrame) -> DataFrame:
    """Twelve sums per histogram: weekday or weekend by six hour bands."""
    return checkins.select("business_id", "split", *C.daypart_columns("checkin_info"))


def checkin_slot_rows(checkins: DataFrame) -> DataFrame:
    """Long form of the valid slots: (business_id, split, hour, day, n)."""
    return checkins.select(
        "business_id", "split", F.explode(C.checkin_slots("checkin_info")).alias("s")
    ).select("business_id", "split", "s.hour", "s.day", "s.n")


# -- categories ------------------------------------------------------------------
def category_vocabulary(businesses: DataFrame) -> DataFrame:
    """Distinct non-NULL categories in code-point order, numbered from 0."""
    cats = businesses.select(F.explode("categories").alias("category")).filter(
        F.col("category").isNotNull()
    )
    ids = prepare.dense_ids(cats, "category")
    return ids.select(F.col("id").alias("category"), F.col("dense_id").alias("index"))


def category_index_flags(businesses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Ascending distinct vocabulary positions of each business's categories.

    ``businesses`` holds one row per (business_id, split).  The vocabulary
    joins by value; adaptive execution broadcasts it when it is small.
    """
    size = vocabulary.agg(F.count("*").cast("int").alias("vocabulary_size"))
    exploded = businesses.select(
        "business_id", "split", F.explode_outer("categories").alias("category")
    )
    indexed = exploded.join(vocabulary, "category", "left")
    grouped = indexed.groupBy("business_id", "split").agg(
        F.array_sort(F.collect_set(F.col("index").cast("int"))).alias("category_index")
    )
    # One row: a bounded broadcast.
    return grouped.crossJoin(F.broadcast(size))


def category_business_means(train_b: DataFrame) -> DataFrame:
    """Businesses and mean profile stars per category of training businesses."""
    per = train_b.select("business_id", "stars", F.explode(F.array_distinct("categories")).alias("category"))
    return (
        per.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("n_businesses"), F.avg("stars").alias("mean_stars"))
    )


def category_review_means(matched: DataFrame, businesses: DataFrame, top: int = 421) -> DataFrame:
    """Mean review stars of the most-reviewed categories.

    Reviews are counted per business first, so the hot business adds one row
    per category instead of one per review before the category shuffle.
    """
    per_business = matched.groupBy("business_id").agg(
        F.count("*").alias("n"), F.sum("r_stars").alias("s"), F.count("r_stars").alias("k")
    )
    cats = businesses.select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
    joined = per_business.join(cats.filter(F.col("category").isNotNull()), "business_id", "inner")
    means = joined.groupBy("category").agg(
        F.sum("n").alias("n_reviews"),
        F.try_divide(F.sum("s").cast("double"), F.sum("k")).alias("mean_stars"),
    )
    return means.orderBy(F.desc("n_reviews"), F.asc("category")).limit(top)


def business_category_mean(businesses: DataFrame, means: DataFrame) -> DataFrame:
    """Unweighted mean of the category means over each business's categories."""
    exploded = businesses.select(
        "business_id", "split", F.explode_outer(F.array_distinct("categories")).alias("category")
    )
    m = means.select("category", "mean_stars")
    return (
        exploded.join(m, "category", "left")
        .groupBy("business_id", "split")
        .agg(F.avg("mean_stars").alias("b_cat_avg"))
    )


# -- votes -----------------------------------------------------------------------
def business_vote_means(reviews: DataFrame) -> DataFrame:
    """Mean cool, funny and useful votes over each business's reviews."""
    return reviews.groupBy("business_id").agg(
        *[F.avg(f"votes.{v}").alias(f"b_avg_{v}") for v in prepare.VOTE_FIELDS]
    )


# -- postcodes -------------------------------------------------------------------
def business_zips(businesses: DataFrame) -> DataFrame:
    """Postcode of each business, ``unknown`` when the address has none."""
    return businesses.select("business_id", C.postcode_or_unknown("full_address").alias("zip"), "stars")


def zip_means(train_b: DataFrame) -> DataFrame:
    """Mean training stars per postcode, attached to every training business.

    The per-postcode means are one row per postcode, so joining them back
    never meets the skew of a hot postcode.
    """
    z = business_zips(train_b)
    means = z.groupBy("zip").agg(F.avg("stars").alias("avg_stars_zip"))
    return z.select("business_id", "zip").join(means, "zip", "left").select(
        "business_id", "zip", "avg_stars_zip"
    )


# -- addresses and names -----------------------------------------------------------
def street_direction_flags(businesses: DataFrame) -> DataFrame:
    """Four 0/1 compass flags per business from the words of its address."""
    return businesses.select("business_id", "split", *C.compass_flags("full_address"))


def name_labels_for(users: DataFrame, lookup: DataFrame, name_col: str = "name", default: str | None = "unknown") -> DataFrame:
    """Attach the lookup label of each user's upper-cased (untrimmed) name.

    The lookup is a fixed table, so it is broadcast.
    """
    lk = lookup.select(F.col("name").alias("__key"), F.col("label"))
    out = users.join(F.broadcast(lk), F.upper(F.col(name_col)) == F.col("__key"), "left").drop("__key")
    if default is not None:
        out = out.withColumn("label", F.coalesce("label", F.lit(default)))
    return out


def name_group_means(users: DataFrame, lookup: DataFrame) -> DataFrame:
    """Users and mean repaired average stars per name label."""
    labelled = name_labels_for(users, lookup, name_col="u_name")
    return labelled.groupBy("label").agg(
        F.count("*").alias("n_users"), F.avg("u_average_stars").alias("mean_average_stars")
    )


def name_group_flags(users: DataFrame, lookup: DataFrame) -> DataFrame:
    """``u_male`` and ``u_female`` 0/1 flags from the name label."""
    labelled = name_labels_for(users, lookup, default=None)
    return labelled.select(
        "user_id",
        "split",
        (F.col("label") == "m").cast("int").alias("u_male"),
        (F.col("label") == "f").cast("int").alias("u_female"),
    ).fillna(0, subset=["u_male", "u_female"])


# -- coordinates -------------------------------------------------------------------
#: Degrees by which a cluster centre may move and count as settled, far less than a millimetre.
SETTLED = 1e-10


def geo_cluster_means(train_b: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 3_000) -> DataFrame:
    """K-means clusters of business coordinates and the mean stars of each.

    Lloyd iterations run until no centre moves by more than the rounding of its
    sums (``SETTLED`` degrees), so every business sits in the cluster whose
    centre (the mean of its members) is nearest; centres that still move after
    ``max_iter`` turns are an error.  Rows are dealt out by id
    to as many partitions as their number asks for, since the seeded start
    depends on both: equal rows give equal clusters under any settings.
    """
    pts = train_b.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="__xy").transform(pts)
    vec = vec.repartition(1 + vec.count() // 100_000, "business_id").sortWithinPartitions("business_id")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=SETTLED, featuresCol="__xy", predictionCol="cluster").fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"cluster centres still move after {max_iter} iterations")
    labelled = model.transform(vec).select("business_id", F.col("cluster").cast("int"), "stars")
    means = labelled.groupBy("cluster").agg(F.avg("stars").alias("avg_stars_cluster_ll"))
    return labelled.join(means, "cluster").select("business_id", "cluster", "avg_stars_cluster_ll")


def nearest_cluster_means(businesses: DataFrame, train_b: DataFrame, clusters: DataFrame) -> DataFrame:
    """``business_id, split`` and the mean stars of the cluster with the nearest centre, NULL without coordinates.

    ``clusters`` comes from ``geo_cluster_means`` of ``train_b``, so its few
    centres fit into one broadcast row.
    """
    members = clusters.join(train_b.select("business_id", "latitude", "longitude"), "business_id")
    centres = members.groupBy("cluster").agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"), F.first("avg_stars_cluster_ll").alias("mean")
    ).agg(F.collect_list(F.struct("cluster", "lat", "lon", "mean")).alias("centres"))
    away = F.transform("centres", lambda c: F.struct(
        (F.pow(c["lat"] - F.col("latitude"), 2) + F.pow(c["lon"] - F.col("longitude"), 2)).alias("distance"), c["cluster"], c["mean"].alias("mean")
    ))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return businesses.crossJoin(F.broadcast(centres)).select(
        "business_id", "split", F.when(located, F.array_min(away)["mean"]).alias("avg_stars_cluster_ll")
    )


# -- biases --------------------------------------------------------------------------
def entity_bias(profiles: DataFrame, col: str, mu_df: DataFrame, out: str) -> DataFrame:
    """Average minus the global mean; 0 when the average is NULL or below 0.01.

    ``mu_df`` is a one-row frame with column ``mu``; it is broadcast.
    """
    return profiles.crossJoin(F.broadcast(mu_df)).withColumn(
        out,
        F.when(F.col(col).isNull() | (F.col(col) < 0.01), F.lit(0.0)).otherwise(F.col(col) - F.col("mu")),
    ).drop("mu")

