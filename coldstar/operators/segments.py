"""Cold-start routing and the per-segment feature frames.

Each request is routed by what is known about its user and business:

====  ============  ================  ==========  ==============
seg   train user    train business    final user  final business
====  ============  ================  ==========  ==============
1     yes           yes               any         any
2     no            yes               any         any
3     yes           no                any         any
4     no            no                yes         yes
5     no            no                no          yes
0     no            no                any         no
====  ============  ================  ==========  ==============

"Known" means a profile with a non-NULL review_count; a reviewer with
training reviews but no profile is unknown.  Each segment's model trains on
the training reviews that have the profiles it needs, limited to the features
the segment will have when scoring.  The segment table below is data, and the
training and scoring frames are each built once as one wide join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import features, prepare
from coldstar.sources.tables import Tables, flag_or_false, known_ids

USER_COUNT = ["u_review_count"]
USER_RATING = ["u_average_stars", "u_cool", "u_funny", "u_useful"]
BUSINESS_BASICS = ["b_latitude", "b_longitude", "b_open", "b_review_count"]
DAYPARTS = list(C.DAYPART_COLUMNS)
BUSINESS_RATING = ["b_stars", "b_avg_cool", "b_avg_funny", "b_avg_useful"]
CATEGORY_VECTOR = "b_category_flags"
STREET_FLAGS = ["b_strt_east", "b_strt_west", "b_strt_north", "b_strt_south"]
SIDE_MEANS = ["avg_stars_cluster_ll", "avg_stars_cluster_zip", "b_cat_avg"]
SIDE_FLAGS = [*STREET_FLAGS, "u_male", "u_female"]


@dataclass(frozen=True)
class Segment:
    number: int
    needs_user: bool
    needs_business: bool
    numeric: tuple[str, ...]
    categories: bool
    test_profiles: bool

    def with_side_columns(self) -> Segment:
        return replace(self, numeric=(*self.numeric, *SIDE_MEANS, *SIDE_FLAGS))

    @property
    def feature_columns(self) -> list[str]:
        return list(self.numeric) + ([CATEGORY_VECTOR] if self.categories else [])


SEGMENTS = {
    1: Segment(1, True, True, tuple(USER_COUNT + USER_RATING + BUSINESS_BASICS + DAYPARTS + BUSINESS_RATING), True, False),
    2: Segment(2, False, True, tuple(BUSINESS_BASICS + DAYPARTS + BUSINESS_RATING), True, False),
    3: Segment(3, True, False, tuple(USER_COUNT + USER_RATING), False, False),
    4: Segment(4, True, True, tuple(USER_COUNT + BUSINESS_BASICS + DAYPARTS), True, True),
    5: Segment(5, False, True, tuple(BUSINESS_BASICS + DAYPARTS), True, True),
}

ALL_NUMERIC = list(dict.fromkeys(USER_COUNT + USER_RATING + BUSINESS_BASICS + DAYPARTS + BUSINESS_RATING))


def segment_rule() -> F.Column:
    """The routing CASE over four known-flags."""
    tu, tb, fu, fb = (F.col(c) for c in ("train_user", "train_business", "final_user", "final_business"))
    return (
        F.when(tu & tb, 1)
        .when(tb, 2)
        .when(tu, 3)
        .when(fu & fb, 4)
        .when(fb, 5)
        .otherwise(0)
        .cast("int")
    )


def route_segments(
    requests: DataFrame,
    train_users: DataFrame,
    train_businesses: DataFrame,
    final_users: DataFrame,
    final_businesses: DataFrame,
) -> DataFrame:
    """Label each request with its segment (four left joins and one CASE).

    The joined sides are distinct id lists, one row per entity, so the
    requests are never multiplied.
    """
    out = (
        requests.join(known_ids(train_users, "user_id", "train_user"), "user_id", "left")
        .join(known_ids(train_businesses, "business_id", "train_business"), "business_id", "left")
        .join(known_ids(final_users, "user_id", "final_user"), "user_id", "left")
        .join(known_ids(final_businesses, "business_id", "final_business"), "business_id", "left")
    )
    flags = ["train_user", "train_business", "final_user", "final_business"]
    return out.select(*requests.columns, *[flag_or_false(f) for f in flags]).withColumn(
        "segment", segment_rule()
    )


def route_by_metadata(requests: DataFrame, final_users: DataFrame, final_businesses: DataFrame) -> DataFrame:
    """Four groups by final-split profiles: both, user, business, neither."""
    out = requests.join(known_ids(final_users, "user_id", "fu"), "user_id", "left").join(
        known_ids(final_businesses, "business_id", "fb"), "business_id", "left"
    )
    fu, fb = F.coalesce("fu", F.lit(False)), F.coalesce("fb", F.lit(False))
    group = F.when(fu & fb, "both").when(fu, "user").when(fb, "business").otherwise("neither")
    return out.select(*requests.columns, group.alias("group"))


# -- entity feature tables ------------------------------------------------------------
def user_features(tables: Tables, split: str) -> DataFrame:
    """One row per user of a split with the user-side model columns."""
    users = tables.reviewers_in(split)
    if split == "training":
        clean = prepare.clean_user_profiles(users)
        return clean.select("user_id", *USER_COUNT, *USER_RATING)
    return users.select(
        "user_id",
        F.col("review_count").cast("double").alias("u_review_count"),
        *[F.lit(None).cast("double").alias(c) for c in USER_RATING],
    )


def business_features(tables: Tables, split: str) -> DataFrame:
    """One row per business of a split with the business-side model columns."""
    biz = tables.businesses_in(split)
    parts = features.checkin_dayparts(tables.checkins_in(split)).drop("split")
    out = biz.select(
        "business_id",
        F.col("latitude").alias("b_latitude"),
        F.col("longitude").alias("b_longitude"),
        F.col("open").cast("int").alias("b_open"),
        F.col("review_count").alias("b_review_count"),
        F.col("stars").alias("b_stars"),
        F.coalesce(F.array_distinct("categories"), F.array().cast("array<string>")).alias("categories"),
    ).join(parts, "business_id", "left")
    if split == "training":
        votes = features.business_vote_means(tables.reviews)
        out = out.join(votes, "business_id", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(f"b_avg_{v}") for v in prepare.VOTE_FIELDS])
    return out


def category_encoder(tables: Tables, splits=("training", "final")) -> CountVectorizerModel:
    """Binary sparse encoder over every category of the given splits.

    The vocabulary (one entry per distinct category) is the only thing
    brought to the driver.
    """
    vocab = features.category_vocabulary(tables.businesses_in(*splits))
    words = [r["category"] for r in vocab.orderBy("index").collect()]
    return CountVectorizerModel.from_vocabulary(
        words, inputCol="categories", outputCol=CATEGORY_VECTOR, binary=True
    )


def _with_profiles(frame: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    u = users.withColumn("has_user", F.lit(True))
    b = businesses.withColumn("has_business", F.lit(True))
    return (
        frame.join(u, "user_id", "left")
        .join(b, "business_id", "left")
        .withColumn("has_user", F.coalesce("has_user", F.lit(False)))
        .withColumn("has_business", F.coalesce("has_business", F.lit(False)))
    )


def training_frame(tables: Tables, reviews: DataFrame | None = None) -> DataFrame:
    """One wide labelled row per rated review, with both profiles' columns.

    ``reviews`` defaults to all distinct rated reviews; pass a subset (a
    hold-out part) to train on it.
    """
    rated = reviews if reviews is not None else tables.rated_reviews()
    base = rated.select("review_id", "user_id", "business_id", F.col("stars").cast("double").alias("label"))
    return _with_profiles(base, user_features(tables, "training"), business_features(tables, "training"))


def segment_training_rows(wide: DataFrame, segment: Segment) -> DataFrame:
    """The rows and columns one segment trains on."""
    cond = F.lit(True)
    if segment.needs_user:
        cond = cond & F.col("has_user")
    if segment.needs_business:
        cond = cond & F.col("has_business")
    cols = list(segment.numeric) + (["categories"] if segment.categories else [])
    return wide.filter(cond).select("review_id", "label", *cols)


def scoring_frame(tables: Tables, routed: DataFrame) -> DataFrame:
    """Feature rows for routed requests.

    Segments 1-3 read training profiles, 4 and 5 read final profiles; every
    request gets every column, and each segment later keeps its own.
    """
    train = _with_profiles(
        routed.filter(F.col("segment").isin(0, 1, 2, 3)),
        user_features(tables, "training"),
        business_features(tables, "training"),
    )
    test = _with_profiles(
        routed.filter(F.col("segment").isin(4, 5)),
        user_features(tables, "final"),
        business_features(tables, "final"),
    )
    return train.unionByName(test)


def segment_scoring_rows(frame: DataFrame, segment: Segment) -> DataFrame:
    cols = list(segment.numeric) + (["categories"] if segment.categories else [])
    return frame.filter(F.col("segment") == segment.number).select("review_id", *cols)


def segment_frames_long(frames: dict[int, DataFrame]) -> DataFrame:
    """Stack per-segment frames into one table with a segment column."""
    parts = [df.withColumn("segment", F.lit(k)) for k, df in frames.items()]
    return prepare.stack(*parts)


def side_features(tables: Tables, k: int = 20, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Business and user side columns of all training and final profiles.

    Business: coordinate-cluster mean, postcode mean, category mean and the
    four street-direction flags; the means are those of training profiles.
    User: the two name-label flags.  Returns (business side, user side), keyed
    by id and split.
    """
    train_b = tables.businesses_in("training")
    both_b = tables.businesses_in("training", "final")
    clusters = features.geo_cluster_means(train_b, k=k, seed=seed)
    zip_means = features.business_zips(train_b).groupBy("zip").agg(F.avg("stars").alias("avg_stars_cluster_zip"))
    zips = both_b.select("business_id", "split", C.postcode_or_unknown("full_address").alias("zip"))
    key = ["business_id", "split"]
    biz = (
        features.nearest_cluster_means(both_b, train_b, clusters)
        .join(zips.join(zip_means, "zip", "left").drop("zip"), key)
        .join(features.business_category_mean(both_b, features.category_business_means(train_b)), key, "left")
        .join(features.street_direction_flags(both_b), key, "left")
    )
    users = features.name_group_flags(tables.reviewers_in("training", "final"), tables.name_labels)
    return biz, users


def first_profiles(side: DataFrame, key: str) -> DataFrame:
    """One row per id from a table keyed by id and split: the training profile's, else the final one's."""
    columns = [c for c in side.columns if c not in (key, "split")]
    best = F.max(F.struct((F.col("split") == "training").alias("trained"), *columns))
    return side.groupBy(key).agg(best.alias("best")).select(key, *[F.col(f"best.{c}").alias(c) for c in columns])


def with_side_features(frame: DataFrame, business_side: DataFrame, user_side: DataFrame) -> DataFrame:
    """Left-join the business and user side columns onto a frame keyed by
    ``business_id`` and ``user_id``; rows without side columns stay, NULL-filled.

    Both sides hold one row per id, so the frame keeps its row count.
    """
    return frame.join(business_side, "business_id", "left").join(user_side, "user_id", "left")
