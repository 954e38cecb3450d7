"""Declared schemas of the entity tables and side inputs.

Every reader in the package applies one of these, so a change in the files
shows up as NULLs or a read error instead of silently inferred types.
"""

from pyspark.sql import types as T

VOTES = T.StructType(
    [
        T.StructField("cool", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("useful", T.LongType()),
    ]
)

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("open", T.BooleanType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("neighborhoods", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
    ]
)

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("votes", VOTES),
        T.StructField("type", T.StringType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("votes", VOTES),
        T.StructField("type", T.StringType()),
    ]
)

CHECKINS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("checkin_info", T.MapType(T.StringType(), T.LongType())),
        T.StructField("type", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

RECOMMENDATION_IDS = T.StructType(
    [
        T.StructField("recommendation_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
    ]
)

MODEL_PREDICTIONS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

REC_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

SENTIMENT_WORDS = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("score", T.IntegerType())]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

NAME_LABELS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("label", T.StringType())]
)

PREDICTIONS = T.StructType(
    [T.StructField("review_id", T.StringType()), T.StructField("stars", T.DoubleType())]
)

ID_LOOKUP = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("RecommendationId", T.LongType()),
    ]
)

USER_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("u_name", T.StringType()),
        T.StructField("u_male", T.IntegerType()),
        T.StructField("u_female", T.IntegerType()),
    ]
)

BUSINESS_FEATURES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("avg_stars_cluster_ll", T.DoubleType()),
        T.StructField("avg_stars_cluster_zip", T.DoubleType()),
        T.StructField("b_cat_avg", T.DoubleType()),
        T.StructField("b_strt_east", T.IntegerType()),
        T.StructField("b_strt_west", T.IntegerType()),
        T.StructField("b_strt_north", T.IntegerType()),
        T.StructField("b_strt_south", T.IntegerType()),
    ]
)

TABLES = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "checkins": CHECKINS,
    "requests": REQUESTS,
    "recommendation_ids": RECOMMENDATION_IDS,
    "model_predictions": MODEL_PREDICTIONS,
    "rec_queries": REC_QUERIES,
    "sentiment_words": SENTIMENT_WORDS,
    "stop_words": STOP_WORDS,
    "name_labels": NAME_LABELS,
}

SPLITS = ("training", "interim", "final")
