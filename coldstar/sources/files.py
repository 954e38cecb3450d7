"""CSV and JSON sources and sinks.

All CSV is UTF-8 with a header, RFC 4180 quoting (a quote inside a value is
doubled) and no white-space trimming, and it is read back with multi-line
records, so text with commas, quotes and newlines survives a round trip.
NULL is written as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldstar.sources import schemas

RAW_ENTITIES = ("businesses", "reviewers", "reviews", "checkins", "requests")

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# A quoted empty field reads back as this marker, which the reader turns into
# an empty string; an unquoted empty field is NULL.
EMPTY_MARKER = "\u0000empty\u0000"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_MARKER}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as CSV part files under ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema.

    NULL and empty strings stay apart: an unquoted empty field is NULL and a
    quoted one (``""``) is an empty string.
    """
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, which cuts its lineage.

    A finished table at ``path`` stays and is read instead, so that a job goes
    on where it stopped; new data need a new folder.
    """
    if not is_written(df.sparkSession, path):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def store_csv(df: DataFrame, path: str) -> None:
    """As ``store``, but as CSV."""
    if not is_written(df.sparkSession, path):
        write_csv(df, path, mode="append")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write lies at ``path``, on any file system that Spark knows."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Every entity table as received: ``<raw_dir>/<entity>/<split>`` holds the JSON lines of one split.

    Reviews have no splits and lie in ``reviews/training``.  The lookup of
    submission ids is the CSV ``recommendation_ids``.  Fields that are absent
    or null are NULL, and a line that doesn't fit the declared types is an
    error rather than a row of NULLs.
    """
    found = {"recommendation_ids": read_id_lookup(spark, f"{raw_dir}/recommendation_ids")}
    for entity in RAW_ENTITIES:
        schema = schemas.TABLES[entity]
        if "split" in schema.fieldNames():
            parts = [read_entities(spark, f"{raw_dir}/{entity}/{split}", entity).withColumn("split", F.lit(split)) for split in schemas.SPLITS]
            found[entity] = reduce(DataFrame.unionByName, parts).select(*schema.fieldNames())
        else:
            found[entity] = read_entities(spark, f"{raw_dir}/{entity}/training", entity)
    return found


def read_entities(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """JSON lines of one entity table, with its declared schema."""
    return spark.read.schema(schemas.TABLES[entity]).option("mode", "FAILFAST").json(path)


def read_id_lookup(spark: SparkSession, path: str) -> DataFrame:
    """CSV of user, business and submission id, under the names of the ``recommendation_ids`` table."""
    lookup = read_csv(spark, path, schemas.ID_LOOKUP)
    return lookup.select(F.col("RecommendationId").alias("recommendation_id"), "user_id", "business_id")


def read_user_features(spark: SparkSession, path: str) -> DataFrame:
    """CSV of user id, name and the two name flags; exact repeats removed."""
    return read_csv(spark, path, schemas.USER_FEATURES).distinct()


def read_business_features(spark: SparkSession, path: str) -> DataFrame:
    """CSV of business id, three group averages and four street flags; exact repeats removed."""
    return read_csv(spark, path, schemas.BUSINESS_FEATURES).distinct()


def write_predictions(df: DataFrame, path: str) -> None:
    """Submission CSV with header ``review_id,stars``."""
    write_csv(df.select("review_id", F.col("stars").cast("double")), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read saved predictions or a request template (``review_id,stars``)."""
    return read_csv(spark, path, schemas.PREDICTIONS)


def export_review_text(reviews: DataFrame, path: str) -> None:
    """CSV of user, business and review text, text kept byte for byte."""
    write_csv(reviews.select("user_id", "business_id", F.col("text").alias("r_text")), path)


REVIEW_TEXT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("r_text", T.StringType()),
    ]
)


def read_review_text(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REVIEW_TEXT)


def export_flat(flat: DataFrame, flags: list[str], path: str) -> T.StructType:
    """Write the flat review table with one 0/1 column per shared category.

    Columns: ids, ``r_*``, ``u_*``, ``b_*``, the flag columns, then
    ``b_sum_checkins``.  Returns the schema to read the file back with.
    """
    base = [c for c in flat.columns if c not in ("b_shared_categories", "b_sum_checkins")]
    wide = flat.select(
        *base,
        *[F.array_contains("b_shared_categories", f).cast("int").alias(f) for f in flags],
        "b_sum_checkins",
    )
    write_csv(wide, path)
    return wide.schema


def read_flat(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, path, schema)


def session_of_its_own(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` but none of its views, so that names can be given freely."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
