"""Validated ingestion of the raw entity tables.

Each table is read with its declared schema, exact repeats are removed, and
every remaining row is checked against simple rules.  Good rows are written
unchanged to one table per entity and split; bad rows go to a quarantine
table with the reason.  Writes overwrite their target, and Spark commits a
write only when the job succeeds, so a rerun after a stop replaces any
partial output and yields the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.sources import schemas
from coldstar.sources.tables import drop_exact_duplicates, read_table

# Entity name, source table, and the id columns that must be present.
ENTITIES = (
    ("business", "businesses", ("business_id",)),
    ("user", "reviewers", ("user_id",)),
    ("review", "reviews", ("review_id",)),
    ("checkin", "checkins", ("business_id",)),
    ("request", "requests", ("user_id", "business_id")),
)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def bad_reason(entity: str, df: DataFrame) -> Column:
    """The first rule a row breaks, NULL for a good row."""
    ids = dict((e, i) for e, _, i in ENTITIES)[entity]
    rules: list[tuple[Column, str]] = [(_blank(c), f"missing {c}") for c in ids]
    if "split" in df.columns:
        rules.append((~F.coalesce(F.col("split").isin(*schemas.SPLITS), F.lit(False)), "bad split"))
    if entity == "review":
        rules.append((F.col("stars").isNull() | ~F.col("stars").between(1, 5), "bad stars"))
    if entity == "checkin":
        valid = F.size(C.checkin_slots("checkin_info")) == F.size(F.map_keys("checkin_info"))
        rules.append((~F.coalesce(valid, F.lit(False)), "bad checkin key"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(rules):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return reason


def split_column(entity: str, df: DataFrame) -> Column:
    return F.col("split") if "split" in df.columns else F.lit("training")


def tagged(spark: SparkSession, data_dir: str, entity: str, table: str) -> DataFrame:
    """Distinct rows of one table with their copy count, split and bad reason."""
    raw = read_table(spark, data_dir, table)
    maps = [f.name for f in raw.schema.fields if f.dataType.typeName() == "map"]
    keyed = raw
    for m in maps:
        keyed = keyed.withColumn(f"__cmp_{m}", F.array_sort(F.map_entries(F.col(m))))
    group_cols = [c for c in keyed.columns if c not in maps]
    agg = [F.count("*").alias("__copies")] + [F.first(m).alias(m) for m in maps]
    distinct = keyed.groupBy(*group_cols).agg(*agg).select(*raw.columns, "__copies")
    return distinct.withColumn("__split", split_column(entity, distinct)).withColumn(
        "__reason", bad_reason(entity, distinct)
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, duplicate and quarantine counts per (entity, split)."""
    parts = []
    for entity, table, _ in ENTITIES:
        t = tagged(spark, data_dir, entity, table)
        parts.append(
            t.groupBy(F.col("__split").alias("split")).agg(
                F.sum("__copies").alias("rows_read"),
                (F.sum("__copies") - F.count("*")).alias("duplicates_dropped"),
                F.count_if(F.col("__reason").isNotNull()).alias("rows_quarantined"),
            ).select(F.lit(entity).alias("entity"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "rows_written", F.col("rows_read") - F.col("duplicates_dropped") - F.col("rows_quarantined")
    ).select("entity", "split", "rows_read", "duplicates_dropped", "rows_quarantined", "rows_written")


def ingest_entity_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write clean tables and quarantines under ``out_dir``; return the counts.

    Layout: ``<out_dir>/<entity>/split=<split>/`` for good rows and
    ``<out_dir>/quarantine/<entity>/`` for bad rows with a ``reason`` column.
    """
    for entity, table, _ in ENTITIES:
        t = tagged(spark, data_dir, entity, table)
        raw_cols = [c for c in t.columns if not c.startswith("__")]
        good = t.filter(F.col("__reason").isNull())
        if "split" not in raw_cols:
            good = good.withColumn("split", F.col("__split"))
        (
            good.select(*raw_cols, *([] if "split" in raw_cols else ["split"]))
            .write.mode("overwrite")
            .partitionBy("split")
            .parquet(os.path.join(out_dir, entity))
        )
        bad = t.filter(F.col("__reason").isNotNull()).select(*raw_cols, F.col("__reason").alias("reason"))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", entity))
    return ingest_counts(spark, data_dir)
