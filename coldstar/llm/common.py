"""Helpers that the training-data operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared scratch folder and read back.

    Cuts lineage in a way that survives the loss of any executor.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def with_row_key(rows: DataFrame) -> tuple[DataFrame, str]:
    """``rows`` stored with a number of its own for each, and the name of that column.

    Ids may be missing or shared; the stored number tells all rows apart.
    """
    key = "row_key"
    while key in map(str.lower, rows.columns):
        key += "_"
    return stored(rows.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def with_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per key and the number of its ``rows`` in ``size``.

    A group of over a thousandth of all rows would fill one task of a shuffle.
    There are fewer than a thousand of these, so they are sent to every task
    instead.  Rows whose key is null or not in ``groups`` don't come back.
    ``groups`` is read several times.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    small = groups.where(F.col(size) * 1000 <= total)
    return rows.join(large, keys).unionByName(rows.join(large.select(keys), keys, "left_anti").join(small, keys))


def with_large_groups_split(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread: Column) -> DataFrame:
    """The join of ``with_group_values``, for ``rows`` that are dear to compute and so read only once.

    The fewer than a thousand groups of over a thousandth of the rows are cut
    into parts of that size by the number ``spread``; each part gets the
    group's row.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = F.ceil(F.col(size) * 1000 / F.lit(max(total, 1))).cast("int")
    large = F.broadcast(groups.where(F.col(size) * 1000 > total).select(*keys, parts.alias("parts")))
    part = F.pmod(spread, F.coalesce("parts", F.lit(1))).cast("int")
    dealt = rows.join(large, keys, "left").withColumn("part", part).drop("parts")
    copied = groups.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copied, [*keys, "part"]).drop("part")


def in_small_batches(docs: DataFrame, most_rows: int = 1_000) -> DataFrame:
    """``docs``, after telling its session to hand rows to Python at most ``most_rows`` at a time.

    Spark's own 10,000 whole texts at once take hundreds of megabytes on both
    sides.  The setting stays with the session, as plans read it when they
    run; a smaller one is left alone.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= most_rows:
        conf.set(name, str(most_rows))
    return docs


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in the one-column frame ``ids``.

    A null id counts as an id of its own.  Only columns of ``rows`` come back,
    whatever their names.
    """
    listed = ids.toDF("listed_id")
    return rows.join(listed, rows[id_col].eqNullSafe(listed["listed_id"]), "left_anti")


def text_slices(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``most_bytes`` each, so that arrays per byte stay small.

    A longer text is a part of its own.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield texts[start:i]
            start, total = i, 0
        total += size
    if len(sizes):
        yield texts[start:]
    pa.default_memory_pool().release_unused()
