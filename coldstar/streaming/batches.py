"""Exactly-once, key-deduplicated answers over a file stream.

A stream of new rows is answered micro-batch by micro-batch with
``foreachBatch``.  Batch ``N`` writes its answers to ``<out>/batch=N`` with
overwrite, after removing keys answered by batches before ``N``.  Structured
Streaming records a batch's input offsets before running it and replays the
same input after a restart, so a replayed batch rewrites the same folder:
answers are neither lost nor repeated, whatever the batch boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def earlier_answers(spark: SparkSession, out_dir: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Answers committed by batches before ``batch_id``, found by Spark itself wherever ``out_dir`` lies."""
    answers = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(out_dir)
    return answers.where(F.col("batch") < batch_id).drop("batch")


def answer_stream(
    stream: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    schema: T.StructType,
    out_dir: str,
    checkpoint_dir: str,
) -> None:
    """Run ``answer`` on every new batch until the source is drained.

    ``answer`` maps a batch of input rows to answer rows with ``schema``;
    rows whose ``keys`` were answered before are dropped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = answer(batch).select(*schema.fieldNames()).dropDuplicates(list(keys))
        prior = earlier_answers(spark, out_dir, batch_id, schema)
        fresh = fresh.join(prior.select(*keys), list(keys), "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    # An empty batch before the first, so that the folder can always be read.
    stream.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(out_dir, "batch=-1"))
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_answers(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every committed answer of the stream."""
    return earlier_answers(spark, out_dir, 1 << 62, schema)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 100) -> DataFrame:
    """Parquet rows arriving in ``source``, a folder of part files or a single file.

    The path is given as a pattern that only it matches: Spark takes a plain
    path for the folder of a partitioned table, which a single file is not.
    """
    path = source.rstrip("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a static side table once and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
