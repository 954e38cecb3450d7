"""Repeatable splits, error metrics and parameter searches.

Splits hash the review id (first 8 hex digits of its MD5), so a review lands
in the same part or fold whatever the row order or partitioning.  Searches
fit one model per grid point and segment; fits run a few at a time on a
thread pool, since each is a separate Spark job, and finished points can be
saved so that a stopped search resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldstar.functions import columns as C
from coldstar.session import scratch_path
from coldstar.sources import files


def with_hash(df: DataFrame, key: str = "review_id") -> DataFrame:
    return df.withColumn("__h", C.md5_fraction(key))


def holdout_split(df: DataFrame, key: str = "review_id", fit_share: float = 0.7) -> DataFrame:
    """Adds ``part``: ``fit`` when the hash is below ``fit_share``, else ``validation``."""
    return with_hash(df, key).withColumn(
        "part", F.when(F.col("__h") >= fit_share, "validation").otherwise("fit")
    ).drop("__h")


def assign_folds(df: DataFrame, key: str = "review_id", edges: Sequence[float] = (0.33, 0.66)) -> DataFrame:
    """Adds ``fold`` 0, 1 or 2 from the same hash."""
    h = F.col("__h")
    fold = F.when(h < edges[0], 0).when(h < edges[1], 1).otherwise(2).cast("int")
    return with_hash(df, key).withColumn("fold", fold).drop("__h")


def rating_error(scored: DataFrame, label: str = "label", pred: str = "stars", by: Sequence[str] = ()) -> DataFrame:
    """n, mse and rmse, optionally per group."""
    err = F.pow(F.col(label).cast("double") - F.col(pred).cast("double"), 2)
    g = scored.groupBy(*by) if by else scored.groupBy()
    return g.agg(F.count("*").alias("n"), F.avg(err).alias("mse")).withColumn("rmse", F.sqrt("mse"))


def mark_best(results: DataFrame, by: str, metric: str, tie_break: Sequence[str]) -> DataFrame:
    """Flag the single best row per ``by`` value: lowest metric, then tie-break order."""
    from pyspark.sql import Window

    w = Window.partitionBy(by).orderBy(F.asc(metric), *[F.asc(c) for c in tie_break])
    return results.withColumn("best", F.row_number().over(w) == 1)


def validation_curve(results: DataFrame, param: str, metric: str = "mse", by: str = "segment") -> DataFrame:
    """The metric by parameter value per ``by`` group, best value marked.

    Each point is the lowest metric over the other settings tried at that
    value; rows whose metric is NULL or NaN are left out.  ``best`` marks the
    value with the lowest metric, ties to the lower value.
    """
    ok = F.col(metric).isNotNull() & ~F.isnan(F.col(metric))
    curve = results.filter(ok).groupBy(by, param).agg(F.min(metric).alias(metric))
    return mark_best(curve, by, metric, [param])


def run_parallel(tasks: Iterable[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent Spark jobs a few at a time, keeping their order."""
    tasks = list(tasks)
    if parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def saved_point(spark: SparkSession, progress_dir: str | None, name: str, schema: T.StructType, run: Callable[[], tuple]) -> tuple:
    """The one-row result of ``run``, saved as ``name`` under ``progress_dir`` and read from there if it was saved before.

    Without a folder the result is only returned.
    """
    if not progress_dir:
        return run()
    path = os.path.join(progress_dir, name)
    if not files.is_written(spark, path):
        files.store(spark.createDataFrame([run()], schema).coalesce(1), path)
    return tuple(spark.read.schema(schema).parquet(path).first())


def forest_at_depths(spark: SparkSession, model: RandomForestRegressionModel, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """What every leaf would predict had its tree stopped growing at each depth, and where each tree's leaves start.

    A tree that may grow deeper splits its upper nodes in the same way, and
    every node keeps its own prediction.  Leaves are numbered from left to
    right, as in the model's leaf column.
    """
    path = scratch_path(spark, "forest")
    model.save(path)
    stored = spark.read.parquet(os.path.join(path, "data"))
    nodes = stored.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild").orderBy("treeID", "id").toArrow()
    tree, number, prediction, left, right = (column.to_numpy() for column in nodes.columns)
    first = np.flatnonzero(number == 0)
    values = np.repeat(prediction[:, None], len(depths), axis=1)
    level, depth = first, 0
    while len(level):
        inner = level[left[level] >= 0]
        kept = np.array(depths) <= depth
        for child in (left, right):
            below = first[tree[inner]] + child[inner]
            values[below] = np.where(kept, values[inner], prediction[below][:, None])
        level, depth = np.concatenate([first[tree[inner]] + child[inner] for child in (left, right)]), depth + 1
    leaves = left < 0
    return values[leaves], np.searchsorted(tree[leaves], np.arange(len(first)))


def errors_by_depth(forest: RandomForestRegressor, fit: DataFrame, held: DataFrame, depths: Sequence[int]) -> list[float | None]:
    """MSE on ``held`` of the forest fitted on ``fit``, for each greatest depth; only the deepest forest is grown."""
    model = forest.copy({forest.maxDepth: max(depths)}).fit(fit).setLeafCol("leaves")
    table = fit.sparkSession.sparkContext.broadcast(forest_at_depths(fit.sparkSession, model, depths))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def predictions(leaves: pa.Array) -> pa.Array:
        values, starts = table.value
        reached = leaves.flatten().to_numpy().astype(int).reshape(len(leaves), len(starts)) + starts
        found = sum(values[reached[:, k]] for k in range(len(starts))) / len(starts)
        ends = np.arange(len(leaves) + 1, dtype=np.int32) * len(depths)
        return pa.ListArray.from_arrays(ends, found.ravel())

    scored = model.transform(held).select("label", predictions(vector_to_array("leaves")).alias("stars"))
    return list(scored.agg(*[F.avg(F.pow(F.col("label") - F.col("stars")[k], 2)) for k in range(len(depths))]).first())


def cold_start_split(reviews: DataFrame, users: DataFrame, businesses: DataFrame, known_share: float = 0.8) -> DataFrame:
    """``review_id, segment, part`` with a share of the profiles hidden, as if their users and businesses were new.

    ``users`` and ``businesses`` are the profiles; one without a review count
    counts as absent.  A review whose user and business are both visible may
    be in the fit part; all others are for validation.
    """
    sides = {"user_id": users, "business_id": businesses}
    out = reviews
    for key, profiles in sides.items():
        counted = profiles.where("review_count is not null").select(key).distinct()
        out = out.join(counted.withColumn(f"{key}_hidden", is_hidden(key, known_share)), key, "left")
    user_known, business_known = (F.coalesce(~F.col(f"{key}_hidden"), F.lit(False)) for key in sides)
    user_hidden, business_hidden = (F.coalesce(F.col(f"{key}_hidden"), F.lit(False)) for key in sides)
    segment = (
        F.when(user_known & business_known, 1).when(business_known, 2).when(user_known, 3)
        .when(user_hidden & business_hidden, 4).when(business_hidden, 5).otherwise(0)
    )
    fit = ~user_hidden & ~business_hidden & (C.md5_fraction("review_id") < 0.7)
    return out.select("review_id", segment.cast("int").alias("segment"), F.when(fit, "fit").otherwise("validation").alias("part"))


def is_hidden(key: str, known_share: float = 0.8) -> F.Column:
    """Whether the hash of an id puts its profile among the hidden ones."""
    return C.md5_fraction(key) >= known_share
