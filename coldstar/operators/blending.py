"""Blending saved predictions and aligning them to a request template.

Saved outputs hold one row per (review, model).  Blends are one grouped pass
with conditional aggregates per model, so no per-model join is needed and a
review with many models still produces one row.  A value is available when
it is neither NULL nor NaN; values are never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C


def model_value(model: str, value: str = "stars") -> F.Column:
    """The available value of one model inside a per-review aggregate."""
    return F.max(F.when((F.col("model") == model) & ~C.is_missing(value), F.col(value)))


def blend(predictions: DataFrame, order: Sequence[str] = ("als", "forest", "baseline")) -> DataFrame:
    """First available prediction in ``order`` wins; ``source`` names its model."""
    rows = predictions.filter(F.col("model").isin(*order))
    wide = rows.groupBy("review_id").agg(*[model_value(m).alias(f"__{m}") for m in order])
    stars = F.coalesce(*[F.col(f"__{m}") for m in order])
    source = F.lit(None).cast("string")
    for m in reversed(order):
        source = F.when(F.col(f"__{m}").isNotNull(), F.lit(m)).otherwise(source)
    return wide.select("review_id", stars.alias("stars"), source.alias("source"))


def align_to_template(template: DataFrame, predictions: DataFrame) -> DataFrame:
    """Exactly the template's review ids, each with its prediction or NULL."""
    p = predictions.select("review_id", C.nan_to_null("stars").alias("stars"))
    return template.select("review_id").distinct().join(p, "review_id", "left")


def blend_ladder(rows: DataFrame, max_segment: int = 5) -> DataFrame:
    """Error when the forest serves segments 1..n and the baseline the rest.

    ``rows`` has one row per review with ``label``, ``baseline``, ``forest``,
    ``als`` (NULL when unavailable) and ``segment``.  All twelve rungs are
    conditional sums in a single aggregate pass.
    """
    aggs = []
    rungs = [(n, a) for n in range(0, max_segment + 1) for a in (False, True)]
    for n, with_als in rungs:
        pred = F.when(F.col("forest").isNotNull() & (F.col("segment") <= n), F.col("forest")).otherwise(F.col("baseline"))
        if with_als:
            pred = F.coalesce(F.col("als"), pred)
        aggs.append(F.sum(F.pow(F.col("label") - pred, 2)).alias(f"s_{n}_{int(with_als)}"))
    agg = rows.agg(F.count("*").alias("rows"), *aggs)
    structs = [
        F.struct(
            F.lit(n).cast("int").alias("n"), F.lit(a).alias("with_als"),
            F.sqrt(F.col(f"s_{n}_{int(a)}") / F.col("rows")).alias("rmse"),
        )
        for n, a in rungs
    ]
    return agg.select("rows", F.explode(F.array(*structs)).alias("r")).select(
        "r.n", "r.with_als", "rows", "r.rmse"
    )
