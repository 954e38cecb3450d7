"""Statistics as Spark aggregates: guarded correlation and exact quantiles.

Exact quantiles avoid gathering a whole column into one task: a mergeable
sketch brackets each wanted rank tightly, every value is counted below or
inside its bracket, and only the few values inside a bracket are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL, not an error, when fewer than two rows remain or either side is
    constant.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    xs = F.when(y.isNotNull(), x.cast("double"))
    ys = F.when(x.isNotNull(), y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def pair_count(x: str | Column, y: str | Column) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.count_if(x.isNotNull() & y.isNotNull())


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 200_000,
    margin: float = 4.0,
) -> DataFrame:
    """Linearly interpolated quantiles, position (n - 1) * p counted from 0.

    Returns ``groups..., p, value`` with one row per group and probability;
    NULL values are ignored.  ``groups`` are few, such as the names of
    measures: one sketch row for each is broadcast, so that no input row is
    shuffled by its group.

    Two passes, neither gathering a group in one task: the first takes the
    count and a mergeable sketch per group, which brackets each wanted rank
    between the sketch's values at p -/+ margin / accuracy; the second counts
    the rows below each bracket and the distinct values inside it, one output
    row per input row before the map-side combine.  Only the values inside a
    bracket (about 2 * margin / accuracy of a group's rows, fewer when values
    repeat) are ranked together.  If a bracket ever misses its rank the job
    fails rather than return a wrong value.
    """
    groups = list(groups)
    if not groups:
        keyed = df.withColumn("__all", F.lit(0))
        out = exact_quantiles(keyed, ["__all"], value, probs, accuracy, margin)
        return out.drop("__all")
    ps = sorted({float(p) for p in probs})
    k = len(ps)
    step = margin / accuracy
    ends = [max(0.0, p - step) for p in ps] + [min(1.0, p + step) for p in ps]
    v = df.select(*groups, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())

    # Pass 1: count and bracket ends per group.  Bracket ends rise with p.
    sketch = v.groupBy(*groups).agg(
        F.count("*").alias("__n"), F.percentile_approx("__v", ends, accuracy).alias("__e")
    )
    los = F.slice("__e", 1, k)
    his = F.slice("__e", k + 1, k)
    inside = F.exists(
        F.arrays_zip(los.alias("lo"), his.alias("hi")),
        lambda b: (b["lo"] <= F.col("__v")) & (F.col("__v") <= b["hi"]),
    )
    # Pass 2: __j = number of lower ends at or below the value, so the value
    # lies below bracket i exactly when __j <= i; values inside some bracket
    # are kept, the rest only counted with their least and greatest value
    # (such a row group lies wholly between two brackets).
    counted = (
        v.join(F.broadcast(sketch), groups, "inner")
        .select(
            *groups,
            "__v",
            F.size(F.filter(los, lambda lo: lo <= F.col("__v"))).alias("__j"),
            F.when(inside, F.col("__v")).alias("__vv"),
        )
        .groupBy(*groups, "__j", "__vv")
        .agg(F.count("*").alias("__c"), F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    )
    counted = counted.join(F.broadcast(sketch), groups, "inner")

    probs_df = df.sparkSession.createDataFrame([(i, p) for i, p in enumerate(ps)], "__i int, p double")
    # Bounded broadcast: one row per wanted probability.
    per_p = counted.crossJoin(F.broadcast(probs_df)).select(
        *groups,
        "__i",
        "p",
        "__n",
        "__vv",
        "__c",
        "__min",
        "__max",
        F.element_at(los, F.col("__i") + 1).alias("__lo"),
        F.element_at(his, F.col("__i") + 1).alias("__hi"),
        (F.col("__j") <= F.col("__i")).alias("__below"),
    )
    in_b = F.col("__vv").isNotNull() & (F.col("__vv") >= F.col("__lo")) & (F.col("__vv") <= F.col("__hi"))
    # Rows below bracket i, rows inside it, and the nearest values just
    # outside it, for ranks that fall one row past a narrow bracket.
    edges = per_p.groupBy(*groups, "__i").agg(
        F.coalesce(F.sum(F.when(F.col("__below"), F.col("__c"))), F.lit(0)).alias("__start"),
        F.coalesce(F.sum(F.when(in_b, F.col("__c"))), F.lit(0)).alias("__cin"),
        F.max(F.when(F.col("__max") < F.col("__lo"), F.col("__max"))).alias("__prev"),
        F.min(F.when(F.col("__min") > F.col("__hi"), F.col("__min"))).alias("__next"),
    )
    ordered = Window.partitionBy(*groups, "__i").orderBy("__vv")
    ranked = per_p.filter(in_b).select(
        *groups,
        "__i",
        "p",
        "__n",
        "__vv",
        (F.sum("__c").over(ordered) - F.col("__c")).alias("__lo_rank"),
        F.sum("__c").over(ordered).alias("__hi_rank"),
    ).join(edges, groups + ["__i"], "inner")

    h = (F.col("__n") - 1) * F.col("p")
    a = F.col("__start") + F.col("__lo_rank")
    z = F.col("__start") + F.col("__hi_rank")
    lo_pos = F.floor(h).cast("bigint")
    hi_pos = F.ceil(h).cast("bigint")
    at = ranked.groupBy(*groups, "__i", "p", "__n", "__start", "__cin", "__prev", "__next").agg(
        F.min(F.when((a <= lo_pos) & (lo_pos < z), F.col("__vv"))).alias("__in0"),
        F.min(F.when((a <= hi_pos) & (hi_pos < z), F.col("__vv"))).alias("__in1"),
    )

    def value_at(pos: Column, found: str) -> Column:
        return F.coalesce(
            F.col(found),
            F.when(pos == F.col("__start") - 1, F.col("__prev")),
            F.when(pos == F.col("__start") + F.col("__cin"), F.col("__next")),
        )

    x0 = value_at(lo_pos, "__in0")
    x1 = value_at(hi_pos, "__in1")
    exact = x0 + (h - F.floor(h)) * (x1 - x0)
    missed = x0.isNull() | x1.isNull()
    return at.select(
        *groups,
        "p",
        F.when(missed, F.raise_error(F.lit("quantile bracket missed its rank"))).otherwise(exact).alias("value"),
    )
