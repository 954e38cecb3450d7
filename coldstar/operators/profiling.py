"""Data profiles: summaries, coverage, counts, histograms, densities, correlations.

Every profile is a grouped or global aggregate.  Measures are brought into a
long ``(measure, value)`` form so that one aggregate pass serves many
columns.  Exact medians and quartiles come from
``coldstar.functions.stats.exact_quantiles``, which never gathers a column
into one task; correlations are guarded so that constant input gives NULL
rather than an error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstar.functions.stats import exact_quantiles, guarded_corr, pair_count


def long_form(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """``(measure, value)`` rows, one per input row and measure, values as double."""
    arr = F.array(*[F.struct(F.lit(k).alias("measure"), v.cast("double").alias("value")) for k, v in measures.items()])
    return df.select(F.explode(arr).alias("m")).select("m.measure", "m.value")


def summarize(values: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, median and max per measure, NULLs ignored."""
    stats = values.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    med = exact_quantiles(values, ["measure"], "value", [0.5]).select("measure", F.col("value").alias("median"))
    return stats.join(med, "measure", "left").select("measure", "n", "mean", "sd", "min", "median", "max")


def approx_quantiles(values: DataFrame, probs: Sequence[float], accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles per measure from a mergeable sketch.

    The rank error is at most ``n / accuracy``.
    """
    q = values.groupBy("measure").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("qs")
    )
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return q.select("measure", F.arrays_zip(probs_arr.alias("p"), F.col("qs").alias("v")).alias("z")).select(
        "measure", F.explode("z").alias("e")
    ).select("measure", F.col("e.p").alias("p"), F.col("e.v").alias("value"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Row count against distinct-key count."""
    return df.agg(F.count("*").alias("rows"), F.count_distinct(key).alias("distinct_keys"))


def group_counts(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Rows per value of a key, the value as text; NULL is its own group."""
    return df.groupBy(key.cast("string").alias("value")).agg(F.count("*").alias("n")).select(
        F.lit(name).alias("grouping"), "value", "n"
    )


def trim_outliers(values: DataFrame, measure: str, k: int) -> DataFrame:
    """Share of values strictly below mean + k * sd; NULL rows count in the total."""
    s = values.agg(
        (F.avg("value") + F.lit(k) * F.stddev_samp("value")).alias("threshold"),
        F.count("*").alias("total"),
    )
    kept = values.crossJoin(F.broadcast(s)).agg(
        F.first("threshold").alias("threshold"),
        F.count_if(F.col("value") < F.col("threshold")).alias("kept"),
        F.first("total").alias("total"),
    )
    return kept.select(
        F.lit(measure).alias("measure"),
        F.lit(k).cast("int").alias("k"),
        "threshold",
        "kept",
        "total",
        F.try_divide(F.col("kept").cast("double"), F.col("total")).alias("kept_share"),
    )


def histogram(df: DataFrame, value: str, width: float, origin: float, name: str, group: Column | None = None) -> DataFrame:
    """Left-closed fixed-width bin counts, optionally per group."""
    x = F.col(value).cast("double")
    start = F.lit(float(origin)) + F.lit(float(width)) * F.floor((x - F.lit(float(origin))) / F.lit(float(width)))
    g = group if group is not None else F.lit("all")
    return (
        df.filter(x.isNotNull())
        .groupBy(g.alias("grp"), start.alias("bin_start"))
        .agg(F.count("*").alias("n"))
        .select(F.lit(name).alias("histogram"), "grp", "bin_start", "n")
    )


def density(values: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, rule-of-thumb bandwidth.

    bandwidth = 0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to sd,
    then |x|, then 1 when that is 0.  The grid runs from min - 3 bandwidths
    to max + 3 bandwidths.  Values are first collapsed to distinct values
    with counts; each distinct value then contributes to the grid points
    within eight bandwidths, beyond which the kernel is below 1e-13.
    """
    v = values.select(F.col("value").cast("double").alias("v")).filter(F.col("v").isNotNull())
    quart = exact_quantiles(v, [], "v", [0.25, 0.75]).agg(
        (F.max("value") - F.min("value")).alias("iqr")
    )
    base = v.agg(
        F.count("*").alias("n"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.first("v").alias("first"),
    ).crossJoin(quart)
    sd = F.coalesce(F.col("sd"), F.lit(0.0))
    lo_bw = F.least(sd, F.col("iqr") / F.lit(1.34))
    chosen = (
        F.when(lo_bw > 0, lo_bw)
        .when(sd > 0, sd)
        .when(F.abs(F.col("first")) > 0, F.abs(F.col("first")))
        .otherwise(F.lit(1.0))
    )
    params = base.select(
        "n", "lo", "hi",
        (F.lit(0.9) * chosen * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw"),
    )
    params = params.select(
        "*",
        (F.col("lo") - 3 * F.col("bw")).alias("x0"),
        ((F.col("hi") - F.col("lo") + 6 * F.col("bw")) / F.lit(points - 1)).alias("dx"),
    )
    counts = v.groupBy("v").agg(F.count("*").alias("c"))
    # One parameter row: a bounded broadcast.
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - 8 * F.col("bw") - F.col("x0")) / F.col("dx")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + 8 * F.col("bw") - F.col("x0")) / F.col("dx")).cast("int"))
    near = counts.crossJoin(F.broadcast(params)).select("v", "c", "bw", "x0", "dx", F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("x0") + F.col("point") * F.col("dx")
    z = (x - F.col("v")) / F.col("bw")
    sums = near.groupBy("point").agg(F.sum(F.col("c") * F.exp(-z * z / 2)).alias("total"))
    grid = params.where("n > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("n") * F.col("bw") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, "point", "left").select(
        "point", x.alias("x"), (F.coalesce("total", F.lit(0.0)) / norm).alias("density"), F.col("bw").alias("bandwidth")
    )


def box_stats(pairs: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group; groups are few, and their quartiles are broadcast."""
    q = exact_quantiles(pairs, [group], value, [0.25, 0.5, 0.75])
    qs = q.groupBy(group).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x = F.col(value).cast("double")
    joined = pairs.join(F.broadcast(qs), group)
    return joined.groupBy(group, "q1", "median", "q3").agg(
        F.count("*").alias("n"),
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).alias("n_outliers"),
    )


def correlation_pairs(df: DataFrame, variables: Sequence[str], subject: str) -> DataFrame:
    """|Pearson r| for every ordered pair x before y, one aggregate pass."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1 :]]
    aggs = []
    for a, b in pairs:
        aggs.append(pair_count(a, b).alias(f"n_{a}_{b}"))
        aggs.append(F.abs(guarded_corr(a, b)).alias(f"r_{a}_{b}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n_{a}_{b}").alias("n"), F.col(f"r_{a}_{b}").alias("abs_corr"))
        for a, b in pairs
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select(
        F.lit(subject).alias("subject"), "s.x", "s.y", "s.n",
        F.when(F.col("s.n") >= 2, F.col("s.abs_corr")).alias("abs_corr"),
    )


def weighted_corr(points: DataFrame, x: str, y: str, w: str) -> DataFrame:
    """Pearson r of points carrying integer weights, in two stable passes.

    Equivalent to repeating each point ``w`` times, without doing so.
    """
    xs, ys, ws = F.col(x).cast("double"), F.col(y).cast("double"), F.col(w).cast("double")
    clean = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    means = clean.agg(
        F.sum(ws).alias("__n"),
        (F.sum(ws * xs) / F.sum(ws)).alias("__mx"),
        (F.sum(ws * ys) / F.sum(ws)).alias("__my"),
        ((F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))).alias("__varies"),
    )
    dx, dy = xs - F.col("__mx"), ys - F.col("__my")
    m = clean.crossJoin(F.broadcast(means)).agg(
        F.first("__n").alias("n"),
        F.first("__varies").alias("varies"),
        F.sum(ws * dx * dy).alias("sxy"),
        F.sum(ws * dx * dx).alias("sxx"),
        F.sum(ws * dy * dy).alias("syy"),
    )
    r = F.when(
        F.col("varies") & (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    return m.select(F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("points"), r.alias("corr"))


def top_k(df: DataFrame, by: str, item: str, k: int, board: str) -> DataFrame:
    """Top k items by value descending, then item ascending, ranked from 1."""
    top = df.orderBy(F.desc(by), F.asc(item)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc(item)))
    # At most k rows reach this window.
    return top.select(
        F.lit(board).alias("board"), rank.cast("int").alias("rank"), F.col(item).alias("item"), F.col(by).cast("bigint").alias("value")
    )


def binned_trend(df: DataFrame, x: str, y: str, width: int) -> DataFrame:
    """Mean of y per fixed-width bin of x."""
    start = (F.lit(width) * F.floor(F.col(x) / F.lit(width))).cast("bigint")
    return df.groupBy(start.alias("bin_start")).agg(F.count("*").alias("n"), F.avg(y).alias("mean_y"))
