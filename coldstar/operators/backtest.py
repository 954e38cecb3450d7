"""Replays reviews month by month, so that a month is only predicted from what came before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstar.functions import columns as C

YEAR_FIRST = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})\z"
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def written_day(date: str | Column) -> Column:
    """The day that a text like 2012-03-09, 2012/03/09 or, month first, 3/9/2012 names; NULL for all else."""
    date = C.col(date)
    iso = F.when(date.rlike(YEAR_FIRST), F.regexp_replace(date, YEAR_FIRST, "$1-$3-$4"))
    return iso.when(date.rlike(MONTH_FIRST), F.regexp_replace(date, MONTH_FIRST, "$3-$1-$2")).try_cast("date")


def history_before(reviews: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per key and month with reviews: number and sum of stars of the key's reviews in all earlier months.

    Reviews are counted per month first, so even the largest key has no more
    rows to order than there are months.
    """
    monthly = reviews.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in ("n", "total")]
    return monthly.select(*keys, "month", *sums)


def monthly_backtest(rated: DataFrame) -> DataFrame:
    """Error of the bias baseline in every month but the first, by whether user and business had reviews before.

    ``rated`` holds distinct reviews with stars; those without a real date are left out.
    """
    reviews = rated.select("user_id", "business_id", "stars", F.trunc(written_day("date"), "month").alias("month")).where("month is not null")
    # One row per month of the calendar.
    known = reviews.join(F.broadcast(history_before(reviews, [], "all")), "month").where("all_n > 0")
    for key, prefix in (("user_id", "user"), ("business_id", "business")):
        known = known.join(history_before(reviews.where(F.col(key).isNotNull()), [key], prefix), [key, "month"], "left")
    mu = F.col("all_total") / F.col("all_n")
    biases = [F.when(F.col(f"{side}_n") > 0, F.col(f"{side}_total") / F.col(f"{side}_n") - mu).otherwise(0.0) for side in ("user", "business")]
    flags = [F.coalesce(F.col(f"{side}_n") > 0, F.lit(False)).alias(f"{side}_known") for side in ("user", "business")]

    def error(predicted: Column) -> Column:
        return F.round(F.sqrt(F.avg(F.pow(F.col("stars") - predicted, 2))), 6)

    scored = known.select("month", *flags, "stars", mu.alias("mu"), C.clip(mu + biases[0] + biases[1]).alias("predicted"))
    return scored.groupBy("month", "user_known", "business_known").agg(
        F.count(F.lit(1)).alias("n"), error(F.col("predicted")).alias("rmse"), error(F.col("mu")).alias("rmse_mean")
    )
