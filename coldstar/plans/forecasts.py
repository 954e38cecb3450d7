"""Jobs that predict stars from earlier reviews or from a review's own text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldstar.operators import backtest, evaluation, text_stars
from coldstar.sources.tables import Tables


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the bias baseline would have predicted each month from the reviews before it."""
    return backtest.monthly_backtest(Tables(spark, data_dir).rated_reviews())


MONTHLY_BACKTEST_SQL = r"""
WITH d AS (SELECT DISTINCT ON (review_id) user_id, business_id, stars::DOUBLE AS stars,
             CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(date, '%Y-%m-%d')
                  WHEN regexp_full_match(date, '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(date, '%Y/%m/%d')
                  WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%m/%d/%Y') END AS day
           FROM reviews WHERE stars IS NOT NULL),
r AS (SELECT *, date_trunc('month', day)::DATE AS month FROM d WHERE day IS NOT NULL),
months AS (SELECT DISTINCT month FROM r),
mu AS (SELECT m.month, avg(stars) AS mu FROM months m JOIN r ON r.month < m.month GROUP BY m.month),
u AS (SELECT m.month, user_id, avg(stars) AS u FROM months m JOIN r ON r.month < m.month GROUP BY ALL),
b AS (SELECT m.month, business_id, avg(stars) AS b FROM months m JOIN r ON r.month < m.month GROUP BY ALL),
s AS (SELECT month, u IS NOT NULL AS user_known, b IS NOT NULL AS business_known, stars, mu,
             greatest(1, least(5, mu + coalesce(u - mu, 0) + coalesce(b - mu, 0))) AS predicted
      FROM r JOIN mu USING (month) LEFT JOIN u USING (month, user_id) LEFT JOIN b USING (month, business_id))
SELECT month, user_known, business_known, count(*) AS n, round(sqrt(avg((stars - predicted) ^ 2)), 6) AS rmse,
       round(sqrt(avg((stars - mu) ^ 2)), 6) AS rmse_mean
FROM s GROUP BY ALL
"""


def stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's stars as its text alone suggests them, and how far the given ones are from that."""
    reviews = Tables(spark, data_dir).reviews.select("review_id", "stars", "text")
    return text_stars.stars_from_text(evaluation.assign_folds(reviews))
