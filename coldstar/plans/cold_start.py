"""Judges models on users and businesses they have never seen.

Training reviews mostly come from known users and businesses, so a plain
hold-out says little about newcomers.  Here a share of the profiles is hidden
from fitting and shown as the profiles of newcomers, without ratings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstar.operators import baselines, evaluation, prepare
from coldstar.plans import scoring
from coldstar.plans.selection import MODELS
from coldstar.session import shared_dir
from coldstar.sources.tables import Tables


def cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and part of every review, with a fifth of the users and businesses kept out of the fit part."""
    t = Tables(spark, data_dir)
    return evaluation.cold_start_split(t.reviews, t.reviewers_in("training"), t.businesses_in("training"))


def _side_sql(table: str, key: str, name: str) -> str:
    return f"""{name} AS (SELECT DISTINCT {key}, ('0x' || substr(md5({key}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 >= 0.8 AS {name}_hidden
                FROM {table} WHERE split = 'training' AND review_count IS NOT NULL)"""


COLD_START_SPLIT_SQL = f"""
WITH {_side_sql('reviewers', 'user_id', 'u')}, {_side_sql('businesses', 'business_id', 'b')},
r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
f AS (SELECT review_id, u_hidden IS NOT NULL AND NOT u_hidden AS uk, b_hidden IS NOT NULL AND NOT b_hidden AS bk,
             coalesce(u_hidden, false) AS uh, coalesce(b_hidden, false) AS bh,
             ('0x' || substr(md5(review_id), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 AS h
      FROM r LEFT JOIN u USING (user_id) LEFT JOIN b USING (business_id))
SELECT review_id,
       (CASE WHEN uk AND bk THEN 1 WHEN bk THEN 2 WHEN uk THEN 3 WHEN uh AND bh THEN 4 WHEN bh THEN 5 ELSE 0 END)::INT AS segment,
       CASE WHEN NOT uh AND NOT bh AND h < 0.7 THEN 'fit' ELSE 'validation' END AS part
FROM f
"""


class NewcomerTables(Tables):
    """Tables in which the hidden profiles of ``cold_start_split`` are the final ones, without any ratings.

    Only the reviews of the fit part are there.
    """

    def __init__(self, tables: Tables, fit: DataFrame):
        super().__init__(tables.spark, tables.data_dir)
        self.whole, self.fit = tables, fit

    def _shown(self, profiles: DataFrame, key: str, ratings: list[str]) -> DataFrame:
        hidden = evaluation.is_hidden(key) & F.col("review_count").isNotNull()
        masked = {c: F.when(~hidden, F.col(c)) for c in ratings}
        return profiles.withColumns({**masked, "split": F.when(hidden, "final").otherwise("training")})

    @cached_property
    def reviewers(self) -> DataFrame:
        return self._shown(self.whole.reviewers_in("training"), "user_id", ["average_stars", "votes"])

    @cached_property
    def businesses(self) -> DataFrame:
        return self._shown(self.whole.businesses_in("training"), "business_id", ["stars"])

    @cached_property
    def reviews(self) -> DataFrame:
        return self.fit

    @cached_property
    def checkins(self) -> DataFrame:
        """Check-ins serve whichever split their business is in."""
        either = F.explode(F.array(F.lit("training"), F.lit("final")))
        return self.whole.checkins_in("training").withColumn("split", either)


def cold_start_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of both baselines and every segment model on reviews of each segment, the best marked."""
    whole = Tables(spark, data_dir)
    split = cold_start_split(spark, data_dir)
    shared_dir(spark)
    rated = whole.rated_reviews().join(split, "review_id").checkpoint()
    fit = rated.where("part = 'fit'").drop("part", "segment")
    held = rated.where("part = 'validation' and segment > 0").select("review_id", "user_id", "business_id")
    t = NewcomerTables(whole, fit)
    frames = scoring.segment_frames(t, held, fit)
    frames.baseline = frames.baseline.checkpoint()
    scores = {
        "mean": baselines.mean_baseline(held, baselines.global_mean(fit)),
        "baseline": frames.baseline,
        **{name: scoring.segment_model_scores(t, held, **settings(), train_reviews=fit, frames=frames) for name, settings in MODELS.items()},
    }
    frames.training.unpersist()
    labels = rated.select("review_id", "segment", F.col("stars").cast("double").alias("label"))
    scored = prepare.stack(*[found.select("review_id", F.lit(name).alias("model"), "stars") for name, found in scores.items()])
    judged = evaluation.rating_error(scored.join(labels, "review_id"), by=["segment", "model"])
    # Equal predictions may differ in the last digits of their sums.
    error = F.round("mse", 12)
    return judged.withColumn("best", error == F.min(error).over(Window.partitionBy("segment")))
