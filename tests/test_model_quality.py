"""Hold-out quality of the per-segment models on the largest test tables.

Each model is fitted on the 70% fit part of the training reviews and scored
on the validation part, routed like final requests.  The bars: forests and
boosted trees within 1.02 times the bias baseline's RMSE, linear regression
no worse than the global mean, logistic whole-star predictions with a lower
MSE than the global mean, factorisation at most 0.97 times the global mean's on
the rows it scores.
"""

from __future__ import annotations

import pytest

from coldstar.plans import scoring, validation
from coldstar.sources.tables import Tables


def holdout(spark, data_dir, settings) -> list:
    rows = validation.segment_model_holdout(Tables(spark, data_dir), **settings).collect()
    modelled = [r for r in rows if r["segment"] != 0]
    assert modelled, "no modelled segment in the validation part"
    return modelled


@pytest.mark.parametrize("settings", ["forest", "boosting"])
def test_trees_stay_near_the_bias_baseline(spark, sf_large, settings):
    chosen = scoring.forest_settings() if settings == "forest" else scoring.boosting_settings()
    for r in holdout(spark, sf_large, chosen):
        assert r["model_rmse"] <= 1.02 * r["baseline_rmse"], r


def test_linear_is_no_worse_than_the_mean(spark, sf_large):
    for r in holdout(spark, sf_large, scoring.linear_settings()):
        assert r["model_rmse"] <= r["mean_rmse"], r


def test_logistic_whole_stars_beat_the_mean(spark, sf_large):
    for r in holdout(spark, sf_large, scoring.logistic_settings()):
        assert r["model_rmse"] ** 2 < r["mean_rmse"] ** 2, r


def test_factorisation_beats_the_mean_on_the_rows_it_scores(spark, sf_large):
    r = validation.als_holdout(Tables(spark, sf_large)).first()
    assert r["n"] > 0
    assert r["als_rmse"] <= 0.97 * r["mean_rmse"], r


def test_metadata_forest_beats_the_mean(spark, sf_large):
    r = validation.global_forest_holdout(Tables(spark, sf_large)).first()
    assert r["n"] > 0
    assert r["model_rmse"] < r["mean_rmse"], r


def test_search_picks_settings_better_than_the_mean(spark, sf_mid):
    from pyspark.sql import functions as F

    from coldstar.operators import evaluation, segments

    t = Tables(spark, sf_mid)
    best = {r["segment"]: r["mse"] for r in validation.holdout_search(spark, sf_mid).filter("best").collect()}
    assert set(best) == set(segments.SEGMENTS)
    wide = segments.training_frame(t)
    for k, seg in segments.SEGMENTS.items():
        rows = evaluation.holdout_split(segments.segment_training_rows(wide, seg).select("review_id", "label"))
        mu = rows.filter(F.col("part") == "fit").agg(F.avg("label")).first()[0]
        mean_mse = rows.filter(F.col("part") == "validation").agg(F.avg(F.pow(F.col("label") - F.lit(mu), 2))).first()[0]
        assert best[k] < mean_mse, (k, best[k], mean_mse)
