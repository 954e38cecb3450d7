"""Side features, model selection, parameter searches and hidden profiles."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from coldstar.operators import evaluation, models
from coldstar.plans import cold_start, scoring, validation
from coldstar.session import scratch_path
from coldstar.sources import files
from coldstar.sources.tables import Tables
from coldstar.streaming import requests as request_stream
from tables import collect, write_tables


def test_side_features_come_from_files_and_reach_every_segment(spark, sf_small):
    out = scratch_path(spark, "side-test")
    got = scoring.side_feature_submission(spark, sf_small, out).collect()
    t = Tables(spark, sf_small)
    assert len(got) == t.final_requests().count() and all(1 <= r["stars"] <= 5 for r in got)
    exchanged = collect(files.read_business_features(spark, os.path.join(out, "business_features")), "business_id")
    users = collect(files.read_user_features(spark, os.path.join(out, "user_features")), "user_id")
    requests = collect(t.final_requests(), "review_id")
    assert any(r["avg_stars_cluster_ll"] for r in got if r["segment"] in (4, 5))
    for r in got:
        business = exchanged.get(requests[r["review_id"]]["business_id"], {})
        user = users.get(requests[r["review_id"]]["user_id"], {})
        assert all(r[c] == business.get(c) for c in ("avg_stars_cluster_ll", "avg_stars_cluster_zip", "b_cat_avg"))
        assert all(r[c] == business.get(c, 0) for c in ("b_strt_east", "b_strt_west", "b_strt_north", "b_strt_south"))
        assert all(r[c] == user.get(c, 0) for c in ("u_male", "u_female"))


def test_side_columns_don_t_harm_the_forests(spark, sf_mid):
    t = Tables(spark, sf_mid)
    side = scoring.exchanged_side_features(t, scratch_path(spark, "side-quality"))
    plain = collect(validation.segment_model_holdout(t, **scoring.forest_settings()), "segment")
    wider = collect(validation.segment_model_holdout(t, **scoring.forest_settings(), side=side), "segment")
    assert all(wider[k]["model_rmse"] <= 1.05 * plain[k]["model_rmse"] for k in plain)


def test_fits_start_from_spread_rows_without_the_joins_behind_them(spark, sf_small):
    assert [models.partitions_for(n) for n in (0, 9_000, 20_000, 200_000, 5_000_000)] == [1, 1, 4, 12, 25]
    t = Tables(spark, sf_small)
    vectors = validation.with_short_plans(t, validation.segment_vectors(t, with_folds=True))
    assert all("Join" not in rows._jdf.queryExecution().analyzed().toString() for rows in vectors.values())
    validation.release(vectors)


def test_hidden_profiles_stay_out_of_the_fit_part(spark, sf_mid):
    t = Tables(spark, sf_mid)
    split = cold_start.cold_start_split(spark, sf_mid).join(t.reviews.select("review_id", "user_id", "business_id"), "review_id")
    rows = split.collect()
    assert {r["segment"] for r in rows} >= {1, 2, 3, 4, 5}
    newcomers = cold_start.NewcomerTables(t, t.reviews.limit(0))
    hidden = {r[0] for r in newcomers.reviewers_in("final").select("user_id").collect()}
    hidden |= {r[0] for r in newcomers.businesses_in("final").select("business_id").collect()}
    assert hidden and not any(r["part"] == "fit" and {r["user_id"], r["business_id"]} & hidden for r in rows)
    routed = scoring.routed_requests(newcomers, t.reviews.select("review_id", "user_id", "business_id"))
    assert {(r["review_id"], r["segment"]) for r in routed.collect()} == {(r["review_id"], r["segment"]) for r in rows}
    assert newcomers.reviewers_in("final").where("average_stars is not null or votes is not null").count() == 0
    assert newcomers.businesses_in("final").where("stars is not null").count() == 0


def test_every_model_is_judged_on_all_segments(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(cold_start, "MODELS", {"forest": lambda: scoring.forest_settings(10, 6), "linear": scoring.linear_settings})
    found = cold_start.cold_start_model_comparison(spark, sf_mid).collect()
    by_segment = {k: {r["model"]: r for r in found if r["segment"] == k} for k in range(1, 6)}
    for k, by_model in by_segment.items():
        assert set(by_model) == {"mean", "baseline", "forest", "linear"} and len({r["n"] for r in by_model.values()}) == 1
        least = min(r["mse"] for r in by_model.values())
        assert all(r["best"] == (r["mse"] <= least + 1e-12) and r["rmse"] == pytest.approx(r["mse"] ** 0.5) for r in by_model.values())
        assert k > 3 or min(by_model["forest"]["mse"], by_model["linear"]["mse"]) < by_model["mean"]["mse"]


def test_all_models_share_the_joined_profiles(spark, sf_small, monkeypatch):
    joined, original = [], cold_start.scoring.segments.scoring_frame
    monkeypatch.setattr(cold_start.scoring.segments, "scoring_frame", lambda *a: joined.append(1) or original(*a))
    monkeypatch.setattr(cold_start, "MODELS", {"linear": scoring.linear_settings, "ridge": lambda: scoring.linear_settings(0.1)})
    found = cold_start.cold_start_model_comparison(spark, sf_small).collect()
    assert len(joined) == 1 and {r["model"] for r in found} == {"mean", "baseline", "linear", "ridge"}


def test_requests_without_a_review_id(spark):
    """Made-up requests: two pairs under one id, and repeats without any id."""
    folder = write_tables(spark, {
        "reviewers": [dict(user_id="u1", average_stars=4.0), dict(user_id="u2", average_stars=2.0)],
        "businesses": [dict(business_id="b1", stars=4.0)],
        "reviews": [dict(review_id="r1", user_id="u1", business_id="b1", stars=3)],
        "requests": [dict(review_id="q1", user_id="u2", business_id="b1"), dict(review_id="q1", user_id="u1", business_id="b1"),
                     dict(review_id=None, user_id="u2", business_id="b1"), dict(review_id=None, user_id="u2", business_id="b1")],
    })
    routed = scoring.route_request_segments(spark, folder).collect()
    assert {tuple(r) for r in routed} == {("q1", "u2", "b1", 1), ("q1", "u1", "b1", 1), (None, "u2", "b1", 1)} and len(routed) == 3
    out = scratch_path(spark, "unnumbered")
    assert [tuple(r) for r in scoring.bias_baseline_submission(spark, folder, out).collect()] == [("q1", 5.0)]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "without_review_id")).collect()] == [("u2", "b1", 3.0)]
    work = scratch_path(spark, "unnumbered-stream")
    one_file = next(f for f in os.scandir(f"{folder}/requests.parquet") if f.name.endswith(".parquet")).path
    streamed = request_stream.run_request_stream(spark, folder, one_file, work)
    assert [tuple(r) for r in streamed.collect()] == [("q1", 5.0)]
    side = request_stream.scores_without_review_id(spark, os.path.join(work, "answers"))
    assert [tuple(r) for r in side.collect()] == [("u2", "b1", 3.0)]


def test_ties_between_whole_stars_go_down(spark):
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(Vectors.dense([0.5, 0.5, 0, 0, 0]),), (Vectors.dense([0, 0, 0, 0.5, 0.5]),), (Vectors.dense([0, 0.4, 0.6, 0, 0]),)], ["probability"])
    assert [r[0] for r in rows.select(models.least_squared_error_class()).collect()] == [0.0, 3.0, 2.0]


def test_one_deep_forest_gives_the_errors_of_shallower_ones(spark):
    draw = random.Random(3)
    points = [[draw.random() for _ in range(4)] for _ in range(600)]
    rows = spark.createDataFrame([(Vectors.dense(p), round(3 * p[0] + p[1] * p[2] + draw.random(), 3)) for p in points], ["features", "label"]).coalesce(1)
    fit, held = rows.where("label < 1 or label > 1.3"), rows.where("label > 0.8")
    depths = (5, 1, 3)
    expected = []
    for depth in depths:
        scored = models.forest(6, depth, seed=7).fit(fit).transform(held)
        expected.append(scored.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0])
    assert evaluation.errors_by_depth(models.forest(6, seed=7), fit, held, depths) == pytest.approx(expected, rel=1e-12)
    assert evaluation.errors_by_depth(models.forest(6, seed=7), fit, held.limit(0), depths) == [None] * 3
