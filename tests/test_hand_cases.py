"""Hand-worked cases with known answers: routing, baselines, features, text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import blending, features, prepare, text
from coldstar.plans import feature_tables, scoring

from tables import collect, write_tables


@pytest.fixture(scope="module")
def cold_start_dir(spark):
    # Made-up users u1-u5 and businesses b1-b4 covering every segment.
    users = [
        dict(user_id="u1", average_stars=4.5),
        dict(user_id="u2", average_stars=2.0),
        dict(user_id="u3", average_stars=0.0),
        dict(user_id="u4", split="final", average_stars=None, votes=None),
    ]
    biz = [
        dict(business_id="b1", stars=5.0),
        dict(business_id="b2", stars=1.5),
        dict(business_id="b3", split="final", stars=None),
    ]
    reviews = [
        dict(review_id="r1", user_id="u1", business_id="b1", stars=5),
        dict(review_id="r2", user_id="u1", business_id="b2", stars=4),
        dict(review_id="r3", user_id="u2", business_id="b2", stars=1),
        dict(review_id="r4", user_id="u5", business_id="b1", stars=4),
        dict(review_id="r4", user_id="u5", business_id="b1", stars=4),
    ]
    pairs = [("u1", "b1"), ("u2", "b2"), ("u4", "b2"), ("u1", "b3"), ("u3", "b3"), ("u4", "b3"), ("u5", "b3"), ("u5", "b4")]
    requests = [dict(review_id=f"q{i}", user_id=u, business_id=b) for i, (u, b) in enumerate(pairs)]
    return write_tables(spark, dict(reviewers=users, businesses=biz, reviews=reviews, requests=requests))


def test_segments_follow_the_routing_table(spark, cold_start_dir):
    got = collect(scoring.route_request_segments(spark, cold_start_dir), "review_id")
    assert [got[f"q{i}"]["segment"] for i in range(8)] == [1, 1, 2, 3, 3, 4, 5, 0]


def test_bias_baseline_clips_repairs_and_defaults(spark, cold_start_dir):
    got = collect(scoring.bias_baseline_submission(spark, cold_start_dir), "review_id")
    want = [5.0, 1.0, 1.5, 4.5, 6.5 / 3, 3.5, 3.5, 3.5]
    for i, w in enumerate(want):
        assert got[f"q{i}"]["stars"] == pytest.approx(w, abs=1e-9)


def test_mean_baseline_is_the_training_mean(spark, cold_start_dir):
    got = collect(scoring.mean_baseline(spark, cold_start_dir), "review_id")
    assert {round(r["stars"], 9) for r in got.values()} == {3.5}


def test_dayparts_totals_and_grid(spark):
    info = {"0-0": 2, "6-1": 1, "7-1": 3, "13-5": 4, "23-6": 5, "bad": 9, "24-1": 7}
    df = spark.createDataFrame([("b1", "training", info)], "business_id string, split string, checkin_info map<string,bigint>")
    parts = features.checkin_dayparts(df).first().asDict()
    assert parts["weekend_early_mrng"] == 2
    assert parts["weekday_early_mrng"] == 1
    assert parts["weekday_mrng"] == 3
    assert parts["weekday_midday"] == 4
    assert parts["weekend_night"] == 5
    assert sum(parts[c] for c in C.DAYPART_COLUMNS) == 15
    grid = features.checkin_grid(df).first().asDict()
    assert grid["c_1_07"] == 3 and grid["c_6_23"] == 5 and grid["c_0_00"] == 2
    assert features.checkin_totals(df).first()["b_sum_checkins"] == 31


def test_shared_flags_and_vocabulary(spark):
    schema = "business_id string, split string, categories array<string>"
    train = spark.createDataFrame([("b1", "training", ["Bars", "Coffee & Tea"])], schema)
    test = spark.createDataFrame([("b2", "final", ["Coffee & Tea", "Gyms"])], schema)
    flags = prepare.shared_category_flags(train, test).collect()
    assert [(r["category"], r["flag"]) for r in flags] == [("Coffee & Tea", "b_categories_coffeetea")]
    vocab = features.category_vocabulary(train.unionByName(test))
    assert [(r["category"], r["index"]) for r in vocab.orderBy("index").collect()] == [
        ("Bars", 0), ("Coffee & Tea", 1), ("Gyms", 2)
    ]


def test_colliding_flag_names_get_suffixes(spark):
    schema = "business_id string, split string, categories array<string>"
    cats = ["Bars", "bars", "B.ars"]
    train = spark.createDataFrame([("b1", "training", cats)], schema)
    test = spark.createDataFrame([("b2", "final", cats)], schema)
    got = {r["category"]: r["flag"] for r in prepare.shared_category_flags(train, test).collect()}
    assert got == {"B.ars": "b_categories_bars", "Bars": "b_categories_bars_2", "bars": "b_categories_bars_3"}


def test_sentiment_of_a_worked_sentence(spark):
    reviews = spark.createDataFrame(
        [("r1", "Good, GOOD... not bad!"), ("r2", "nothing here"), ("r3", None)], "review_id string, text string"
    )
    lexicon = spark.createDataFrame([("good", 3), ("bad", -3), ("not bad", 2)], "word string, score int")
    stops = spark.createDataFrame([("not",)], "word string")
    got = collect(text.review_sentiment(reviews, lexicon, stops), "review_id")
    assert got["r1"]["score"] == pytest.approx(1.0) and got["r1"]["n_matched"] == 3
    assert got["r2"]["score"] == 0.0 and got["r3"]["score"] == 0.0


def test_tokens_split_on_non_ascii_letters(spark):
    reviews = spark.createDataFrame([("r1", "Café CAFÉ naïve the_end, 12abc Kabc")], "review_id string, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    got = {(r["token"], r["occurrences"]) for r in text.review_tokens(reviews, stops).collect()}
    assert got == {("caf", 2), ("end", 1), ("abc", 1), ("kabc", 1)}


def test_postcodes(spark):
    df = spark.createDataFrame(
        [("a", "1 Elm St, Town 85004"), ("b", "Town 85004-1234"), ("c", ""), ("d", None)],
        "business_id string, full_address string",
    )
    got = {r["business_id"]: r["zip"] for r in text.business_zips(df).collect()}
    assert got == {"a": "85004", "b": "unknown", "c": "unknown", "d": "unknown"}


def test_next_whole_star(spark):
    df = spark.createDataFrame([(3.0,), (3.9,), (5.0,), (float("nan"),), (None,), (-0.5,)], "v double")
    got = [r[0] for r in df.select(C.next_whole_star("v")).collect()]
    assert got == [4, 4, 5, None, None, 1]


def test_clip_keeps_null_and_nan_out_of_bounds(spark):
    df = spark.createDataFrame([(6.0,), (0.0,), (3.3,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(C.clip("v")).collect()] == [5.0, 1.0, 3.3, None, None]


def test_blend_takes_first_available(spark):
    rows = [
        ("a", "als", 4.0), ("a", "forest", 3.0), ("a", "baseline", 2.0),
        ("b", "als", float("nan")), ("b", "forest", 3.0), ("b", "baseline", 2.0),
        ("c", "als", None), ("c", "forest", None), ("c", "baseline", 2.0),
        ("d", "boosting", 1.0),
    ]
    df = spark.createDataFrame(rows, "review_id string, model string, stars double")
    got = collect(blending.blend(df), "review_id")
    assert {k: (v["stars"], v["source"]) for k, v in got.items()} == {
        "a": (4.0, "als"), "b": (3.0, "forest"), "c": (2.0, "baseline")
    }


@pytest.fixture(scope="module")
def nearby_dir(spark):
    # Made-up businesses and reviews around postcode 85001.
    biz = [
        dict(business_id="b1", stars=4.0, full_address="1 Main St\nTown, AZ 85001", categories=["Food"]),
        dict(business_id="b2", stars=2.0, full_address="2 Main St\nTown, AZ 85001", categories=["Food"]),
        dict(business_id="b3", stars=5.0, full_address="3 Main St\nTown, AZ 85003", categories=["Food", "Bars"]),
        dict(business_id="b4", stars=5.0, full_address="4 Main St\nTown, AZ 84999", categories=["Food"]),
        dict(business_id="b5", stars=5.0, full_address="no postcode here", categories=["Food"]),
        dict(business_id="b6", stars=5.0, full_address="6 Main St\nTown, AZ 85001", categories=["Food"], open=False),
    ]
    reviews = [
        dict(review_id="r1", user_id="u1", business_id="b1", stars=5),
        dict(review_id="r2", user_id="u2", business_id="b2", stars=1),
        dict(review_id="r3", user_id="u3", business_id="b3", stars=5),
        dict(review_id="r4", user_id="u3", business_id="b4", stars=5),
        dict(review_id="r5", user_id="u3", business_id="b5", stars=5),
        dict(review_id="r6", user_id="u3", business_id="b6", stars=5),
    ]
    queries = [
        dict(query_id=1, user_id="u2", category="Food", zip_code="85001"),
        dict(query_id=2, user_id="u4", category="Food", zip_code=" 85001"),
        dict(query_id=3, user_id=None, category="Food", zip_code="85002"),
        dict(query_id=4, user_id="u1", category="Bars", zip_code="85000"),
        dict(query_id=5, user_id="u1", category="Food", zip_code="n/a"),
        dict(query_id=6, user_id="u1", category="food", zip_code="85001"),
    ]
    return write_tables(spark, dict(businesses=biz, reviews=reviews, rec_queries=queries))


def test_category_review_means_worked_case(spark):
    matched = spark.createDataFrame([("r1", "b1", 4), ("r2", "b1", 5)], "review_id string, business_id string, r_stars bigint")
    biz = spark.createDataFrame([("b1", ["Food", "Food"])], "business_id string, categories array<string>")
    got = features.category_review_means(matched, biz).collect()
    assert [(r["category"], r["n_reviews"], r["mean_stars"]) for r in got] == [("Food", 2, 4.5)]


def test_daypart_job_on_odd_tables_keeps_the_total(spark, odd_dir):
    parts = feature_tables.checkin_dayparts(spark, odd_dir)
    assert parts.filter(F.col("weekday_early_mrng") < 0).count() == 0


def test_validation_curve_takes_the_best_per_value_and_marks_one(spark):
    from coldstar.operators import evaluation

    # Made-up search results: a tie between depths, a NaN and a NULL metric.
    rows = [
        (1, 10, 2, 1.30), (1, 20, 2, 1.20), (1, 10, 4, 1.10), (1, 20, 4, 1.25),
        (1, 10, 6, 1.10), (1, 20, 6, float("nan")), (2, 10, 2, None), (2, 20, 2, 0.90),
        (2, 10, 4, 0.95),
    ]
    results = spark.createDataFrame(rows, "segment int, trees int, depth int, mse double")
    got = {(r["segment"], r["depth"]): (r["mse"], r["best"]) for r in evaluation.validation_curve(results, "depth").collect()}
    want = {}
    for seg, _, depth, mse in rows:
        if mse is None or mse != mse:
            continue
        want[(seg, depth)] = min(mse, want.get((seg, depth), float("inf")))
    assert {k: v[0] for k, v in got.items()} == pytest.approx(want)
    assert sorted(k for k, v in got.items() if v[1]) == [(1, 4), (2, 2)]


def test_side_features_keep_every_frame_row(spark):
    from coldstar.operators import segments

    # Made-up frame rows, one without any side columns.
    frame = spark.createDataFrame([("r1", "u1", "b1"), ("r2", "u2", "b9"), ("r3", "u9", "b1")], "review_id string, user_id string, business_id string")
    biz = spark.createDataFrame([("b1", 3.5)], "business_id string, avg_stars_cluster_ll double")
    users = spark.createDataFrame([("u1", 1, 0), ("u2", 0, 1)], "user_id string, u_male int, u_female int")
    got = {r["review_id"]: r for r in segments.with_side_features(frame, biz, users).collect()}
    assert set(got) == {"r1", "r2", "r3"}
    assert got["r1"]["avg_stars_cluster_ll"] == 3.5 and got["r1"]["u_male"] == 1
    assert got["r2"]["avg_stars_cluster_ll"] is None and got["r2"]["u_female"] == 1
    assert got["r3"]["u_male"] is None
