"""Worked cases of the small helpers that choose columns, shift ratings and compare keys."""

from __future__ import annotations

from coldstar.operators import prepare


def test_columns_are_kept_by_pattern_and_dropped_by_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "b_stars int, b_city int, u_stars int, votes int")
    assert prepare.project(df, "^b_").columns == ["b_stars", "b_city"]
    assert prepare.project(df, drop=["votes", "absent"]).columns == ["b_stars", "b_city", "u_stars"]
    assert prepare.project(df, "stars$", drop=["u_stars"]).columns == ["b_stars"]


def test_stars_become_classes_and_back(spark):
    df = spark.createDataFrame([(1, 5.0, 3), (None, 1.5, 4)], "label int, b_stars double, n int")
    classes = prepare.shift_ratings(df, ["label", "b_stars"])
    assert [tuple(r) for r in classes.collect()] == [(0, 4.0, 3), (None, 0.5, 4)]
    assert prepare.shift_ratings(classes, ["label", "b_stars"], by=1).collect() == df.collect()


def test_shared_keys_are_distinct_and_not_null(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("x", 1), (None, 2), ("z", 3), ("x", 4)], "k string, n int")
    assert [r["k"] for r in prepare.shared_keys(a, b, "k").collect()] == ["x"]


def test_entities_come_back_once(spark):
    flat = spark.createDataFrame([("r1", "u1", "Ann"), ("r2", "u1", "Ann"), ("r3", None, None), ("r4", "u2", None)], "r string, u string, name string")
    assert {tuple(r) for r in prepare.distinct_entities(flat, "u", ["name"]).collect()} == {("u1", "Ann"), ("u2", None)}
