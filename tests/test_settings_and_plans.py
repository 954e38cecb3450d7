"""Results that must not follow Spark's settings, and plans that must hold for large tables."""

from __future__ import annotations

import pytest

from coldstar.functions.stats import exact_quantiles
from coldstar.operators import text
from coldstar.operators.features import geo_cluster_means
from coldstar.plans import scoring, validation
from coldstar.sources.tables import Tables


@pytest.fixture
def settings(spark):
    """Sets options of the session and puts them back afterwards."""
    before = {}

    def change(**options):
        for name, value in options.items():
            key = f"spark.sql.{name.replace('__', '.')}"
            before.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def test_clusters_ignore_partition_settings(spark, settings):
    rows = [(f"b{k}", (k * 37 % 101) / 7, (k * 53 % 97) / 5, float(k % 5)) for k in range(300)]
    shops = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double")
    first = {tuple(r) for r in geo_cluster_means(shops, k=5).collect()}
    settings(shuffle__partitions="3", adaptive__coalescePartitions__enabled="false")
    again = {tuple(r) for r in geo_cluster_means(shops.repartition(7), k=5).collect()}
    assert {r[:2] for r in first} == {r[:2] for r in again} and len(first) == 300
    with pytest.raises(RuntimeError, match="still move"):
        geo_cluster_means(shops, k=5, max_iter=1)


def test_quantiles_need_no_cartesian_product(spark, settings):
    settings(autoBroadcastJoinThreshold="-1")
    rows = spark.range(100).selectExpr("id % 2 as g", "id as x")
    for groups in ([], ["g"]):
        plan = exact_quantiles(rows, groups, "x", [0.5])._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "Broadcast" in plan


def test_every_request_is_scored_once_and_segment_0_by_the_baseline(spark, sf_small):
    got = {(r["review_id"], r["segment"]): r["stars"] for r in scoring.segment_linear(spark, sf_small).collect()}
    want = {(r["review_id"], r["segment"]) for r in scoring.route_request_segments(spark, sf_small).collect()}
    base = {r["review_id"]: r["stars"] for r in scoring.bias_baseline_submission(spark, sf_small).collect()}
    assert set(got) == want and len(got) == len(base)
    assert all(abs(stars - base[review]) < 1e-9 for (review, segment), stars in got.items() if segment == 0)


def test_words_are_counted_inside_their_review(spark):
    reviews = spark.createDataFrame([("r1", "b-side: Bee bee the tea, bee TEA"), ("r2", "bee"), ("r3", ""), ("r4", None), (None, "tea")], "review_id string, text string")
    counts = text.review_tokens(reviews, spark.createDataFrame([("the",)], "word string"))
    assert sorted(map(tuple, counts.where("review_id is not null").collect())) == [("r1", "bee", 3), ("r1", "side", 1), ("r1", "tea", 2), ("r2", "bee", 1)]
    assert [tuple(r) for r in counts.where("review_id is null").collect()] == [(None, "tea", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "hashpartitioning" not in plan


def test_segments_share_the_joined_profiles(spark, sf_small):
    vectors = validation.segment_vectors(Tables(spark, sf_small), with_folds=True)
    for rows in vectors.values():
        assert rows._jdf.queryExecution().executedPlan().toString().count("InMemoryTableScan") > 1
    validation.release(vectors)
