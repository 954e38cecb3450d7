"""Tables stored as folders, a checkpoint folder given as a URI, and rows at the edge of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import profiling, text
from coldstar.plans import scoring
from coldstar.session import scratch_path
from coldstar.sources import schemas
from coldstar.streaming import requests as request_stream


@pytest.fixture(scope="module")
def foldered(spark, sf_small, tmp_path_factory):
    """The small tables, each written as a folder of several part files."""
    folder = str(tmp_path_factory.mktemp("foldered"))
    for name in schemas.TABLES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("streamed, batch", [
    (request_stream.run_request_stream, scoring.bias_baseline_submission),
])
def test_streams_read_folders_and_write_to_uris(spark, foldered, streamed, batch):
    table = "requests" if batch is scoring.bias_baseline_submission else "rec_queries"
    work = "file://" + scratch_path(spark, "stream-test").removeprefix("file://")
    want = batch(spark, foldered)
    got = streamed(spark, foldered, f"{foldered}/{table}.parquet", work).select(want.columns)
    rounded = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in want.dtypes]
    assert want.count() > 0
    assert sorted(map(str, got.select(rounded).collect())) == sorted(map(str, want.select(rounded).collect()))


def test_review_of_stop_words_keeps_its_row(spark):
    reviews = spark.createDataFrame([("r1", "u", "b", "the and the"), ("r2", "u", "b", "good food")], "review_id string, user_id string, business_id string, text string")
    lexicon = spark.createDataFrame([("good", 3), ("the", 5)], "word string, score int")
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    scored = text.review_sentiment(reviews, lexicon, stops)
    assert {tuple(r) for r in scored.collect()} == {("r1", 0.0, 0), ("r2", 3.0, 1)}
    assert {(r["n_reviews"], r["mean_score"]) for r in text.entity_sentiment(scored, reviews).collect()} == {(2, 1.5)}


def test_postcodes_and_checkin_keys(spark):
    rows = spark.createDataFrame([("0000000000000085001", "1 Main St 85001\n", {"7-1": 2, "7-1\n": 4, "07-1": 8})], "zip string, address string, info map<string,bigint>")
    got = rows.select(C.query_postcode("zip"), C.postcode_or_unknown("address"), C.sum_slots(C.checkin_slots("info"))).first()
    assert tuple(got) == (85001, "unknown", 2)


def test_correlation_of_a_constant_is_null(spark):
    points = spark.createDataFrame([(3.7, float(k), 1) for k in range(3)], "x double, y double, w int")
    assert profiling.weighted_corr(points, "x", "y", "w").first()["corr"] is None
