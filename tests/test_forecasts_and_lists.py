"""Backtests, stars from texts, common likes, list quality and streamed profiles on small or brute-force cases."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldstar.operators import backtest, liked_together, text_stars
from coldstar.plans import forecasts, scoring
from coldstar.sources import schemas
from coldstar.streaming import profiles

import oracle


def test_days_as_written(spark):
    days = {
        "2012-03-09": datetime.date(2012, 3, 9), "2012/03/09": datetime.date(2012, 3, 9), "3/9/2012": datetime.date(2012, 3, 9),
        "03/09/2012": datetime.date(2012, 3, 9), "2012-02-30": None, "13/1/2012": None, "2012-03/09": None, "": None, "2012-03-09 ": None, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in days], "date string").select("date", backtest.written_day("date").alias("day"))
    assert {r["date"]: r["day"] for r in rows.collect()} == days


def test_backtest_looks_only_back(spark):
    rated = [("u", "b", 4, "2012-01-05"), ("u", "c", 2, "2012-01-20"), ("u", "b", 5, "2/1/2012"), ("v", None, 1, "2012/02/03"), ("v", "d", 3, "2012-04-01")]
    found = backtest.monthly_backtest(spark.createDataFrame(rated, "user_id string, business_id string, stars long, date string"))
    february, april = datetime.date(2012, 2, 1), datetime.date(2012, 4, 1)
    # Mean 3 before February, business b one above it; mean 3 before April, reviewer v two below.
    assert {tuple(r) for r in found.collect()} == {
        (february, True, True, 1, 1.0, 2.0), (february, False, False, 1, 2.0, 2.0), (april, True, False, 1, 2.0, 0.0),
    }


def test_common_likes_of_a_user_in_parts(spark, monkeypatch):
    monkeypatch.setattr(liked_together, "LIKES_AT_ONCE", 3)
    likes = [(user, f"b{n}", n % 3 > 0) for user, last in (("u", 20), ("v", 8), ("w", 1)) for n in range(last)]
    found = liked_together.common_likes(spark.createDataFrame(likes, "user_id string, business_id string, can_list boolean"), 2)
    names = sorted(f"b{n}" for n in range(8))
    want = {(a, b, 2) for a in names for b in names if a < b and (int(a[1:]) % 3 or int(b[1:]) % 3)}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_tasks_that_count_common_likes_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(liked_together, "PAIRS_COUNTED", 5, raising=False)
    likes = [(user, f"b{n}", True) for user in "uv" for n in range(20)]
    found = liked_together.common_likes(spark.createDataFrame(likes, "user_id string, business_id string, can_list boolean"), 2)
    assert found.rdd.getNumPartitions() >= 2 * 190 / 5 and found.count() == 190


def test_text_tells_stars(spark, sf_large):
    scored = forecasts.stars_from_text(spark, sf_large)
    error, spread, low, high = scored.agg(F.sqrt(F.avg(F.pow("difference", F.lit(2)))), F.stddev("stars"), F.min("predicted"), F.max("predicted")).first()
    assert error <= 0.85 * spread
    assert low >= 1 and high <= 5


def test_stars_of_odd_texts(spark):
    # Invented review texts.
    texts = ["Great GOOD", "great good", "bad awful", "Straße", "STRASSE", " \n ", "", None, "!?"]
    rows = [(f"{fold}-{n}-{k}", None if k else (5, 5, 1, 3, 3, 2, 4, 4, 3)[n], text, fold) for fold in range(3) for n, text in enumerate(texts) for k in range(2)]
    schema = "review_id string, stars long, text string, fold int"
    found = text_stars.stars_from_text(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows)
    predicted = {r["review_id"]: r["predicted"] for r in found}
    assert all((r["difference"] is None) == (r["stars"] is None) for r in found)
    for fold in range(3):
        of = [predicted[f"{fold}-{n}-1"] for n in range(len(texts))]
        assert of[0] == of[1] > of[2] and of[3] == of[4]
        assert of[5:8] == pytest.approx([30 / 9] * 3)
    unrated = text_stars.stars_from_text(spark.createDataFrame([("a", None, "words", 0)], schema)).collect()
    assert unrated[0]["predicted"] == text_stars.NO_STARS
    assert text_stars.stars_from_text(spark.createDataFrame([], schema)).count() == 0


def test_profiles_go_on_after_a_stop(spark, odd_dir):
    reviews = spark.read.schema(schemas.REVIEWS).parquet(os.path.join(odd_dir, "reviews.parquet"))
    parts, source, work = (tempfile.mkdtemp(prefix=f"profiles-{name}-") for name in ("parts", "source", "work"))
    # Every review arrives twice, most of them in different files.
    reviews.union(reviews).repartition(4, F.rand(3)).write.mode("overwrite").parquet(parts)
    files = sorted(name for name in os.listdir(parts) if name.endswith(".parquet"))
    for some in (files[:2], files[2:]):
        for name in some:
            shutil.copy(os.path.join(parts, name), source)
        got = oracle.spark_rows(profiles.run_profile_stream(spark, source, work, files_per_batch=1))
    # The last batch was written, but its end wasn't noted: it runs again.
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = oracle.spark_rows(profiles.run_profile_stream(spark, source, work))
    want = oracle.spark_rows(profiles.profiles_of(reviews))
    assert got == want
    assert again == want
