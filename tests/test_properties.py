"""Laws the jobs must keep: repeatability, partitions, bijections, round trips,
brute-force agreement and restart safety."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldstar.operators import evaluation
from coldstar.plans import feature_tables, profiling, scoring, validation
from coldstar.sources import files, ingest
from coldstar.sources.tables import Tables
from coldstar.streaming import requests as request_stream

import oracle


def test_splits_ignore_row_order_and_partitioning(spark, sf_mid):
    ids = Tables(spark, sf_mid).reviews.select("review_id")
    a = oracle.spark_rows(evaluation.assign_folds(ids))
    b = oracle.spark_rows(evaluation.assign_folds(ids.repartition(3).orderBy(F.rand(5))))
    assert a == b
    folds = validation.assign_folds(spark, sf_mid)
    assert folds.count() == folds.select("review_id").distinct().count() == ids.distinct().count()
    parts = validation.holdout_split(spark, sf_mid).groupBy("part").count().collect()
    share = {r["part"]: r["count"] for r in parts}
    assert 0.6 < share["fit"] / sum(share.values()) < 0.8


def test_routing_partitions_the_requests(spark, odd_dir):
    routed = scoring.route_request_segments(spark, odd_dir)
    requests = Tables(spark, odd_dir).requests.filter("split = 'final'").select("review_id", "user_id", "business_id").collect()
    found = routed.select("review_id", "user_id", "business_id").collect()
    assert len(found) == len(set(found)) and set(found) == set(requests)
    assert {r[0] for r in routed.select("segment").distinct().collect()} <= {0, 1, 2, 3, 4, 5}


def test_approximate_quantiles_are_within_rank_tolerance(spark, sf_mid):
    t = Tables(spark, sf_mid)
    values = profiling.main_measures(t).filter(F.col("value").isNotNull())
    got = profiling.approx_column_quantiles(spark, sf_mid).collect()
    by_measure = {}
    for r in values.collect():
        by_measure.setdefault(r["measure"], []).append(r["value"])
    for r in got:
        xs = np.sort(np.array(by_measure[r["measure"]]))
        n = len(xs)
        lo = np.searchsorted(xs, r["value"], side="left") + 1
        hi = np.searchsorted(xs, r["value"], side="right")
        assert hi >= lo, "value must be one of the measure's values"
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
    for m in by_measure:
        vals = [r["value"] for r in sorted((x for x in got if x["measure"] == m), key=lambda x: x["p"])]
        assert vals == sorted(vals)


def test_exact_median_matches_numpy(spark, sf_mid):
    summary = {r["measure"]: r for r in profiling.column_summary(spark, sf_mid).collect()}
    values = profiling.main_measures(Tables(spark, sf_mid)).filter(F.col("value").isNotNull()).collect()
    by_measure = {}
    for r in values:
        by_measure.setdefault(r["measure"], []).append(r["value"])
    for m, xs in by_measure.items():
        assert summary[m]["median"] == pytest.approx(float(np.median(xs)))


def test_density_matches_brute_force(spark, sf_mid):
    got = profiling.rating_density(spark, sf_mid).orderBy("point").collect()
    xs = np.array([
        r[0] for r in Tables(spark, sf_mid).reviewers_in("training").select("average_stars").collect() if r[0] is not None
    ])
    n = len(xs)
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    bw = 0.9 * min(np.std(xs, ddof=1), (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(xs.min() - 3 * bw, xs.max() + 3 * bw, 512)
    dens = np.exp(-((grid[:, None] - xs[None, :]) / bw) ** 2 / 2).sum(1) / (n * bw * math.sqrt(2 * math.pi))
    assert len(got) == 512
    assert got[0]["bandwidth"] == pytest.approx(bw)
    assert np.allclose([r["x"] for r in got], grid)
    assert np.allclose([r["density"] for r in got], dens)


def test_geo_clusters_are_stable_and_nearest(spark, sf_mid):
    a = feature_tables.geo_cluster_means(spark, sf_mid).collect()
    b = feature_tables.geo_cluster_means(spark, sf_mid).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    coords = {
        r["business_id"]: (r["latitude"], r["longitude"])
        for r in Tables(spark, sf_mid).businesses_in("training").collect()
    }
    members = {}
    for r in a:
        members.setdefault(r["cluster"], []).append(np.array(coords[r["business_id"]]))
    centres = {k: np.mean(v, axis=0) for k, v in members.items()}
    for r in a:
        p = np.array(coords[r["business_id"]])
        own = ((p - centres[r["cluster"]]) ** 2).sum()
        assert all(own <= ((p - c) ** 2).sum() + 1e-9 for c in centres.values())


def test_review_text_round_trips_through_csv(spark):
    # Made-up review texts with separators, quotes, newlines, padding and accents.
    rows = [
        ("u1", "b1", 'He said "hi", then left.\nSecond line, too'),
        ("u2", "b2", "  padded both sides  "),
        ("u3", "b3", ""),
        ("u4", "b4", None),
        ("u5", "b5", "Crème brûlée 🍮\r\nend"),
    ]
    df = spark.createDataFrame(rows, "user_id string, business_id string, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "text")
    files.export_review_text(df, path)
    back = files.read_review_text(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_ingest_writes_clean_tables_and_reruns_identically(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = {(r["entity"], r["split"]): r for r in ingest.ingest_entity_tables(spark, odd_dir, out).collect()}
    first = spark.read.parquet(os.path.join(out, "review")).count()
    ingest.ingest_entity_tables(spark, odd_dir, out)
    assert spark.read.parquet(os.path.join(out, "review")).count() == first == counts[("review", "training")]["rows_written"]
    for r in counts.values():
        assert r["rows_written"] == r["rows_read"] - r["duplicates_dropped"] - r["rows_quarantined"]
    bad = spark.read.parquet(os.path.join(out, "quarantine", "review"))
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert bad.count() == counts[("review", "training")]["rows_quarantined"]


def _split_files(spark, src: str, folder: str, parts: int, seed: int) -> None:
    df = spark.read.parquet(src).orderBy(F.rand(seed))
    rows = df.collect()
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))


def _flatten(folder: str) -> str:
    flat = folder + "-files"
    os.makedirs(flat)
    for d in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, d, f), os.path.join(flat, f"{d}-{f}"))
    return flat


def test_request_stream_matches_batch_whatever_the_batches(spark, odd_dir):
    want = oracle.spark_rows(scoring.bias_baseline_submission(spark, odd_dir))
    for seed, parts in ((1, 3), (2, 5)):
        folder = tempfile.mkdtemp(prefix="req-src-")
        _split_files(spark, os.path.join(odd_dir, "requests.parquet"), folder, parts, seed)
        work = tempfile.mkdtemp(prefix="req-stream-")
        got = request_stream.run_request_stream(spark, odd_dir, _flatten(folder), work, files_per_batch=1)
        assert oracle.spark_rows(got) == want


def test_cross_validation_resumes_and_averages(spark, sf_small):
    progress = tempfile.mkdtemp(prefix="cv-")
    first = validation.cross_validate(spark, sf_small, trees=(5,), depths=(4,), progress_dir=progress)
    rows = first.collect()
    assert {r["segment"] for r in rows} == {1, 2, 3, 4, 5}
    for r in rows:
        assert len(r["fold_mse"]) == 3
        assert r["mean_mse"] == pytest.approx(sum(r["fold_mse"]) / 3)
    again = validation.cross_validate(spark, sf_small, trees=(5,), depths=(4,), progress_dir=progress)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_segment_forest_rerun_skips_finished_segments(spark, sf_small):
    out = tempfile.mkdtemp(prefix="forest-")
    first = scoring.segment_forest_submission(spark, sf_small, out)
    a = oracle.spark_rows(first)
    stamp = os.path.getmtime(os.path.join(out, "segments", "segment=1", "_SUCCESS"))
    second = scoring.segment_forest_submission(spark, sf_small, out)
    assert os.path.getmtime(os.path.join(out, "segments", "segment=1", "_SUCCESS")) == stamp
    assert oracle.spark_rows(second) == a
    sub = files.read_predictions(spark, os.path.join(out, "submission"))
    assert sub.count() == Tables(spark, sf_small).final_requests().count()
    assert sub.filter((F.col("stars") < 1) | (F.col("stars") > 5) | F.col("stars").isNull()).count() == 0


def test_exact_quantiles_match_numpy_on_odd_groups(spark):
    from coldstar.functions.stats import exact_quantiles

    rng = np.random.default_rng(11)
    rows = [("hot", float(x)) for x in rng.normal(size=30000)]
    rows += [("ties", float(x)) for x in rng.integers(0, 4, size=3000)]
    rows += [("one", 5.0), ("two", -1.0), ("two", 3.0), ("nulls", None), ("nulls", 2.0), ("nulls", 2.0)]
    rows += [("same", 7.5)] * 50
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["g"], "x", probs).collect()
    by_group = {}
    for g, x in rows:
        if x is not None:
            by_group.setdefault(g, []).append(x)
    assert len(got) == len(by_group) * len(probs)
    for r in got:
        assert r["value"] == pytest.approx(float(np.quantile(np.array(by_group[r["g"]]), r["p"])), rel=1e-12, abs=1e-12)
    whole = exact_quantiles(df, [], "x", [0.5]).collect()
    assert whole[0]["value"] == pytest.approx(float(np.median([x for _, x in rows if x is not None])))


def test_recommend_unseen_matches_brute_force_with_clipping_and_ties(spark):
    from coldstar.functions import columns as C
    from coldstar.operators import recommend

    # Made-up businesses, reviewers and queries: one large group with runs of
    # equal biases, users whose bias clips predictions at 5 or at 1, reviewed
    # candidates, an unknown user and a NULL user.
    rng = np.random.default_rng(5)
    mu = 3.5
    biz, bias = [], {}
    for i in range(300):
        zip_code = "85001" if i < 240 else "85002"
        cats = ["Food"] if i % 3 else ["Food", "Bars"]
        biz.append((f"b{i:03d}", f"Name {i}", "Town", f"1 Main St {zip_code}", cats, bool(i % 7), 0.0))
        bias[f"b{i:03d}"] = float(rng.choice([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5])) if i % 11 else None
    users = {"hi": 1.4, "lo": -2.4, "mid": 0.1, "edge": 0.0, "floor": -3.4, "ceiling": 3.0}
    reviews = [("hi", f"b{i:03d}") for i in range(0, 240, 4)] + [("lo", f"b{i:03d}") for i in range(1, 240, 9)]
    queries = [(1, "hi", "Food", "85001"), (2, "lo", "Food", "85001"), (3, "mid", "Food", "85001"),
               (4, "ghost", "Bars", "85001"), (5, None, "Food", "85002"), (6, "edge", "Bars", "85002"),
               (7, "hi", "Food", "99999"), (8, "mid", "Food", " 85001 "), (9, "floor", "Bars", "85002"),
               (10, "floor", "Food", "85002"), (11, "ceiling", "Food", "85001"), (12, "edge", "Food", "85001"),
               (13, "floor", "Food", "85001")]
    k = 5
    bdf = spark.createDataFrame(biz, "business_id string, name string, city string, full_address string, categories array<string>, open boolean, stars double")
    rdf = spark.createDataFrame(reviews, "user_id string, business_id string")
    qdf = spark.createDataFrame(queries, "query_id bigint, user_id string, category string, zip_code string")
    ub = spark.createDataFrame(list(users.items()), "user_id string, ub double")
    bb = spark.createDataFrame(list(bias.items()), "business_id string, bb double")
    mdf = spark.createDataFrame([(mu,)], "mu double")
    got = recommend.recommend_unseen(qdf, rdf, bdf, ub, bb, mdf, k=k).collect()

    seen = set(reviews)
    want = []
    for qid, user, cat, zc in queries:
        z = zc.strip()
        if not z.isdigit():
            continue
        x = mu + users.get(user, 0.0)
        rows = []
        for bid, _, _, addr, cats, is_open, _ in biz:
            if is_open and cat in cats and addr.split(" ")[-1] == z and (user, bid) not in seen:
                p = min(5.0, max(1.0, x + (bias[bid] if bias[bid] is not None else 0.0)))
                rows.append((-p, bid))
        for rank, (neg, bid) in enumerate(sorted(rows)[:k], start=1):
            want.append((qid, rank, bid, -neg))
    got_rows = sorted((r["query_id"], r["rank"], r["business_id"], r["predicted"]) for r in got)
    assert [g[:3] for g in got_rows] == sorted(w[:3] for w in want)
    for g, w in zip(got_rows, sorted(want)):
        assert g[3] == pytest.approx(w[3])


def test_running_sum_within_groups_matches_brute_force(spark):
    from coldstar.operators import prepare

    # Made-up rows: one hot group holding most rows, small groups, 0/1 weights.
    rng = np.random.default_rng(9)
    rows = [("hot", int(i), float(rng.integers(0, 50)), int(rng.integers(0, 2))) for i in range(5000)]
    rows += [(f"g{j}", int(i), float(i % 3), 1) for j in range(20) for i in range(j + 1)]
    df = spark.createDataFrame(rows, "g string, id bigint, v double, w int").repartition(5)
    got = prepare.running_sum_within(df, ["g"], [F.desc("v"), F.asc("id")], F.col("w"), "s", partitions=7).collect()
    want = {}
    by_group = {}
    for g, i, v, w in rows:
        by_group.setdefault(g, []).append((-v, i, w))
    for g, items in by_group.items():
        total = 0
        for _, i, w in sorted(items):
            total += w
            want[(g, i)] = total
    assert {(r["g"], r["id"]): r["s"] for r in got} == want
