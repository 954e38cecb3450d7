"""Validation jobs: repeatable splits, hold-out errors, parameter searches,
and the evaluation and blending of saved model outputs.

Each job takes a Spark session and the folder holding the tables.  Searches
assemble each segment's feature vectors once, keep them cached while the
grid is fitted, and fit several grid points at a time.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldstar.functions import columns as C
from coldstar.operators import baselines, blending, evaluation, models, prepare, segments
from coldstar.plans.scoring import (
    als_predictions, baseline_inputs, boosting_settings, forest_settings, global_forest_scores,
    linear_settings, logistic_settings, numbered_ratings, routed_requests, segment_model_scores, Side,
)
from coldstar.session import shared_dir
from coldstar.sources.tables import Tables

HOLDOUT_TREES = (10, 20, 30, 40)
HOLDOUT_DEPTHS = (2, 4, 6, 8, 10, 12)
CV_TREES = (5, 10, 15, 20, 25, 30)
CV_DEPTHS = (4, 6, 8, 10)
ALS_GRID = tuple([(r, 0.3) for r in (8, 10, 20, 25, 70, 100)] + [(100, g) for g in (0.1, 0.2, 0.5)])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 fit and validation parts by the MD5 hash of review_id."""
    r = Tables(spark, data_dir).reviews.select("review_id")
    return evaluation.holdout_split(r)


HASH_SQL = "(('0x' || substr(md5(review_id), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"

HOLDOUT_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN {HASH_SQL} >= 0.7 THEN 'validation' ELSE 'fit' END AS part
FROM (SELECT DISTINCT review_id FROM reviews)
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three disjoint folds by the same hash."""
    r = Tables(spark, data_dir).reviews.select("review_id")
    return evaluation.assign_folds(r)


ASSIGN_FOLDS_SQL = f"""
SELECT review_id, (CASE WHEN {HASH_SQL} < 0.33 THEN 0 WHEN {HASH_SQL} < 0.66 THEN 1 ELSE 2 END)::INT AS fold
FROM (SELECT DISTINCT review_id FROM reviews)
"""


def holdout_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-baseline validation RMSE per segment, mu from the fit part only."""
    t = Tables(spark, data_dir)
    split = evaluation.holdout_split(t.rated_reviews())
    fit = split.filter(F.col("part") == "fit")
    valid = split.filter(F.col("part") == "validation").select("review_id", "user_id", "business_id", "stars")
    b = baseline_inputs(t, fit)
    routed = routed_requests(t, valid)
    scored = baselines.bias_baseline(
        routed.withColumnRenamed("stars", "label"), b.mu, b.users, b.businesses, keep=("segment", "label")
    )
    return evaluation.rating_error(scored, "label", "stars", ["segment"]).select("segment", "n", "rmse")


HOLDOUT_BASELINE_ERROR_SQL = f"""
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE stars IS NOT NULL),
s AS (SELECT *, {HASH_SQL} >= 0.7 AS is_valid FROM r),
mu AS (SELECT avg(stars::DOUBLE) AS mu FROM s WHERE NOT is_valid),
u0 AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
um AS (SELECT avg(average_stars) AS ma FROM u0),
ub AS (SELECT user_id, CASE WHEN a IS NULL OR a < 0.01 THEN 0.0 ELSE a - mu END AS ub
       FROM (SELECT user_id, CASE WHEN average_stars < 1 THEN ma ELSE average_stars END AS a FROM u0, um), mu),
bb AS (SELECT business_id, CASE WHEN stars IS NULL OR stars < 0.01 THEN 0.0 ELSE stars - mu END AS bb
       FROM (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'), mu),
v AS (SELECT review_id, user_id, business_id, stars FROM s WHERE is_valid),
f AS (SELECT v.*,
        user_id IN (SELECT user_id FROM reviewers WHERE split = 'training' AND review_count IS NOT NULL) AS tu,
        business_id IN (SELECT business_id FROM businesses WHERE split = 'training' AND review_count IS NOT NULL) AS tb,
        user_id IN (SELECT user_id FROM reviewers WHERE split = 'final' AND review_count IS NOT NULL) AS fu,
        business_id IN (SELECT business_id FROM businesses WHERE split = 'final' AND review_count IS NOT NULL) AS fb
      FROM v),
p AS (SELECT (CASE WHEN tu AND tb THEN 1 WHEN tb THEN 2 WHEN tu THEN 3 WHEN fu AND fb THEN 4 WHEN fb THEN 5 ELSE 0 END)::INT AS segment,
             stars, greatest(1.0, least(5.0, mu + coalesce(ub, 0) + coalesce(bb, 0))) AS pred
      FROM f CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN bb USING (business_id))
SELECT segment, count(*) AS n, sqrt(avg((stars - pred) ^ 2)) AS rmse FROM p GROUP BY segment
"""


# -- searches -------------------------------------------------------------------------
def segment_vectors(t: Tables, with_folds: bool, side: Side | None = None) -> dict[int, DataFrame]:
    """Assembled (review_id, features, label, part|fold) rows per segment, cached; ``side`` adds side columns.

    The profiles are joined once, for all segments.
    """
    wide = segments.training_frame(t)
    if side:
        wide = segments.with_side_features(wide, *side)
    wide = wide.persist()
    encoder = segments.category_encoder(t)

    def vectors(seg: segments.Segment) -> DataFrame:
        seg = seg.with_side_columns() if side else seg
        rows = segments.segment_training_rows(wide, seg)
        vec = models.assemble_features(rows, seg, encoder).select("review_id", models.FEATURES, "label")
        vec = evaluation.assign_folds(vec) if with_folds else evaluation.holdout_split(vec)
        kept = models.stable_partitions(vec).persist()
        # Filled now, while the joined profiles are at hand.
        kept.count()
        return kept

    wide.count()
    made = evaluation.run_parallel([lambda seg=seg: vectors(seg) for seg in segments.SEGMENTS.values()], len(segments.SEGMENTS))
    wide.unpersist()
    return dict(zip(segments.SEGMENTS, made))


def with_short_plans(t: Tables, vectors: dict[int, DataFrame]) -> dict[int, DataFrame]:
    """The same rows, cached anew without the plan behind them, which every job of a fit would send along."""
    shared_dir(t.spark)
    cut = {k: rows.checkpoint().persist() for k, rows in vectors.items()}
    release(vectors)
    return cut


def release(vectors: dict[int, DataFrame]) -> None:
    for rows in vectors.values():
        rows.unpersist()


def holdout_search(spark: SparkSession, data_dir: str, trees=HOLDOUT_TREES, depths=HOLDOUT_DEPTHS, parallelism: int = 8) -> DataFrame:
    """Validation MSE of segment forests over a trees-by-depth grid; best per segment.

    One forest per number of trees is grown to the greatest depth and judged at all of them.
    """
    vecs = segment_vectors(Tables(spark, data_dir), with_folds=False)

    def judged(k: int, n: int) -> list[tuple]:
        fit, valid = (vecs[k].filter(F.col("part") == part) for part in ("fit", "validation"))
        errors = evaluation.errors_by_depth(models.forest(n, seed=42 + k), fit, valid, depths)
        return [(k, n, d, mse) for d, mse in zip(depths, errors)]

    found = evaluation.run_parallel([lambda k=k, n=n: judged(k, n) for k in vecs for n in trees], parallelism)
    release(vecs)
    res = spark.createDataFrame([row for rows in found for row in rows], "segment int, trees int, depth int, mse double")
    return evaluation.mark_best(res, "segment", "mse", ["trees", "depth"])


def validation_curve(spark: SparkSession, data_dir: str, param: str = "depth") -> DataFrame:
    """Hold-out MSE of segment forests by ``param`` (``depth`` or ``trees``),
    the best over the other parameter at each value, best value marked."""
    if param not in ("depth", "trees"):
        raise ValueError(f"unknown search parameter: {param}")
    return evaluation.validation_curve(holdout_search(spark, data_dir).drop("best"), param, "mse")


CV_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.IntegerType()),
        T.StructField("trees", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("fold_mse", T.ArrayType(T.DoubleType())),
        T.StructField("mean_mse", T.DoubleType()),
    ]
)


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    trees=CV_TREES,
    depths=CV_DEPTHS,
    progress_dir: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Three-fold cross-validated MSE of segment forests over a grid.

    One forest per number of trees and fold is grown to the greatest depth and
    judged at all of them.  With ``progress_dir`` each finished grid point is
    saved as its own small table and skipped on a rerun, so a stopped search
    resumes at the first unfinished point.
    """
    vecs = segment_vectors(Tables(spark, data_dir), with_folds=True)

    def judged(k: int, n: int) -> list[tuple]:
        @cache
        def errors() -> list[tuple]:
            folds = [(vecs[k].filter(F.col("fold") != f), vecs[k].filter(F.col("fold") == f)) for f in range(3)]
            return list(zip(*[evaluation.errors_by_depth(models.forest(n, seed=42 + k), fit, held, depths) for fit, held in folds]))

        def point(at: int) -> tuple:
            fold_mse = [float(mse) for mse in errors()[at]]
            return (k, n, depths[at], fold_mse, sum(fold_mse) / 3.0)

        return [
            evaluation.saved_point(spark, progress_dir, f"seg{k}_t{n}_d{d}", CV_SCHEMA, lambda at=at: point(at))
            for at, d in enumerate(depths)
        ]

    found = evaluation.run_parallel([lambda k=k, n=n: judged(k, n) for k in vecs for n in trees], parallelism)
    release(vecs)
    return spark.createDataFrame([row for rows in found for row in rows], CV_SCHEMA)


def als_parameter_search(spark: SparkSession, data_dir: str, grid=ALS_GRID, parallelism: int = 3) -> DataFrame:
    """Validation RMSE of factorisation over the baseline for ranks and regularisations.

    All fits share the split and the numbered ratings.
    """
    t = Tables(spark, data_dir)
    shared_dir(spark)
    split = evaluation.holdout_split(t.rated_reviews().select("review_id", "user_id", "business_id", "stars")).checkpoint()
    fit = split.filter(F.col("part") == "fit").drop("part")
    valid = split.filter(F.col("part") == "validation").drop("part")
    labels = valid.select("review_id", F.col("stars").cast("double").alias("label"))
    numbered = numbered_ratings(spark, fit, baselines.global_mean(fit))

    def run(rank: int, reg: float):
        preds, _, _, _ = als_predictions(t, valid, fit, rank=rank, reg=reg, need_profiles=False, numbered=numbered)
        r = preds.join(labels, "review_id").agg(
            F.count("*").alias("n"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("stars"), 2))).alias("rmse")
        ).first()
        return (rank, float(reg), int(r["n"]), float(r["rmse"]))

    rows = evaluation.run_parallel([lambda a=a: run(*a) for a in grid], parallelism)
    numbered.ratings.unpersist()
    return spark.createDataFrame(rows, "rank int, reg double, n bigint, rmse double")


def als_holdout(t: Tables, rank: int = 100, iters: int = 25, reg: float = 0.3, seed: int = 10) -> DataFrame:
    """Hold-out RMSE of factorisation against the bias baseline on the rows it scores.

    Fitted on the fit part; validation reviews whose user and business were
    fitted get factorisation scores.  Returns one row ``n, als_rmse,
    baseline_rmse, mean_rmse`` over those rows, both baselines also from
    the fit part.
    """
    split = evaluation.holdout_split(t.rated_reviews())
    fit = split.filter(F.col("part") == "fit").drop("part")
    valid = split.filter(F.col("part") == "validation").drop("part")
    preds, _, _, _ = als_predictions(t, valid, fit, rank=rank, iters=iters, reg=reg, seed=seed, need_profiles=False)
    b = baseline_inputs(t, fit)
    base = baselines.bias_baseline(valid, b.mu, b.users, b.businesses).withColumnRenamed("stars", "base")
    rows = (
        preds.filter(F.col("source") == "als")
        .join(base, "review_id")
        .join(valid.select("review_id", F.col("stars").cast("double").alias("label")), "review_id")
        .crossJoin(F.broadcast(b.mu))
    )
    return rows.agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("stars"), 2))).alias("als_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("base"), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("mu"), 2))).alias("mean_rmse"),
    )


def segment_boosting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE per segment of the boosted trees against both baselines."""
    return segment_model_holdout(Tables(spark, data_dir), **boosting_settings())


def segment_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE per segment of the logistic whole-star predictions
    against both baselines (the bias baseline unrounded)."""
    return segment_model_holdout(Tables(spark, data_dir), **logistic_settings())


def segment_linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE per segment of the linear models against both baselines."""
    return segment_model_holdout(Tables(spark, data_dir), **linear_settings())


def global_forest_holdout(t: Tables) -> DataFrame:
    """Hold-out RMSE of the business-metadata forest against the global mean.

    Fitted on the fit part; validation reviews are scored with their
    training business profile.  One row ``n, model_rmse, mean_rmse``.
    """
    split = evaluation.holdout_split(t.rated_reviews())
    fit = split.filter(F.col("part") == "fit").drop("part")
    valid = split.filter(F.col("part") == "validation").drop("part")
    scored = global_forest_scores(t, valid.select("review_id", "business_id"), fit, business_split="training")
    mu = baseline_inputs(t, fit).mu
    rows = scored.join(valid.select("review_id", F.col("stars").cast("double").alias("label")), "review_id")
    return rows.crossJoin(F.broadcast(mu)).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("stars"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("mu"), 2))).alias("mean_rmse"),
    )


def global_forest_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the business-metadata forest against the global mean."""
    return global_forest_holdout(Tables(spark, data_dir))


def als_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of factorisation (rank 100, 25 iterations, regularisation
    0.3, seed 10) against both baselines on the validation rows it scores."""
    return als_holdout(Tables(spark, data_dir))


# -- saved model outputs ----------------------------------------------------------------
def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of each saved model per segment, best model marked."""
    t = Tables(spark, data_dir)
    p = t.model_predictions.filter(~C.is_missing("stars"))
    value = F.when(F.col("model") == "logistic", F.col("stars") + 1).otherwise(F.col("stars"))
    labels = t.rated_reviews().select("review_id", F.col("stars").cast("double").alias("label"))
    joined = p.join(labels, "review_id").select("model", "segment", "label", value.alias("v"))
    err = joined.groupBy("model", "segment").agg(
        F.count("*").alias("n"), F.avg(F.pow(F.col("label") - F.col("v"), 2)).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))
    # One row per (model, segment): a small table.
    best = err.groupBy(F.coalesce(F.col("segment"), F.lit(-2147483648)).alias("__s")).agg(F.min("mse").alias("__m"))
    return err.join(best, F.coalesce(err["segment"], F.lit(-2147483648)) == best["__s"]).select(
        "model", "segment", "n", "mse", "rmse", (F.col("mse") == F.col("__m")).alias("is_best")
    )


MODEL_ERROR_BY_SEGMENT_SQL = """
WITH p AS (SELECT DISTINCT ON (model, review_id) * FROM model_predictions WHERE stars IS NOT NULL AND NOT isnan(stars)),
r AS (SELECT DISTINCT ON (review_id) review_id, stars::DOUBLE AS label FROM reviews WHERE stars IS NOT NULL),
e AS (SELECT model, segment, count(*) AS n,
             avg((label - CASE WHEN model = 'logistic' THEN p.stars + 1 ELSE p.stars END) ^ 2) AS mse
      FROM p JOIN r USING (review_id) GROUP BY model, segment)
SELECT model, segment, n, mse, sqrt(mse) AS rmse,
       mse = min(mse) OVER (PARTITION BY segment) AS is_best FROM e
"""


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First available of factorisation, segment forest and baseline per review."""
    return blending.blend(Tables(spark, data_dir).model_predictions)


BLEND_PREDICTIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (model, review_id) * FROM model_predictions
           WHERE model IN ('als', 'forest', 'baseline')),
w AS (SELECT review_id,
        max(stars) FILTER (WHERE model = 'als' AND stars IS NOT NULL AND NOT isnan(stars)) AS a,
        max(stars) FILTER (WHERE model = 'forest' AND stars IS NOT NULL AND NOT isnan(stars)) AS f,
        max(stars) FILTER (WHERE model = 'baseline' AND stars IS NOT NULL AND NOT isnan(stars)) AS b
      FROM p GROUP BY review_id)
SELECT review_id, coalesce(a, f, b) AS stars,
       CASE WHEN a IS NOT NULL THEN 'als' WHEN f IS NOT NULL THEN 'forest' WHEN b IS NOT NULL THEN 'baseline' END AS source
FROM w
"""


def blend_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with forests on segments 1..n and the baseline elsewhere."""
    t = Tables(spark, data_dir)
    p = t.model_predictions
    wide = p.groupBy("review_id").agg(
        blending.model_value("baseline").alias("baseline"),
        blending.model_value("forest").alias("forest"),
        blending.model_value("als").alias("als"),
        F.max(F.when(F.col("model") == "forest", F.col("segment"))).alias("segment"),
    )
    labels = t.rated_reviews().select("review_id", F.col("stars").cast("double").alias("label"))
    rows = wide.filter(F.col("baseline").isNotNull()).join(labels, "review_id")
    return blending.blend_ladder(rows)


BLEND_LADDER_SQL = """
WITH p AS (SELECT DISTINCT ON (model, review_id) * FROM model_predictions),
w AS (SELECT review_id,
        max(stars) FILTER (WHERE model = 'baseline' AND stars IS NOT NULL AND NOT isnan(stars)) AS b,
        max(stars) FILTER (WHERE model = 'forest' AND stars IS NOT NULL AND NOT isnan(stars)) AS f,
        max(stars) FILTER (WHERE model = 'als' AND stars IS NOT NULL AND NOT isnan(stars)) AS a,
        max(segment) FILTER (WHERE model = 'forest') AS seg
      FROM p GROUP BY review_id),
r AS (SELECT DISTINCT ON (review_id) review_id, stars::DOUBLE AS label FROM reviews WHERE stars IS NOT NULL),
x AS (SELECT w.*, r.label FROM w JOIN r USING (review_id) WHERE b IS NOT NULL),
g AS (SELECT n::INT AS n, wa AS with_als FROM range(0, 6) t(n), (VALUES (false), (true)) v(wa))
SELECT g.n, g.with_als, count(*) AS rows,
       sqrt(avg((label - CASE WHEN g.with_als AND a IS NOT NULL THEN a
                              WHEN f IS NOT NULL AND seg <= g.n THEN f ELSE b END) ^ 2)) AS rmse
FROM x, g GROUP BY g.n, g.with_als
"""


def align_to_template(spark: SparkSession, data_dir: str, model: str = "forest") -> DataFrame:
    """One saved prediction of ``model`` for exactly the final requests."""
    t = Tables(spark, data_dir)
    template = t.requests.filter((F.col("split") == "final") & F.col("review_id").isNotNull())
    preds = t.model_predictions.filter(F.col("model") == model)
    return blending.align_to_template(template, preds)


ALIGN_TO_TEMPLATE_SQL = """
WITH q AS (SELECT DISTINCT review_id FROM requests WHERE split = 'final' AND review_id IS NOT NULL),
p AS (SELECT DISTINCT ON (review_id) review_id, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars
      FROM model_predictions WHERE model = 'forest')
SELECT q.review_id, p.stars FROM q LEFT JOIN p USING (review_id)
"""


def round_up_predictions(spark: SparkSession, data_dir: str, model: str = "forest") -> DataFrame:
    """Whole stars from saved predictions: integer part plus one, at most five."""
    p = Tables(spark, data_dir).model_predictions.filter(F.col("model") == model)
    return p.select("review_id", C.next_whole_star("stars").alias("stars"))


ROUND_UP_PREDICTIONS_SQL = """
SELECT review_id, CASE WHEN stars IS NULL OR isnan(stars) THEN NULL ELSE least(trunc(stars) + 1, 5)::BIGINT END AS stars
FROM (SELECT DISTINCT ON (review_id) * FROM model_predictions WHERE model = 'forest')
"""


def segment_model_holdout(t: Tables, estimator_for, **kw) -> DataFrame:
    """Hold-out RMSE per segment of a segment model against both baselines.

    Models are fitted on the fit part; validation reviews are routed and
    scored like requests.  Returns ``segment, n, model_rmse, baseline_rmse,
    mean_rmse`` (bias baseline and global mean, both from the fit part).
    """
    split = evaluation.holdout_split(t.rated_reviews())
    fit = split.filter(F.col("part") == "fit").drop("part")
    valid = split.filter(F.col("part") == "validation").drop("part")
    labels = valid.select("review_id", F.col("stars").cast("double").alias("label"))
    scored = segment_model_scores(t, valid.select("review_id", "user_id", "business_id"), estimator_for, train_reviews=fit, **kw)
    b = baseline_inputs(t, fit)
    routed = routed_requests(t, valid.select("review_id", "user_id", "business_id"))
    base = baselines.bias_baseline(routed, b.mu, b.users, b.businesses).withColumnRenamed("stars", "base")
    joined = scored.join(base, "review_id").join(labels, "review_id").crossJoin(F.broadcast(b.mu))
    return joined.groupBy("segment").agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("stars"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("base"), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("mu"), 2))).alias("mean_rmse"),
    )


def segment_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE per segment of the segment forests against both baselines."""
    return segment_model_holdout(Tables(spark, data_dir), **forest_settings())
