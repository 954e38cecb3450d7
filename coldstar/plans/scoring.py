"""Scoring jobs: baselines, factorisation and per-segment models.

Each job takes a Spark session and the folder holding the tables and returns
one prediction per distinct final review id.  Submissions also leave a CSV
(``review_id,stars``) under ``out_dir`` or, without it, in a new folder under
the shared one.  A rerun with the same ``out_dir`` skips what is finished.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import baselines, features, models, prepare, segments, text
from coldstar.operators.evaluation import holdout_split, run_parallel
from coldstar.operators.factorisation import FactorModel, factorise
from coldstar.session import scratch_path, shared_dir
from coldstar.sources import files, schemas
from coldstar.sources.tables import Tables


@dataclass
class BaselineInputs:
    mu: DataFrame
    users: DataFrame
    businesses: DataFrame


def baseline_inputs(t: Tables, rated: DataFrame | None = None) -> BaselineInputs:
    """Global mean (of ``rated``, default all rated reviews) and cleaned profiles."""
    rated = rated if rated is not None else t.rated_reviews()
    return BaselineInputs(
        mu=baselines.global_mean(rated),
        users=prepare.clean_user_profiles(t.reviewers_in("training")),
        businesses=t.businesses_in("training"),
    )


def submitted(scores: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """``scores`` stored as a table, with the submission CSV beside it in ``submission``.

    Without ``out_dir`` both go to a new folder under the shared one.
    """
    folder = out_dir or scratch_path(scores.sparkSession, name)
    kept = files.store(scores, os.path.join(folder, "scores"))
    files.store_csv(kept.select("review_id", "stars"), os.path.join(folder, "submission"))
    return kept


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every final request gets the global mean rating."""
    t = Tables(spark, data_dir)
    return baselines.mean_baseline(t.final_requests(), baselines.global_mean(t.rated_reviews()))


BASELINE_CTES = """
r AS (SELECT DISTINCT ON (review_id) * FROM reviews WHERE stars IS NOT NULL),
mu AS (SELECT avg(stars::DOUBLE) AS mu FROM r),
u0 AS (SELECT DISTINCT ON (user_id) * FROM reviewers WHERE split = 'training'),
um AS (SELECT avg(average_stars) AS ma FROM u0),
ub AS (SELECT user_id, CASE WHEN a IS NULL OR a < 0.01 THEN 0.0 ELSE a - mu END AS ub
       FROM (SELECT user_id, CASE WHEN average_stars < 1 THEN ma ELSE average_stars END AS a FROM u0, um), mu),
bb AS (SELECT business_id, CASE WHEN stars IS NULL OR stars < 0.01 THEN 0.0 ELSE stars - mu END AS bb
       FROM (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training'), mu),
fr AS (SELECT review_id, min({'u': user_id, 'b': business_id}) AS p FROM requests
       WHERE split = 'final' AND review_id IS NOT NULL GROUP BY review_id),
req AS (SELECT review_id, p.u AS user_id, p.b AS business_id FROM fr)
"""

MEAN_BASELINE_SQL = f"""
WITH {BASELINE_CTES}
SELECT review_id, mu AS stars FROM req, mu
"""


def bias_baseline_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """mu + user bias + business bias, clipped to [1, 5], for every final request with a review id.

    Pairs requested without a review id can't be submitted; their scores go to
    the table ``without_review_id`` beside the submission.
    """
    t = Tables(spark, data_dir)
    b = baseline_inputs(t)
    folder = out_dir or scratch_path(spark, "bias-baseline")
    pairs = t.requests.where("split = 'final' and review_id is null").select("user_id", "business_id").distinct()
    side = baselines.bias_baseline(pairs, b.mu, b.users, b.businesses, keep=("user_id", "business_id"))
    files.store(side, os.path.join(folder, "without_review_id"))
    return submitted(baselines.bias_baseline(t.final_requests(), b.mu, b.users, b.businesses), folder, "bias-baseline")


BIAS_BASELINE_SUBMISSION_SQL = f"""
WITH {BASELINE_CTES}
SELECT review_id, greatest(1.0, least(5.0, mu + coalesce(ub, 0) + coalesce(bb, 0))) AS stars
FROM req CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN bb USING (business_id)
"""


def interim_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-baseline score per distinct interim (user, business) pair."""
    t = Tables(spark, data_dir)
    b = baseline_inputs(t)
    pairs = (
        t.requests.filter(F.col("split") == "interim")
        .groupBy("user_id", "business_id")
        .agg(F.count("*").alias("n_requests"))
    )
    return baselines.bias_baseline(
        pairs, b.mu, b.users, b.businesses, keep=("user_id", "business_id", "n_requests")
    )


INTERIM_REQUEST_SCORES_SQL = f"""
WITH {BASELINE_CTES},
ip AS (SELECT user_id, business_id, count(*) AS n_requests FROM requests WHERE split = 'interim' GROUP BY ALL)
SELECT user_id, business_id, n_requests, greatest(1.0, least(5.0, mu + coalesce(ub, 0) + coalesce(bb, 0))) AS stars
FROM ip CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN bb USING (business_id)
"""


def zip_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu + user bias + postcode bias, clipped to [1, 5]."""
    t = Tables(spark, data_dir)
    b = baseline_inputs(t)
    zips = features.zip_means(b.businesses)
    return baselines.zip_baseline(t.final_requests(), b.mu, b.users, zips)


ZIP_BASELINE_SQL = f"""
WITH {BASELINE_CTES},
z AS (SELECT business_id, CASE WHEN regexp_full_match(coalesce(split_part(full_address, ' ', -1), ''), '[0-9]+')
                               THEN split_part(full_address, ' ', -1) ELSE 'unknown' END AS zip, stars
      FROM (SELECT DISTINCT ON (business_id) * FROM businesses WHERE split = 'training')),
zm AS (SELECT business_id, avg(stars) OVER (PARTITION BY zip) AS a FROM z),
zb AS (SELECT business_id, CASE WHEN a IS NULL OR a < 0.01 THEN 0.0 ELSE a - mu END AS zb FROM zm, mu)
SELECT review_id, greatest(1.0, least(5.0, mu + coalesce(ub, 0) + coalesce(zb, 0))) AS stars
FROM req CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN zb USING (business_id)
"""


def sentiment_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias baseline minus user and business mean review sentiment, clipped."""
    t = Tables(spark, data_dir)
    b = baseline_inputs(t)
    scored = text.review_sentiment(t.reviews, t.sentiment_words, t.stop_words)
    ent = text.entity_sentiment(scored, t.reviews)
    return baselines.sentiment_baseline(t.final_requests(), b.mu, b.users, b.businesses, ent)


# -- factorisation -------------------------------------------------------------
@dataclass
class AlsResult:
    predictions: DataFrame
    training_rmse: float


@dataclass
class NumberedRatings:
    """Residuals of ratings by dense ids, which follow the order of the string ids; cached until released."""

    ratings: DataFrame
    mu: DataFrame
    user_ids: DataFrame
    business_ids: DataFrame


@dataclass
class Factorisation:
    """A fitted model of the residuals with the ids and ratings that went into it."""

    model: FactorModel
    ratings: DataFrame
    mu: DataFrame
    user_ids: DataFrame
    business_ids: DataFrame


def numbered_ratings(spark: SparkSession, rated: DataFrame, mu: DataFrame) -> NumberedRatings:
    """What a factorisation of ``rated`` is fitted on."""
    shared_dir(spark)
    user_ids = prepare.dense_ids(rated, "user_id")
    business_ids = prepare.dense_ids(rated, "business_id")
    ratings = models.als_inputs(rated, mu, user_ids, business_ids)
    return NumberedRatings(models.stable_partitions(ratings).persist(), mu, user_ids, business_ids)


def fit_factorisation(
    spark: SparkSession, rated: DataFrame, mu: DataFrame, rank: int = 100, iters: int = 25, reg: float = 0.3, seed: int = 10,
    numbered: NumberedRatings | None = None,
) -> Factorisation:
    """Factorise the residuals of ``rated``.

    Ratings ``numbered`` before are used and left cached, so that several fits can share them.
    """
    used = numbered or numbered_ratings(spark, rated, mu)
    try:
        model = factorise(used.ratings, models.als(rank, iters, reg, seed, models.als_blocks(spark)))
    finally:
        if numbered is None:
            used.ratings.unpersist()
    return Factorisation(model, used.ratings, used.mu, used.user_ids, used.business_ids)


def als_predictions(
    t: Tables,
    requests: DataFrame,
    rated: DataFrame,
    rank: int = 100,
    iters: int = 25,
    reg: float = 0.3,
    seed: int = 10,
    need_profiles: bool = True,
    numbered: NumberedRatings | None = None,
) -> tuple[DataFrame, DataFrame, FactorModel, DataFrame]:
    """Factorisation scores where possible, bias baseline elsewhere.

    Returns (predictions with ``source``, fitted ratings, model, mu).
    """
    b = baseline_inputs(t, rated)
    fitted = fit_factorisation(t.spark, rated, b.mu, rank, iters, reg, seed, numbered)
    eligible = requests
    if need_profiles:
        eligible = prepare.known_pairs(requests, t.reviewers_in("training"), t.businesses_in("training"))
    scored = models.als_scores(fitted.model, eligible.select("review_id", "user_id", "business_id"), b.mu, fitted.user_ids, fitted.business_ids)
    base = baselines.bias_baseline(requests, b.mu, b.users, b.businesses)
    out = base.join(scored.withColumnRenamed("stars", "__als"), "review_id", "left").select(
        "review_id",
        F.coalesce("__als", "stars").alias("stars"),
        F.when(F.col("__als").isNotNull(), "als").otherwise("baseline").alias("source"),
    )
    return out, fitted.ratings, fitted.model, b.mu


def als_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorisation of baseline residuals for known pairs, bias baseline for the rest."""
    t = Tables(spark, data_dir)
    out, _, _, _ = als_predictions(t, t.final_requests(), t.rated_reviews())
    return submitted(out, None, "factorisation")


def run_als_submission(spark: SparkSession, data_dir: str, path: str) -> AlsResult:
    """Fit, report training RMSE, and write the submission CSV."""
    t = Tables(spark, data_dir)
    out, ratings, model, mu = als_predictions(t, t.final_requests(), t.rated_reviews())
    fitted = model.transform(ratings)
    train_rmse = models.rmse_of(fitted, "residual", "prediction").first()["rmse"]
    files.write_predictions(out, path)
    return AlsResult(out, float(train_rmse))


# -- segments --------------------------------------------------------------------
def route_request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start segment of each different final request, those without a review id included."""
    t = Tables(spark, data_dir)
    requests = t.requests.where("split = 'final'").select("review_id", "user_id", "business_id").distinct()
    return routed_requests(t, requests).select("review_id", "user_id", "business_id", "segment")


def routed_requests(t: Tables, requests: DataFrame) -> DataFrame:
    return segments.route_segments(
        requests,
        t.reviewers_in("training"),
        t.businesses_in("training"),
        t.reviewers_in("final"),
        t.businesses_in("final"),
    )


def _known_sql(table: str, split: str, key: str) -> str:
    return f"(SELECT DISTINCT {key} FROM {table} WHERE split = '{split}' AND review_count IS NOT NULL)"


ROUTE_REQUEST_SEGMENTS_SQL = f"""
WITH req AS (SELECT DISTINCT review_id, user_id, business_id FROM requests WHERE split = 'final'),
f AS (SELECT review_id, user_id, business_id,
        user_id IN {_known_sql('reviewers', 'training', 'user_id')} AS tu,
        business_id IN {_known_sql('businesses', 'training', 'business_id')} AS tb,
        user_id IN {_known_sql('reviewers', 'final', 'user_id')} AS fu,
        business_id IN {_known_sql('businesses', 'final', 'business_id')} AS fb FROM req)
SELECT review_id, user_id, business_id,
       (CASE WHEN tu AND tb THEN 1 WHEN tb THEN 2 WHEN tu THEN 3 WHEN fu AND fb THEN 4 WHEN fb THEN 5 ELSE 0 END)::INT AS segment
FROM f
"""


def segment_training_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of every segment, stacked with a segment column."""
    t = Tables(spark, data_dir)
    wide = segments.training_frame(t)
    return segments.segment_frames_long(
        {k: segments.segment_training_rows(wide, s) for k, s in segments.SEGMENTS.items()}
    )


def segment_scoring_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows of every segment for final requests, same column names."""
    t = Tables(spark, data_dir)
    frame = segments.scoring_frame(t, routed_requests(t, t.final_requests()))
    return segments.segment_frames_long(
        {k: segments.segment_scoring_rows(frame, s) for k, s in segments.SEGMENTS.items()}
    )


def side_feature_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment training frames with business and user side columns attached."""
    t = Tables(spark, data_dir)
    biz, users = segments.side_features(t)
    frames = segment_training_frames(spark, data_dir)
    keys = t.reviews.select("review_id", "user_id", "business_id")
    train_biz = biz.filter(F.col("split") == "training").drop("split")
    train_users = users.filter(F.col("split") == "training").drop("split")
    return segments.with_side_features(frames.join(keys, "review_id", "left"), train_biz, train_users)


Side = tuple[DataFrame, DataFrame]


def exchanged_side_features(t: Tables, folder: str) -> Side:
    """Business and user side columns, one row per id, written to a CSV file each and read back with declared types."""
    businesses, users = segments.side_features(t)
    names = t.reviewers_in("training", "final").select("user_id", "split", F.col("name").alias("u_name"))
    users = segments.first_profiles(users.join(names, ["user_id", "split"]), "user_id")
    business_path, user_path = os.path.join(folder, "business_features"), os.path.join(folder, "user_features")
    files.store_csv(segments.first_profiles(businesses, "business_id").select(*schemas.BUSINESS_FEATURES.fieldNames()), business_path)
    files.store_csv(users.select(*schemas.USER_FEATURES.fieldNames()), user_path)
    return files.read_business_features(t.spark, business_path), files.read_user_features(t.spark, user_path).drop("u_name")


def side_feature_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment forests with nine more columns, shown beside each score: group averages, street and name flags."""
    t = Tables(spark, data_dir)
    folder = out_dir or scratch_path(spark, "side-features")
    side = exchanged_side_features(t, folder)
    scores = segment_model_scores(t, t.final_requests(), **forest_settings(), side=side)
    shown = segments.with_side_features(t.final_requests().select("review_id", "user_id", "business_id"), *side)
    shown = shown.fillna(0, segments.SIDE_FLAGS).join(scores, "review_id")
    return submitted(shown.select("review_id", "segment", *segments.SIDE_MEANS, *segments.SIDE_FLAGS, "stars"), folder, "side-features")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``segment, review_id, features, label`` for every segment's training rows."""
    t = Tables(spark, data_dir)
    wide = segments.training_frame(t)
    encoder = segments.category_encoder(t)
    parts = []
    for k, s in segments.SEGMENTS.items():
        rows = segments.segment_training_rows(wide, s)
        parts.append(
            models.assemble_features(rows, s, encoder).select(
                F.lit(k).alias("segment"), "review_id", models.FEATURES, "label"
            )
        )
    return prepare.stack(*parts)


Estimators = Callable[[int], object]


@dataclass
class SegmentFrames:
    """What all kinds of segment models learn from and score, with the bias baseline for every request."""

    training: DataFrame
    scoring: DataFrame
    encoder: CountVectorizerModel
    baseline: DataFrame


def segment_frames(t: Tables, requests: DataFrame, rated: DataFrame, side: Side | None = None) -> SegmentFrames:
    """Joins the profiles once; the training rows stay cached until they are released."""
    extended = (lambda frame: segments.with_side_features(frame, *side)) if side else (lambda frame: frame)
    training = extended(segments.training_frame(t, rated)).persist()
    shared_dir(t.spark)
    frame = extended(segments.scoring_frame(t, routed_requests(t, requests))).checkpoint()
    b = baseline_inputs(t, rated)
    routed = frame.select("review_id", "user_id", "business_id", "segment")
    base = baselines.bias_baseline(routed, b.mu, b.users, b.businesses, keep=("review_id", "segment"))
    return SegmentFrames(training, frame, segments.category_encoder(t), base)


def segment_model_scores(
    t: Tables,
    requests: DataFrame,
    estimator_for: Estimators,
    train_reviews: DataFrame | None = None,
    label_in: Callable | None = None,
    label_out: Callable | None = None,
    segment_zero: Callable[[F.Column], F.Column] | None = None,
    prediction: Callable[[], F.Column] | None = None,
    progress_dir: str | None = None,
    parallelism: int = 5,
    side: Side | None = None,
    only: Collection[int] = tuple(segments.SEGMENTS),
    frames: SegmentFrames | None = None,
) -> DataFrame:
    """One model per segment scores its requests; segment 0 gets the baseline.

    ``estimator_for(k)`` gives segment k's estimator.  ``label_in`` maps the
    star label before fitting (classes for logistic models), ``label_out``
    maps predictions back to stars; both default to clipping to [1, 5].
    ``prediction`` builds the column read from each fitted model in place of
    its own prediction (a decision rule over class probabilities).
    With ``progress_dir`` each segment's predictions are saved and reused.
    ``side`` adds business and user side columns to every model's features.
    Segments not in ``only`` get the baseline too.
    ``frames`` made before for the same requests, reviews and side columns are
    used and left cached, so that several models can share them.
    """
    rated = train_reviews if train_reviews is not None else t.rated_reviews()
    used = frames or segment_frames(t, requests, rated, side)
    chosen = {k: s.with_side_columns() if side else s for k, s in segments.SEGMENTS.items() if k in only}
    out_fn = label_out or (lambda c: C.clip(c))

    def one(k: int, seg: segments.Segment) -> DataFrame | None:
        target = os.path.join(progress_dir, f"segment={k}") if progress_dir else None
        if target and files.is_written(t.spark, target):
            return t.spark.read.parquet(target)
        rows = segments.segment_training_rows(used.training, seg)
        if rows.limit(1).count() == 0:
            return None
        model = models.fit_segment(rows, seg, used.encoder, estimator_for(k), label_in)
        pred = prediction() if prediction is not None else None
        scored = models.score_segment(model, segments.segment_scoring_rows(used.scoring, seg), seg, pred).select(
            "review_id", F.lit(k).cast("int").alias("segment"), out_fn(F.col("prediction")).alias("stars")
        )
        return files.store(scored, target) if target else scored

    # Segments are independent fits: run them side by side.
    fitted = run_parallel([lambda k=k, s=s: one(k, s) for k, s in chosen.items()], parallelism)
    parts = {k: p for k, p in zip(chosen, fitted) if p is not None}
    if frames is None:
        used.training.unpersist()
    base = used.baseline.filter(~F.col("segment").isin(*parts))
    zero = segment_zero or (lambda c: c)
    fallback = base.select("review_id", "segment", zero(F.col("stars")).alias("stars"))
    return prepare.stack(*parts.values(), fallback)


def segment_forest_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five segment forests (15 trees, depth 10), baseline for segment 0.

    Each segment's predictions are saved under ``out_dir``.  A rerun with the
    same folder skips finished segments; seeded forests on stably partitioned
    rows make the file the same either way.
    """
    t = Tables(spark, data_dir)
    folder = out_dir or scratch_path(spark, "segment-forests")
    scores = segment_model_scores(t, t.final_requests(), **forest_settings(), progress_dir=os.path.join(folder, "segments"))
    return submitted(scores, folder, "segment-forests")


def forest_settings(trees: int = 15, depth: int = 10) -> dict:
    """Segment forests as ``segment_model_scores`` keyword arguments."""
    return dict(estimator_for=lambda k: models.forest(trees, depth, seed=42 + k))


def boosting_settings(loss: str = "squared") -> dict:
    """Boosted trees per segment: 20 rounds, depth 7, step 0.1, seeded."""
    return dict(estimator_for=lambda k: models.boosting(loss, 20, 7, 0.1, seed=42 + k))


def logistic_settings(reg: float = 0.01, decision: str = "least_squared_error") -> dict:
    """Five-class logistic models per segment: L2 for 1-3, L1 for 4-5.

    Classes are stars minus one.  ``decision`` picks the predicted class:
    ``least_squared_error`` (default) takes the whole class nearest the
    model's expected class, the choice with the least expected squared error,
    the error measure of star predictions; ``most_likely`` takes the class
    of highest probability.  Segment 0 gets the bias baseline rounded to a
    whole star.
    """
    if decision not in ("least_squared_error", "most_likely"):
        raise ValueError(f"unknown decision rule: {decision}")
    rule = (lambda: models.least_squared_error_class(5)) if decision == "least_squared_error" else None
    return dict(
        estimator_for=lambda k: models.logistic(l1=k >= 4, reg=reg),
        label_in=lambda c: c - 1,
        label_out=lambda c: (c + 1).cast("double"),
        segment_zero=lambda c: F.round(c, 0),
        prediction=rule,
    )


def linear_settings(reg: float = 0.0) -> dict:
    """Least-squares linear regression with an intercept per segment."""
    return dict(estimator_for=lambda k: models.linear(reg))


def segment_boosting(spark: SparkSession, data_dir: str, loss: str = "squared") -> DataFrame:
    """Boosted trees per segment (20 rounds, depth 7, step 0.1)."""
    t = Tables(spark, data_dir)
    return submitted(segment_model_scores(t, t.final_requests(), **boosting_settings(loss)), None, "segment-boosting")


def segment_logistic(
    spark: SparkSession, data_dir: str, reg: float = 0.01, decision: str = "least_squared_error"
) -> DataFrame:
    """Five-class logistic model per segment, whole stars (see ``logistic_settings``)."""
    t = Tables(spark, data_dir)
    return segment_model_scores(t, t.final_requests(), **logistic_settings(reg, decision))


def segment_linear(spark: SparkSession, data_dir: str, reg: float = 0.0) -> DataFrame:
    """Least-squares linear regression per segment, clipped to [1, 5]."""
    t = Tables(spark, data_dir)
    return segment_model_scores(t, t.final_requests(), **linear_settings(reg))


# -- single-forest variants -----------------------------------------------------------
METADATA_USER = ["u_review_count"]
METADATA_BUSINESS = ["b_latitude", "b_longitude", "b_open", "b_review_count"]


def _metadata_segment(cols: list[str], cats: bool, number: int) -> segments.Segment:
    return segments.Segment(number, "u_review_count" in cols, bool(set(cols) & set(METADATA_BUSINESS)), tuple(cols), cats, False)


def metadata_forest_scores(t: Tables, requests: DataFrame, rated: DataFrame, clip_lo: float = 0.0) -> DataFrame:
    """Forests for requests routed by final-split profiles; baseline for the rest."""
    routed = segments.route_by_metadata(requests, t.reviewers_in("final"), t.businesses_in("final"))
    wide = segments.training_frame(t, rated).persist()
    encoder = segments.category_encoder(t)
    fu = segments.user_features(t, "final")
    fb = segments.business_features(t, "final")
    frame = routed.join(fu, "user_id", "left").join(fb, "business_id", "left")
    groups = {
        "both": _metadata_segment(METADATA_USER + METADATA_BUSINESS, True, 1),
        "user": _metadata_segment(METADATA_USER, False, 3),
        "business": _metadata_segment(METADATA_BUSINESS, True, 2),
    }
    def one(i: int, g: str, seg: segments.Segment) -> DataFrame | None:
        rows = segments.segment_training_rows(wide, seg)
        if rows.limit(1).count() == 0:
            return None
        model = models.fit_segment(rows, seg, encoder, models.forest(24, 5, seed=17 + i))
        sr = frame.filter(F.col("group") == g).select("review_id", *seg.numeric, *(["categories"] if seg.categories else []))
        return models.score_segment(model, sr, seg).select(
            "review_id", F.lit(g).alias("group"), C.clip("prediction", clip_lo, 5.0).alias("stars")
        )

    fitted = run_parallel([lambda a=a: one(*a) for a in [(i, g, s) for i, (g, s) in enumerate(groups.items())]], 3)
    parts = [p for p in fitted if p is not None]
    wide.unpersist()
    b = baseline_inputs(t, rated)
    base = baselines.bias_baseline(routed, b.mu, b.users, b.businesses, lo=clip_lo, hi=5.0, keep=("review_id", "group"))
    if not parts:
        return base
    modelled = prepare.stack(*parts)
    return modelled.unionByName(base.join(modelled.select("review_id"), "review_id", "left_anti"))


def metadata_forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route by final profiles; forests for both/user/business, baseline for neither."""
    t = Tables(spark, data_dir)
    return submitted(metadata_forest_scores(t, t.final_requests(), t.rated_reviews()), None, "metadata-forests")


def global_forest_scores(t: Tables, requests: DataFrame, rated: DataFrame, business_split: str = "final") -> DataFrame:
    """One forest on business metadata for requests whose business has a
    profile in ``business_split`` (final requests: the final profiles)."""
    seg = segments.Segment(0, False, True, tuple(METADATA_BUSINESS), True, False)
    wide = segments.training_frame(t, rated)
    encoder = segments.category_encoder(t)
    rows = segments.segment_training_rows(wide, seg)
    model = models.fit_segment(rows, seg, encoder, models.forest(10, 8, seed=11))
    fb = segments.business_features(t, business_split)
    sr = requests.join(fb, "business_id", "inner").select("review_id", *seg.numeric, "categories")
    return models.score_segment(model, sr, seg).select("review_id", C.clip("prediction").alias("stars"))


def global_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on coordinates, open, review count and categories (10 trees, depth 8)."""
    t = Tables(spark, data_dir)
    return global_forest_scores(t, t.final_requests(), t.rated_reviews())


def holdout_parts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(fit, validation) parts of the rated reviews."""
    split = holdout_split(t.rated_reviews())
    return split.filter(F.col("part") == "fit").drop("part"), split.filter(F.col("part") == "validation").drop("part")
