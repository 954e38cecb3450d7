"""Model fitting and scoring with ``pyspark.ml``.

One segmented trainer accepts any regression or classification estimator:
each segment gets its own pipeline (sparse category encoding, zero-filling,
vector assembly, estimator) fitted on that segment's training rows, and the
scored segments are unioned.  Training rows are hash-partitioned by review id
and sorted within partitions before fitting, so a seeded estimator sees the
same partitions on every run and gives the same model.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import prepare
from coldstar.operators.segments import CATEGORY_VECTOR, Segment
from coldstar.session import shared_dir

FEATURES, WEIGHT = "features", "row_weight"


def forest(trees: int = 15, depth: int = 10, seed: int = 42, bins: int = 32) -> RandomForestRegressor:
    """Seeded regression forest with variance impurity and automatic feature subsets."""
    return RandomForestRegressor(
        featuresCol=FEATURES, labelCol="label", numTrees=trees, maxDepth=depth, maxBins=bins,
        impurity="variance", featureSubsetStrategy="auto", seed=seed,
    )


def boosting(loss: str = "squared", rounds: int = 20, depth: int = 7, step: float = 0.1, seed: int = 42) -> GBTRegressor:
    """Seeded boosted regression trees with squared or absolute loss."""
    return GBTRegressor(
        featuresCol=FEATURES, labelCol="label", lossType=loss, maxIter=rounds, maxDepth=depth,
        stepSize=step, seed=seed,
    )


def logistic(l1: bool, reg: float = 0.01, iters: int = 100) -> LogisticRegression:
    """Multinomial logistic regression, L1 or L2 penalised."""
    return LogisticRegression(
        featuresCol=FEATURES, labelCol="label", family="multinomial", maxIter=iters,
        regParam=reg, elasticNetParam=1.0 if l1 else 0.0,
    )


def least_squared_error_class(classes: int = 5, probability: str = "probability") -> F.Column:
    """The class with the least expected squared error under the model's class
    probabilities: the whole class nearest the expected class.

    For ordered classes such as whole stars scored by squared error this is
    the Bayes decision; the most likely class over-predicts the common top
    classes whenever the features carry little signal.  Halfway between two
    classes, the lower one is taken.
    """
    p = vector_to_array(F.col(probability))
    expected = sum((p[i] * i for i in range(1, classes)), F.lit(0.0))
    return F.least(F.greatest(F.ceil(expected - 0.5).cast("double"), F.lit(0.0)), F.lit(float(classes - 1)))


def linear(reg: float = 0.0) -> LinearRegression:
    """Least-squares linear regression with an intercept."""
    return LinearRegression(featuresCol=FEATURES, labelCol="label", regParam=reg, fitIntercept=True)


def assemble_features(frame: DataFrame, segment: Segment, encoder: CountVectorizerModel | None) -> DataFrame:
    """Zero-fill a segment's numeric columns and pack them, with the sparse
    category flags, into one ``features`` vector per row."""
    stages = feature_stages(segment, encoder)
    filled = prepare.fill_missing(frame, list(segment.numeric))
    return PipelineModel(stages).transform(filled)


def feature_stages(segment: Segment, encoder: CountVectorizerModel | None) -> list:
    stages = []
    if segment.categories:
        stages.append(encoder)
    stages.append(
        VectorAssembler(inputCols=segment.feature_columns, outputCol=FEATURES, handleInvalid="keep")
    )
    return stages


ROWS_PER_PARTITION = 200_000
#: Smaller inputs are spread over up to this many partitions, each with at least so many rows.
SPREAD, LEAST_ROWS = 12, 5_000


def partitions_for(rows: int) -> int:
    """How many partitions a model's training rows are dealt over.

    Cached rows tie an iterative fit to the executors that hold them.  In one
    partition, all fits on the same rows would queue for a single executor, so
    rows are spread as soon as there are enough to outweigh the extra tasks.
    """
    return max(1, min(SPREAD, rows // LEAST_ROWS), -(-rows // ROWS_PER_PARTITION))


def stable_partitions(df: DataFrame, key: str = "review_id", n: int | None = None) -> DataFrame:
    """Hash-partition by key and sort within partitions, independent of input order.

    Without ``n`` the partition count follows the row count (see
    ``partitions_for``) and is at most the shuffle partition setting.
    """
    if n is None:
        cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n = min(cap, partitions_for(df.count()))
    return df.repartition(n, key).sortWithinPartitions(key)


def weighted_rows(rows: DataFrame, estimator: LogisticRegression) -> tuple[DataFrame, LogisticRegression]:
    """Equal rows as one with their number as its weight, and the estimator that fits them as it would the single rows.

    Spark measures the spread of features by the sum of weights less their
    mean (weighted by themselves), where single rows count one less than
    their number.  Penalties apply to coefficients in units of that spread,
    so they are set to weigh the same.
    """
    features = [c for c in rows.columns if c != "review_id"]
    merged = rows.groupBy(*features).agg(F.min("review_id").alias("review_id"), F.count(F.lit(1)).cast("double").alias(WEIGHT)).checkpoint()
    total, squares = merged.agg(F.sum(WEIGHT), F.sum(F.col(WEIGHT) * F.col(WEIGHT))).first()
    estimator = estimator.copy({estimator.weightCol: WEIGHT})
    if total * total > squares:
        wider = ((total - 1) / (total - squares / total)) ** 0.5
        reg, share = estimator.getRegParam(), estimator.getElasticNetParam()
        absolute, squared = reg * share / wider, reg * (1 - share) / wider**2
        if reg:
            estimator = estimator.copy({estimator.regParam: absolute + squared, estimator.elasticNetParam: absolute / (absolute + squared)})
    return merged, estimator


def fit_segment(
    rows: DataFrame,
    segment: Segment,
    encoder: CountVectorizerModel | None,
    estimator,
    label: Callable[[F.Column], F.Column] | None = None,
) -> PipelineModel:
    """Fit one segment's pipeline on its training rows (column ``label``)."""
    data = prepare.fill_missing(rows, list(segment.numeric))
    if label is not None:
        data = data.withColumn("label", label(F.col("label")))
    stages = feature_stages(segment, encoder)
    weight = []
    shared_dir(rows.sparkSession)
    if isinstance(estimator, LogisticRegression) and not (segment.needs_user and segment.needs_business):
        # All reviews of a user, or of a business, have the same features here.
        data, estimator = weighted_rows(data, estimator)
        weight = [WEIGHT]
    vectors = PipelineModel(stages).transform(data).select("review_id", FEATURES, "label", *weight)
    # Every job of a fit sends its rows' plan along, so that is cut here.
    vectors = stable_partitions(vectors).checkpoint().persist()
    try:
        return PipelineModel([*stages, estimator.fit(vectors)])
    finally:
        vectors.unpersist()


def score_segment(
    model: PipelineModel, rows: DataFrame, segment: Segment, prediction: F.Column | None = None
) -> DataFrame:
    """``review_id, prediction`` for one segment's scoring rows.

    ``prediction`` replaces the model's own prediction column, for instance
    with a decision rule over a classifier's probabilities.
    """
    data = prepare.fill_missing(rows, list(segment.numeric))
    pred = F.col("prediction") if prediction is None else prediction
    return model.transform(data).select("review_id", pred.cast("double").alias("prediction"))


# -- factorisation -------------------------------------------------------------
def als(rank: int = 100, iters: int = 25, reg: float = 0.3, seed: int = 10, blocks: int = 10) -> ALS:
    """Explicit ALS on dense ids; unknown ids are dropped at scoring.

    ``blocks`` sets the user and item block counts, the parallelism of each
    half-iteration; ``als_blocks`` sizes it from the cluster.
    """
    return ALS(
        rank=rank, maxIter=iters, regParam=reg, seed=seed, userCol="uid", itemCol="bid",
        ratingCol="residual", implicitPrefs=False, coldStartStrategy="drop", nonnegative=False,
        checkpointInterval=10, numUserBlocks=blocks, numItemBlocks=blocks,
    )


def als_blocks(spark) -> int:
    """One block per core of the cluster.

    Solving the rank-r normal equations is the bulk of each iteration even
    for small fits, so the blocks should keep every core busy.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def als_inputs(rated: DataFrame, mu: DataFrame, user_ids: DataFrame, business_ids: DataFrame) -> DataFrame:
    """Ratings as (uid, bid, residual) with residual = stars - mu."""
    r = prepare.to_dense(rated, user_ids, "user_id", "uid")
    r = prepare.to_dense(r, business_ids, "business_id", "bid")
    return r.crossJoin(F.broadcast(mu)).select(
        "review_id", "uid", "bid", "stars", (F.col("stars") - F.col("mu")).alias("residual")
    )


def als_scores(model, requests: DataFrame, mu: DataFrame, user_ids: DataFrame, business_ids: DataFrame) -> DataFrame:
    """mu + predicted residual, clipped, for requests whose ids were fitted."""
    r = prepare.to_dense(requests, user_ids, "user_id", "uid")
    r = prepare.to_dense(r, business_ids, "business_id", "bid")
    pred = model.transform(r).crossJoin(F.broadcast(mu))
    return pred.select("review_id", C.clip(F.col("mu") + F.col("prediction")).alias("stars"))


def rmse_of(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: n, mse and rmse."""
    err = F.pow(F.col(label).cast("double") - F.col(pred).cast("double"), 2)
    return df.agg(F.count("*").alias("n"), F.avg(err).alias("mse")).withColumn("rmse", F.sqrt("mse"))
