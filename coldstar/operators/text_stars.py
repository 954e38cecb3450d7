"""Predicts stars from the words of a review."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C
from coldstar.operators import models

#: Slots that words are hashed to.
SLOTS = 1 << 14
#: Strength of the penalty on large weights.
PENALTY = 1.5
#: What is predicted where no review has stars: the middle of the scale.
NO_STARS = 3.0


def folded_words(text: Column) -> Column:
    """The words of a text, alike for upper and lower case, also for letters whose upper case is longer."""
    return F.filter(F.split(F.lower(F.upper(text)), r"[^\p{L}\p{M}\p{N}']+"), lambda word: word != "")


def with_word_vectors(reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``features``, which tell what words occur, however often."""
    worded = reviews.withColumn("words", folded_words(F.coalesce("text", F.lit(""))))
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="words", outputCol="features").transform(worded).drop("words")


def stars_from_text(reviews: DataFrame, folds: int = 3) -> DataFrame:
    """``review_id, stars, fold, predicted, difference``; each fold is predicted by a model of the others.

    ``reviews`` has ``review_id, stars, text, fold``.  NULL, empty and blank
    texts get the others' mean stars.
    """
    rows = with_word_vectors(reviews.withColumn("blank", ~F.coalesce(F.col("text").rlike(r"(?U)\S"), F.lit(False))))
    labelled = rows.where("stars is not null").select("review_id", "fold", "blank", "features", F.col("stars").cast("double").alias("label"))
    rated = models.stable_partitions(labelled).persist()
    try:
        scored = [predicted_fold(rated.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)) for fold in range(folds)]
        return reduce(DataFrame.unionByName, scored)
    finally:
        rated.unpersist()


def predicted_fold(others: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` scored by a ridge regression of ``others``."""
    mean, worded = others.agg(F.avg("label"), F.count_if(~F.col("blank"))).first()
    mean = NO_STARS if mean is None else mean
    predicted = F.lit(mean)
    if worded:
        ridge = LinearRegression(regParam=PENALTY, solver="l-bfgs", maxIter=50)
        rows = ridge.fit(others.where("not blank").select("features", "label")).transform(rows)
        predicted = F.when(F.col("blank"), mean).otherwise(C.clip("prediction"))
    return rows.select("review_id", "stars", "fold", predicted.alias("predicted"), (F.col("stars") - predicted).alias("difference"))
