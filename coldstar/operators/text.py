"""Text jobs over whole review texts: tokens, lexicon sentiment, postcodes.

Tokenising is a per-row expression (ASCII lower-casing, split on anything
outside a-z).  Stop words and the sentiment lexicon are fixed-size lookups and
are broadcast; reviews are exploded inside their own task, so partial
aggregation folds each review back to one row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.functions import columns as C


def word_counts(words: F.Column) -> F.Column:
    """``token, occurrences`` of every distinct word of an array."""

    def runs(ordered: F.Column) -> F.Column:
        places = F.when(F.size(ordered) > 0, F.sequence(F.lit(0), F.size(ordered) - 1))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        return bound(starts, lambda at: F.transform(at, lambda start, k: F.struct(
            F.get(ordered, start).alias("token"),
            (F.coalesce(F.get(at, k + 1), F.size(ordered)) - start).cast("bigint").alias("occurrences"),
        )))

    return bound(F.array_sort(words), runs)


def bound(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def review_tokens(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each kept token per review; ``reviews`` has one row per review.

    Words are counted inside their row, so that no occurrence is ever sorted or
    spilled with those of other reviews.
    """
    stops = stop_words.select(F.col("word").alias("token"))
    counted = reviews.select("review_id", F.inline(word_counts(C.letter_tokens("text"))))
    return counted.join(F.broadcast(stops), "token", "left_anti").select("review_id", "token", "occurrences")


def review_sentiment(reviews: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Mean lexicon score of the matched token occurrences of each review.

    Every review appears, 0.0 and no matches when nothing matches (including
    NULL or empty text).  Lexicon entries with a space or hyphen can never
    equal a token, so they never match.
    """
    stops = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("__stop"))
    lex = lexicon.select(F.col("word").alias("token"), F.col("score"))
    occ = reviews.select("review_id", F.explode_outer(C.letter_tokens("text")).alias("token"))
    known = occ.join(F.broadcast(stops), "token", "left").join(lex, "token", "left")
    # Stop words stay as rows without a score, so that a review of nothing else keeps its row.
    scored = known.select("review_id", F.when(F.col("__stop").isNull(), F.col("score")).alias("score"))
    agg = scored.groupBy("review_id").agg(
        F.sum("score").alias("__sum"), F.count("score").alias("n_matched")
    )
    return agg.select(
        "review_id",
        F.when(F.col("n_matched") > 0, F.col("__sum") / F.col("n_matched")).otherwise(F.lit(0.0)).alias("score"),
        "n_matched",
    )


def entity_sentiment(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per user and per business, zero scores included."""
    s = scored.join(reviews.select("review_id", "user_id", "business_id"), "review_id")

    def per(key: str, entity: str) -> DataFrame:
        return s.groupBy(key).agg(
            F.count("*").alias("n_reviews"), F.avg("score").alias("mean_score")
        ).select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "n_reviews", "mean_score")

    return per("user_id", "user").unionByName(per("business_id", "business"))


def business_zips(businesses: DataFrame) -> DataFrame:
    """Postcode of each business: last address token if all digits, else unknown."""
    return businesses.select("business_id", C.postcode_or_unknown("full_address").alias("zip"))
