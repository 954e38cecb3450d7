"""Tells prose from junk without labelled examples.

A few rough rules each call a document junk or stay silent.  Where they
overlap, expectation-maximisation works out how reliable each rule is, and so
how likely every pattern of votes means junk.  Those posteriors train a linear
scorer on hashed runs of character classes, which then scores every document,
also those on which the rules are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from coldstar.llm.common import in_small_batches, text_slices

#: Classes of UTF-8 bytes: space, line break, lower case (and all non-ASCII), upper case, digit; every sign is its own.
SPACE, BREAK, LOWER, UPPER, DIGIT, ECHO = range(6)
BYTE_CLASS = np.array([
    SPACE if b in (9, 13, 32) else BREAK if b == 10 else LOWER if chr(b).islower() or b > 127 else UPPER if chr(b).isupper() else DIGIT if chr(b).isdigit() else b
    for b in range(256)
], np.uint8)
GRAM = 4
#: From this chance of being junk on, a document goes.
REJECT_FROM = 0.7
FEATURES = 1 << 9
SILENT, JUNK = 0, 1
#: What each rule measures, and from which value on it calls a text junk.
LABELLERS = (
    ("signs per word", 0.45),
    ("capitals per letter", 0.5),
    ("doubled signs per word", 0.2),
    ("signs between spaces per word", 0.15),
    ("words that repeat the one before", 0.2),
    ("words per full stop", 80.0),
)

#: Rates of silence and of junk votes that a rule is expected to show, for prose and for junk.
EXPECTED_VOTES = np.array([[0.999, 0.001], [0.8, 0.2]])
#: Imagined documents of each class with those rates, from which the estimates start.
IMAGINED = 100
#: Share of prose that a rule calls junk at most.
FALSE_VOTES = 0.001


def document_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' byte classes in one array, each text closed by two line breaks, and where each starts.

    A word that repeats the one before it has the class ``ECHO`` throughout.
    """
    raw = [text.as_buffer().to_pybytes() for text in pc.fill_null(texts, "")]
    starts = np.cumsum([0] + [len(text) + 2 for text in raw])[:-1]
    joined = np.frombuffer(b"\n\n".join(raw) + b"\n\n", np.uint8)
    codes = BYTE_CLASS[joined]
    space = codes <= BREAK
    words = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if len(words):
        letters = np.where(space, 0, joined).astype(np.uint64)
        sums = np.stack([np.add.reduceat(letters, words), np.add.reduceat(letters**3, words)])
        echo = np.r_[False, (sums[:, 1:] == sums[:, :-1]).all(axis=0)]
        echo[np.searchsorted(words, starts[starts <= words[-1]])] = False
        within = np.repeat(echo, np.diff(np.r_[words, len(codes)]))
        codes[words[0] :][within & ~space[words[0] :]] = ECHO
    return codes, starts


def class_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``GRAM`` character classes, repeats of a letter class taken as one, with each one's text number."""
    codes, starts = document_bytes(texts)
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (codes[1:] > ECHO)
    new[starts] = True
    at = np.flatnonzero(new)
    owner = np.searchsorted(starts, at, "right") - 1
    kept = codes[at].astype(np.uint64)
    mixed = np.zeros(max(0, len(kept) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + kept[k : k + len(mixed)] + np.uint64(1)
    owned = owner[: len(mixed)] == owner[GRAM - 1 :]
    return (mixed[owned] >> np.uint64(44)).astype(np.int64) % FEATURES, owner[: len(mixed)][owned]


def gram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, each hashed gram's share of all its grams."""
    grams, owner = class_grams(texts)
    counts = np.bincount(owner * FEATURES + grams, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


@F.arrow_udf(ArrayType(DoubleType()))
def hashed_features(texts: pa.Array) -> pa.Array:
    shares = [row for part in text_slices(texts) for row in gram_shares(part)]
    return pa.array(shares, pa.list_(pa.float64()))


@F.arrow_udf(ArrayType(IntegerType()))
def labeller_votes(texts: pa.Array) -> pa.Array:
    return pa.array([row for part in text_slices(texts) for row in slice_votes(part)], pa.list_(pa.int32()))


def slice_votes(texts: pa.Array) -> np.ndarray:
    """Each rule's vote on each text; all are silent on texts of fewer than eight words."""
    codes, starts = document_bytes(texts)

    def total(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks.astype(np.int64), starts)

    before, after = np.roll(codes, 1), np.roll(codes, -1)
    sign, space = codes > ECHO, codes <= BREAK
    first = ~space & (before <= BREAK)
    words = total(first)
    stops = total((codes == ord(".")) & (after <= BREAK))
    per_word = np.maximum(words, 1)
    measures = (
        total(sign) / per_word,
        total(codes == UPPER) / np.maximum(total((codes == LOWER) | (codes == UPPER)), 1),
        total(sign & (codes == after)) / per_word,
        total(sign & (before <= BREAK) & (after <= BREAK)) / per_word,
        total(first & (codes == ECHO)) / per_word,
        words / np.maximum(stops, 1),
    )
    votes = [np.where(measure >= least, JUNK, SILENT) for measure, (_, least) in zip(measures, LABELLERS)]
    return np.where(words[:, None] >= 8, np.stack(votes, axis=1), SILENT).astype(np.int32)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each pattern of votes means junk, and the share of junk that each rule finds.

    Expectation-maximisation estimates how often every rule votes on prose and
    on junk.  The start trusts any vote that is cast.  Rules are made to leave
    prose alone, so at most ``FALSE_VOTES`` of it is taken to draw a vote; else
    a rule for a kind of junk that no other rule finds would pass for noise.
    """
    junk = np.where((patterns == JUNK).any(axis=1), 0.9, 0.05)
    votes = np.eye(2)[patterns]
    for _ in range(rounds):
        weights = np.stack([counts * (1 - junk), counts * junk])
        rates = np.einsum("cp,plv->clv", weights, votes) + IMAGINED * EXPECTED_VOTES[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        rates[0, :, JUNK] = np.minimum(rates[0, :, JUNK], FALSE_VOTES)
        rates[0, :, SILENT] = 1 - rates[0, :, JUNK]
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = np.einsum("plv,clv->cp", votes, np.log(rates)) + np.log(prior)[:, None]
        junk = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return junk, rates[1, :, JUNK]


def train_quality_model(docs: DataFrame, text_col: str = "text", max_sample: int = 5_000) -> tuple[np.ndarray, float]:
    """Weights and intercept of the scorer.

    Vote patterns are counted over all documents.  The linear scorer is fitted
    on about ``max_sample`` documents at most, picked by a hash of the text.
    Without documents, or with votes that all point one way, the scorer calls
    everything prose.
    """
    # Every Python task loads this module; with these two at its top, each would also hold pandas.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    texts = in_small_batches(docs).select(F.col(text_col).alias("body"))
    voted = texts.select(labeller_votes("body").alias("votes")).groupBy("votes").count().collect()
    if not voted:
        return np.zeros(FEATURES), -1.0
    patterns, counts = np.array([row["votes"] for row in voted]), np.array([row["count"] for row in voted], float)
    junk, _ = fit_labellers(patterns, counts)
    if (junk > 0.5).all() or (junk < 0.5).all():
        return np.zeros(FEATURES), -1.0
    posterior = docs.sparkSession.createDataFrame(
        [(pattern.tolist(), float(chance)) for pattern, chance in zip(patterns, junk)], "votes array<int>, junk double"
    )
    share = min(1.0, max_sample / counts.sum())
    picked = F.pmod(F.xxhash64("body"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = (
        texts.where(picked)
        .select(labeller_votes("body").alias("votes"), hashed_features("body").alias("shares"))
        .join(F.broadcast(posterior), "votes")
    )
    rows = sample.select(
        array_to_vector("shares").alias("features"),
        F.explode(F.array(F.struct(F.lit(0.0).alias("label"), (1 - F.col("junk")).alias("weight")), F.struct(F.lit(1.0).alias("label"), F.col("junk").alias("weight")))).alias("as"),
    ).select("features", "as.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(rows)
    return model.coefficients.toArray(), model.intercept


def junk_score(weights: np.ndarray, intercept: float, text: Column) -> Column:
    """The scorer's chance that a text is junk."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = []
        for part in text_slices(texts):
            grams, owner = class_grams(part)
            total = np.bincount(owner, weights=weights[grams], minlength=len(part))
            sums.append(total / np.maximum(np.bincount(owner, minlength=len(part)), 1))
        scores = np.concatenate([np.zeros(0), *sums]) + intercept
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return score(text)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, chance of junk, and whether it is kept (chance under ``REJECT_FROM``).

    A null or empty text has nothing worth keeping and scores 1.  Repeated
    rows each get their row; a missing id stays missing.
    """
    body = F.coalesce(F.trim(F.col(text_col)), F.lit(""))
    score = F.when(body == "", 1.0).otherwise(junk_score(*train_quality_model(docs, text_col), F.col(text_col)))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("junk_score")).withColumn("kept", F.col("junk_score") < REJECT_FROM)


def drop_junk(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the classifier keeps, with all their columns, judged where they lie."""
    model = train_quality_model(docs, text_col)
    return docs.where((F.coalesce(F.trim(F.col(text_col)), F.lit("")) != "") & (junk_score(*model, F.col(text_col)) < REJECT_FROM))
