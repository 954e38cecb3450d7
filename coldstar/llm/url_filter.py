"""Judges URLs by host and path rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.  Everything runs as Spark
SQL functions and ``pyspark.ml`` stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstar.llm.common import ascii_lower

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def rule_fits(rule: str, host: Column, path: Column) -> Column:
    """Whether ``rule`` (a host, then a path from its first slash) covers the URL.

    A rule covers its host with all subdomains, and paths that start with its own.
    """
    rule_host, slash, rest = rule.partition("/")
    return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest fitting rule, the alphabetically first among equally long ones, else NULL."""
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(rule_fits(rule, host, path), rule) for rule in ordered), F.lit(None).cast("string"))


def character_grams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Every run of ``n`` characters of host and path, marked by where it stands."""

    def grams(mark: str, part: Column, size: int) -> Column:
        framed = F.concat(F.lit("^"), part, F.lit("$"))
        found = F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(mark), gram))

    return F.concat(*(grams(mark, part, size) for mark, part in (("h", host), ("p", path)) for size in sizes))


def train_url_model(
    labelled: DataFrame,
    max_labelled: int = 20_000,
    gram_sizes: Sequence[int] = (3, 4),
    features: int = 1 << 15,
    regularisation: float = 1e-3,
):
    """Fit block against allow on ``labelled`` (url, verdict); NULL when it has fewer than two verdicts.

    A table of more than ``max_labelled`` rows is sampled down to that many by
    a hash of the URL, so the fit stays small whatever the corpus.  Rows
    without a URL or with another verdict teach nothing.
    """
    known = (
        labelled.select("url", "verdict")
        .where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_labelled)
        .select(
            character_grams(url_host(F.col("url")), url_path(F.col("url")), gram_sizes).alias("grams"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
        .cache()
    )
    if len(known.select("label").distinct().take(2)) < 2:
        return None
    stages = [
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=regularisation, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(known)
    known.unpersist()
    return model


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    gram_sizes: Sequence[int] = (3, 4),
    **training: float,
) -> DataFrame:
    """One row per page: id, host, path, rule and verdict.

    ``rules`` maps a rule to its verdict; where none fits, the model trained
    on ``labelled`` decides.  Repeated rows are each judged.  A null URL, or
    one without ``://``, has an empty host and path and is judged as such.
    Without two labelled verdicts to learn from, unruled URLs are allowed.
    """
    model = train_url_model(labelled, gram_sizes=gram_sizes, **training)
    parts = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    if model is None:
        learned = parts.withColumn("prediction", F.lit(0.0))
    else:
        learned = model.transform(parts.withColumn("grams", character_grams(F.col("host"), F.col("path"), gram_sizes)))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    return learned.select(
        id_col, "host", "path", "rule",
        F.coalesce(ruled, F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)).alias("verdict"),
    )
