"""Scans every version of a text for secrets, each distinct content only once per rule set.

Texts are addressed by their SHA-256.  A ledger records what each version of
the rules found in each content; a scan reads only contents that the ledger
lacks for the current rules, appends to it, and joins the findings back to
every path that holds the content.  Only texts that may have a copy are moved
between tasks.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from coldstar.llm.bit_filter import key_filter, may_pass
from coldstar.llm.common import in_small_batches, read_table, stored, with_group_values
from coldstar.session import scratch_path

#: Kind, pattern, group whose length counts, its least length, and a quick test that every match passes.
RULES = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 12,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
FINDINGS = ArrayType(
    StructType().add("start", IntegerType()).add("rank", IntegerType()).add("kind", StringType()).add("end", IntegerType())
)
LEDGER = StructType().add("blob", StringType()).add("rules_version", StringType()).add("findings", FINDINGS)


def find_secrets(text: str, kinds: set[str]) -> list[dict]:
    """Spans of each kind in code points, leftmost and not overlapping, short ones dropped."""
    found = [
        {"start": match.start(), "rank": rank, "kind": kind, "end": match.end()}
        for rank, (kind, pattern, group, least, _) in enumerate(RULES)
        if kind in kinds
        for match in re.finditer(pattern, text, re.ASCII)
        if match.end(group) - match.start(group) >= least
    ]
    return sorted(found, key=lambda span: (span["start"], span["rank"]))


@F.arrow_udf(FINDINGS)
def scan_texts(texts: pa.Array) -> pa.Array:
    """Findings of each text; only texts that pass a kind's quick test are searched for it."""
    texts = pc.fill_null(texts, "")
    passed = [pc.match_substring_regex(texts, quick).to_pylist() for *_, quick in RULES]
    kinds = [rule[0] for rule in RULES]
    rows = [
        find_secrets(texts[i].as_py(), {kind for kind, hit in zip(kinds, hits) if hit}) if any(hits) else []
        for i, hits in enumerate(zip(*passed))
    ]
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    return pa.array(rows, pa.list_(span))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, started empty if there is none."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def scan_versions(
    spark: SparkSession, versions: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per version (path or document): id, blob address and its findings.

    Contents that the ledger holds for these rules are not read again.  Null
    texts count as empty and hold nothing; repeated rows each get their row,
    and a content repeated under many ids is scanned once.  A version without
    an id is found by its content like any other.
    """
    texts = in_small_batches(versions).select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    texts = texts.withColumn("blob", F.sha2(F.col("body").cast("binary"), 256))
    addresses = stored(texts.select("doc_id", "blob"), "addresses")
    blobs = stored(addresses.groupBy("blob").agg(F.count(F.lit(1)).alias("places")), "contents")
    known = open_ledger(spark, ledger_path).where(F.col("rules_version") == RULES_VERSION).select("blob")
    key = F.xxhash64("blob")
    unseen = key_filter(blobs.join(known, "blob", "left_anti").select(key))
    elsewhere = key_filter(addresses.select("blob").unionAll(known).select(key), least=2)
    fresh = texts.where(may_pass(unseen, key)).select("blob", "body", may_pass(elsewhere, key).alias("repeats"))
    # A content that stands nowhere else is scanned where it lies; of the others, one copy each is.
    copies = fresh.where("repeats").groupBy("blob").agg(F.first("body").alias("body")).join(known, "blob", "left_anti")
    (
        fresh.where(~F.col("repeats")).select("blob", "body").unionByName(copies)
        .select("blob", F.lit(RULES_VERSION).alias("rules_version"), scan_texts("body").alias("findings"))
        .write.mode("append").parquet(ledger_path)
    )
    found = open_ledger(spark, ledger_path).where(F.col("rules_version") == RULES_VERSION)
    once = stored(blobs.join(found.dropDuplicates(["blob"]).select("blob", "findings"), "blob"), "content-findings")
    return with_group_values(addresses, once, ["blob"], "places").select("doc_id", "blob", "findings")


def joined_spans(findings: Column) -> Column:
    """``kind:start:end`` of every finding, in order, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, their spans, and a digest of the spans.

    Starts a ledger of its own, so that every distinct text is scanned once.
    """
    found = scan_versions(spark, read_table(spark, data_dir, "documents"), scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = joined_spans(F.col("findings"))
    return found.select("doc_id", *(count(rule[0]) for rule in RULES), F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
