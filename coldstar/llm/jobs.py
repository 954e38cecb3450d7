"""The operators applied to whole tables, each a function of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstar.llm import bit_neighbours, chat, exact_copies, leaks, near_copies, pieces, quality, ranked_search
from coldstar.llm import repeated_bytes, sentence_spans, url_filter, whitening
from coldstar.llm.common import read_table

#: Host and path rules that come before the learned URL filter.
URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict; URLs that a rule judges teach the model for the rest."""
    pages = read_table(spark, data_dir, "pages")
    host, path = url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))
    rule = url_filter.matching_rule(URL_RULES, host, path)
    verdict = F.when(rule.isin([r for r, v in URL_RULES.items() if v == url_filter.BLOCK]), url_filter.BLOCK).otherwise(url_filter.ALLOW)
    labelled = pages.where(rule.isNotNull()).select("url", verdict.alias("verdict"))
    return url_filter.judge_urls(pages, URL_RULES, labelled)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being junk, and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand elsewhere before."""
    return sentence_spans.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation in its longest snapshot, rendered for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked to decode to the same text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), piece_model())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's id."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, over shingles of four words."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), shingle_words=4)


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 400 bytes or more of the corpus, and a digest of what doesn't."""
    return repeated_bytes.drop_repeated_bytes(read_table(spark, data_dir, "documents"))


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of documents with nearly the same one."""
    return bit_neighbours.bit_neighbours(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four directions in which embeddings differ most, scaled to unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
