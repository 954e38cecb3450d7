"""Finds benchmark passages in documents, also where single words were changed.

Spaced seeds: a mask over a run of tokens keeps some positions and ignores the
others, so a changed word at an ignored position leaves the hash as it was.
Document and benchmark hashes meet in a join, and around every hit the aligned
tokens are compared.  Texts are only read by Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstar.llm.common import stored, with_row_key, without_ids

#: Positions of 12 tokens that each mask hashes (1) or ignores (0), for items of a whole window or more.
MASKS = ("110110101011", "111010011011")
#: The same for shorter items, in which changed words leave no such long runs.
SHORT_MASKS = ("110111",)
SPAN = len(MASKS[0])
#: Tokens around a hit that are compared.
WINDOW = 24
#: Most 64-bit numbers in the filter of benchmark seeds: 8 MB.
FILTER_NUMBERS = 1 << 20


def masks_for(size: int) -> tuple[str, ...]:
    """The masks by which an item of so many tokens is found; tiny items are matched whole."""
    return MASKS if size >= WINDOW else SHORT_MASKS if size >= SPAN else ("1" * size,)


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed_rows(rows: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """Every masked hash of the ``words`` of each row, with the position where its mask starts.

    ``masks`` says for each mask which rows it is for.  Positions unfold inside
    generated code; the words are not copied per row.
    """
    size = F.size("words")

    def masked(mask: str) -> Column:
        kept = [F.get("words", F.col("at") + k) for k, use in enumerate(mask) if use == "1"]
        return F.when(masks[mask] & (F.col("at") + len(mask) <= size), F.xxhash64(F.lit(mask), *kept))

    positions = rows.where(size >= min(map(len, masks))).select("*", F.explode(F.sequence(F.lit(0), size - min(map(len, masks)))).alias("at"))
    return positions.select("*", F.explode(F.array(*map(masked, masks))).alias("seed")).where("seed is not null")


def filter_place(seed: Column, size: int = FILTER_NUMBERS) -> tuple[Column, Column]:
    """The number that a seed belongs to in a filter of ``size`` numbers, a power of two, and the bits that it sets there."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(seed, at).bitwiseAND(63).cast("int")) for at in (40, 46, 52, 58)]
    return seed.bitwiseAND(size - 1).cast("int"), reduce(Column.bitwiseOR, bits)


def filter_size(seeds: int) -> int:
    """How many numbers a filter for so many seeds has."""
    return min(FILTER_NUMBERS, 1 << seeds.bit_length())


def may_be_listed(seeds: DataFrame) -> Callable[[Column], Column]:
    """A test whether a seed may be among those in ``seeds``; it never wrongly says no.

    What it holds grows with the seeds up to 8 MB, since Spark's driver copies
    it for every stage that tests seeds.  Beyond that, more seeds let more
    others through.
    """
    number, bits = filter_place(F.col("seed"))
    set_bits = seeds.groupBy(number.alias("number")).agg(F.bit_or(bits).alias("bits")).toArrow()
    numbers = np.zeros(FILTER_NUMBERS, np.int64)
    numbers[set_bits["number"].to_numpy()] = set_bits["bits"].to_numpy()
    size = filter_size(len(set_bits))
    numbers = np.bitwise_or.reduce(numbers.reshape(-1, size), axis=0)
    row = pa.table({"numbers": pa.array([numbers], pa.list_(pa.int64()))})
    known = seeds.sparkSession.createDataFrame(row).scalar()

    def test(seed: Column) -> Column:
        number, bits = filter_place(seed, size)
        return F.get(known, number).bitwiseAND(bits) == bits

    return test


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids and the aligned tokens that match.

    A hit counts when at least ``similarity`` of a window of ``WINDOW`` tokens
    around it (the whole item, if that is shorter) is the same in both.  Items
    of fewer than 12 tokens have to stand in a document word for word.  Null
    and empty texts hold nothing; repeated rows of either table give one row.

    Documents are read once.  A filter of bounded size passes the few seeds that
    may be the benchmark's, and only these meet it in a shuffle, with the
    tokens around them.  So no task has to hold the benchmark.
    """
    listed = benchmark.select("item_id", tokens(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    listed = stored(listed.withColumn("item_key", F.xxhash64("item_words")), "benchmark-tokens")
    items = listed.select("item_key", "item_words").distinct()
    sizes = [r[0] for r in items.select(F.least(F.size("item_words"), F.lit(WINDOW))).distinct().collect()]
    size = F.least(F.size("words"), F.lit(WINDOW))
    masks = {mask: size.isin([n for n in sizes if mask in masks_for(n)]) for n in sorted(sizes) for mask in masks_for(n)} or {MASKS[0]: F.lit(False)}
    item_seeds = seed_rows(items.select("item_key", F.col("item_words").alias("words")), masks).select("seed", "item_key", F.col("at").alias("item_at"))

    words = docs.select(F.col(id_col).alias("doc_id"), tokens(F.col(text_col)).alias("words"))
    start = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
    near = seed_rows(words, dict.fromkeys(masks, F.lit(True))).where(may_be_listed(item_seeds)(F.col("seed")))
    near = near.select("doc_id", "seed", (F.col("at") - start).alias("at"), F.slice("words", start + 1, F.lit(2 * WINDOW - 1)).alias("words"))

    found = near.join(item_seeds.hint("merge"), "seed").join(items.hint("merge"), "item_key")
    length = F.least(F.lit(WINDOW), F.size("item_words"))
    first = F.greatest(F.lit(0), F.least(F.col("item_at") - (WINDOW - SPAN) // 2, F.size("item_words") - length))
    same = F.filter(
        F.sequence(first, first + length - 1),
        lambda k: F.get("item_words", k) == F.get("words", k + F.col("at") - F.col("item_at")),
    )
    hits = found.select("doc_id", "item_key", F.size(same).alias("matched"), length.alias("compared"))
    best = F.max(F.struct("matched", "compared")).alias("best")
    texts = hits.where(F.col("matched") >= F.col("compared") * F.lit(similarity)).groupBy("doc_id", "item_key").agg(best)
    ids = listed.select("item_key", "item_id").distinct()
    return texts.join(ids.hint("merge"), "item_key").select("doc_id", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with all their columns.

    Every row is judged by its own text, also where ids are missing or shared.
    """
    rows, key = with_row_key(docs)
    found = find_leaks(rows, benchmark, key, text_col).select("doc_id").distinct()
    return without_ids(rows, found, key).drop(key)
