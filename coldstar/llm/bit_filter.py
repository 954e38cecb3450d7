"""A filter of fixed size over 64-bit keys that tells which may occur often enough.

Every key sets a few bits.  Per bit it is remembered whether it was set once
or more often, so the filter answers both "may this key be listed?" and "may
this key occur again?", and never wrongly says no.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from coldstar.llm.common import stored

#: Size of the filter, and so of what the driver and each executor hold: 2**26 bits are 8 MB.
FILTER_BITS = 1 << 26
HASHES = 3
SHARD_BITS = 1 << 20


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit sways every output bit."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(32))


def positions(keys: np.ndarray) -> np.ndarray:
    """The bits of every key, one row each."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (scrambled(keys.astype(np.int64).view(np.uint64)[:, None] + seeds) % np.uint64(FILTER_BITS)).astype(np.int64)


def positions_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, repeats = np.unique(batch.column(0).to_numpy(), return_counts=True)
        bits, times = np.unique(positions(keys), return_counts=True)
        often = np.union1d(bits[times > 1], positions(keys[repeats > 1]))
        shards = bits // SHARD_BITS
        for shard in np.unique(shards):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([int(shard)], pa.int32()),
                "once": [(bits[shards == shard] % SHARD_BITS).astype("<u4").tobytes()],
                "again": [(often[often // SHARD_BITS == shard] % SHARD_BITS).astype("<u4").tobytes()],
            })


def shard_bitmaps(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fold the positions that reach a task into one bitmap per shard of bits set at least ``least`` times."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                seen = counts.setdefault(row["shard"], np.zeros(SHARD_BITS, np.uint8))
                once = np.frombuffer(row["once"], "<u4")
                seen[once] = np.minimum(seen[once] + 1, 2)
                seen[np.frombuffer(row["again"], "<u4")] = 2
        for shard, seen in counts.items():
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "bits": [np.packbits(seen >= least).tobytes()]})

    return fold


def key_filter(keys: DataFrame, least: int = 1) -> Broadcast:
    """Bitmap of the keys in the one-column frame that may occur ``least`` (1 or 2) times or more.

    A filter too full to tell keys apart lets more of them through, never fewer.
    """
    shards = (
        keys.mapInArrow(positions_by_shard, "shard int, once binary, again binary")
        .repartition(FILTER_BITS // SHARD_BITS, "shard")
        .mapInArrow(shard_bitmaps(least), "shard int, bits binary")
        .collect()
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for shard, bits in shards:
        bitmap[shard * SHARD_BITS // 8 :][: SHARD_BITS // 8] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = positions(keys)
    return (bitmap[bits // 8] >> (7 - bits % 8).astype(np.uint8) & 1).all(axis=1)


def may_pass(bitmap: Broadcast, key: Column) -> Column:
    """Whether a 64-bit key, not null, may be one that the filter was made for."""

    @F.arrow_udf(BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        return pa.array(passes(bitmap.value, keys.to_numpy(zero_copy_only=False)))

    return test(key)


def split_by_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may be in the one-column frame ``ids``, and those whose id surely isn't.

    Large rows can so be joined with a list of few ids without shuffling them all.
    Ids are hashed as strings, since equal numbers of different types have different hashes.
    """
    listed = key_filter(ids.select(F.xxhash64(F.col(ids.columns[0]).cast("string"))))
    maybe = may_pass(listed, F.xxhash64(rows[id_col].cast("string")))
    return rows.where(maybe), rows.where(~maybe)


def without_listed(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in ``ids``; only rows that may be listed are shuffled.  A null id is an id of its own."""
    maybe, surely = split_by_ids(rows, ids, id_col)
    listed = ids.toDF("listed_id")
    return surely.unionByName(maybe.join(listed, maybe[id_col].eqNullSafe(listed["listed_id"]), "left_anti"))


def one_of_each(rows: DataFrame, key: str, groups: DataFrame, id_col: str, largest: bool) -> DataFrame:
    """``rows`` without ``key``, and of each group only the row with the largest or smallest id.

    ``groups`` has the keys of grouped rows and their group.  A row without an
    id stays only when none of its group has one; among equal ids one row stays.
    """
    ids = rows.select(F.col(key).alias("member"), F.col(id_col).alias("id"))
    members = stored(groups.toDF("member", "group").join(ids, "member"), "group-members")
    order = F.max(F.struct("id", "member")) if largest else F.min(F.struct(F.isnull("id").alias("missing"), "id", "member"))
    chosen = members.groupBy("group").agg(order.alias("best")).select(F.col("best.member").alias("member"))
    copies = stored(members.select("member").join(chosen, "member", "left_anti"), "copies")
    return without_listed(rows, copies, key).drop(key)
