"""Groups documents whose SimHash fingerprints differ in a few bits, found with BK-trees.

Equal fingerprints are folded first.  The others are dealt to shards whose
members agree in a quarter of the bits: of two fingerprints that differ in
three bits, at least one quarter is equal, so they meet in some shard.  A
crowded shard is dealt anew by a quarter of the bits that are still free.
Members are all different, so no shard stays crowded once few bits are free.

Each shard has a tree of its own: a child hangs on its parent by the number of
bits in which they differ, and a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from coldstar.llm.common import in_small_batches, stored, text_slices, with_group_values
from coldstar.llm.components import connected_components
from coldstar.llm.near_copies import group_starts, whole_groups

SEED = 42
SHINGLE_WORDS = 3
#: Fingerprints that differ in so many bits or fewer are linked.  One less than the parts that bits are dealt in.
RADIUS = 3
#: Most members of a shard, and so of a tree.
TREE_SIZE = 512
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()
    shingles = zip(*(islice(words, k, None) for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else iter([words] if words else [])
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    total, times = 0, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), "<u8")):
        total += len(some)
        times += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * times > total, bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    parts = text_slices(pc.fill_null(texts, ""))
    return pa.array([simhash(text.as_buffer().to_pybytes()) for part in parts for text in part], pa.int64())


def tree_links(members: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of members that differ in ``RADIUS`` bits or fewer, as many pairs as it takes to connect them."""
    edges: list[dict[int, int]] = []
    group = list(range(len(members)))

    def first(one: int) -> int:
        while group[one] != one:
            group[one] = one = group[group[one]]
        return one

    for new, value in enumerate(members):
        waiting = [0] if new else []
        while waiting:
            at = waiting.pop()
            apart = (value ^ members[at]).bit_count()
            if apart <= RADIUS and first(at) != first(new):
                group[first(new)] = first(at)
                yield at, new
            waiting += [child for distance, child in edges[at].items() if abs(distance - apart) <= RADIUS]
        edges.append({})
        at = 0
        while at != new:
            at = edges[at].setdefault((value ^ members[at]).bit_count(), new)


def links_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside shards; rows are (mask, place, fingerprint), sorted by shard."""
    for table in whole_groups(batches, 2, 20_000):
        values = table.column("fingerprint").to_numpy()
        links = []
        for members in np.split(values, group_starts(table, 2)[1:]):
            links += [(members[a], members[b]) for a, b in tree_links(members.view(np.uint64).tolist())]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def finer(mask: int) -> list[int]:
    """``mask`` with each quarter of its free bits added in turn."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in free[part :: RADIUS + 1]) for part in range(RADIUS + 1)]


def dealt_finer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint in four shards that agree in a quarter more of the bits; rows are (fingerprint, mask)."""
    for batch in batches:
        values, masks = (column.to_numpy().view(np.uint64) for column in batch.columns)
        for mask in np.unique(masks):
            members = values[masks == mask]
            for next_mask in np.array(finer(int(mask)), np.uint64):
                yield pa.RecordBatch.from_pydict({
                    "mask": np.full(len(members), next_mask).view(np.int64),
                    "place": (members & next_mask).view(np.int64),
                    "fingerprint": members.view(np.int64),
                })


def shards(fingerprints: DataFrame) -> DataFrame:
    """Each of the different ``fingerprints`` in every shard (mask, place) of at most ``TREE_SIZE`` that it has company in."""
    crowded, found = fingerprints.withColumn("mask", F.lit(0).cast("long")), None
    while True:
        dealt = stored(crowded.mapInArrow(dealt_finer, "mask long, place long, fingerprint long"), "dealt-fingerprints")
        sizes = stored(dealt.groupBy("mask", "place").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shard-sizes")
        counted = with_group_values(dealt, sizes, ["mask", "place"], "members")
        settled = counted.where(F.col("members") <= TREE_SIZE).select("mask", "place", "fingerprint")
        found = settled if found is None else found.unionByName(settled)
        if sizes.where(F.col("members") > TREE_SIZE).isEmpty():
            return found
        crowded = counted.where(F.col("members") > TREE_SIZE).select("fingerprint", "mask")


def bit_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint in hex, and the smallest id of the documents it is connected with.

    Words are separated by ASCII white space and A-Z are lower-cased.  Texts
    of fewer than three words count as one shingle; null, empty and blank
    texts have the fingerprint 0 and are linked like any other.  Rows without
    an id link others too, but give a group no id; ``component_id`` is null if
    no row of the group has one.  Repeated rows come back as often as they are
    there.  Very long texts are hashed whole, piece by piece.
    """
    marked = stored(in_small_batches(docs).select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint")), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "fingerprint-classes")
    placed = shards(classes.select("fingerprint")).repartition("mask", "place").sortWithinPartitions("mask", "place")
    groups = connected_components(placed.mapInArrow(links_in_shards, "a long, b long")).toDF("fingerprint", "component")
    linked = stored(groups.join(classes, "fingerprint").select("fingerprint", "component", "first_id"), "linked-fingerprints")
    least = stored(linked.groupBy("component").agg(F.min("first_id").alias("least_id"), F.count(F.lit(1)).alias("members")), "least-ids")
    named = with_group_values(linked.select("fingerprint", "component"), least, ["component"], "members").select("fingerprint", "least_id")
    labels = classes.join(named, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("least_id", "first_id").alias("component_id"))
    return with_group_values(marked, stored(labels, "fingerprint-labels"), ["fingerprint"], "copies").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
