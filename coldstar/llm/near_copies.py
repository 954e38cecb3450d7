"""Finds groups of documents whose sets of word shingles are nearly equal.

One hash function turns every shingle into a number; the smallest numbers of a
document are its sketch.  Inverted lists of the retained numbers bring
documents with common ones together, the sketch of the union estimates how
similar they are, and documents that pass are compared by their full sets.

Work inside a list or a family of similar texts goes by sweeps: one document
is compared with all others at once, and documents that turn out to be linked
need no comparison among themselves.  Only the links that hold a group
together are ever written.  Lists and families too long for one task are dealt
out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from coldstar.llm.bit_filter import one_of_each, scrambled, split_by_ids
from coldstar.llm.common import in_small_batches, stored, text_slices, with_row_key
from coldstar.llm.components import connected_components

#: Numbers kept per document.
SKETCH = 32
#: Two documents that are 80 % alike share at least this many of the union's 32 smallest numbers, but for one pair in five million.
LEAST_SHARED = 13
#: Sets up to this size, and any partner that is 80 % alike, fit a sketch whole.
WHOLE = int(SKETCH * 0.8)
#: Documents in half a task's block.
BLOCK = 512
#: Pairs of sketches compared side by side, which take about 2 KB each meanwhile.
PAIRS_AT_ONCE = 10_000
NONE = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    Words are what white space of ASCII separates, with A-Z lower-cased.  A
    text of fewer words is one shingle as a whole; one without words has none.
    """
    raw = [text.as_buffer().to_pybytes() for text in pc.ascii_lower(pc.fill_null(texts, ""))]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    starts = np.cumsum([0] + [len(text) + 1 for text in raw])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(first):
        return [np.zeros(0, np.int64)] * len(raw)
    place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
    powers = np.cumprod(np.full(place.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    letters = np.where(space, np.uint64(0), scrambled(data.astype(np.uint64) + np.uint64(1)) * powers[place])
    words = scrambled(np.add.reduceat(letters, first))
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        runs[: len(words) - k] = scrambled(runs[: len(words) - k] + words[k:] * np.uint64(2 * k + 3))
    bounds = np.searchsorted(first, starts)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= size:
            sets.append(np.unique(runs[low : high - size + 1].view(np.int64)))
        else:
            short = np.uint64(high - low)
            for word in words[low:high]:
                short = scrambled(np.array([short + word * np.uint64(5)]))[0]
            sets.append(np.array([short][: high - low], np.uint64).view(np.int64))
    return sets


def sketch_column(text: Column, size: int) -> Column:
    """Per text: how many shingles, a 128-bit digest of their set, and the sketch."""
    kind = StructType().add("n", LongType()).add("a", LongType()).add("b", LongType()).add("sketch", ArrayType(LongType()))

    @F.arrow_udf(kind)
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            for found in shingle_sets(part, size):
                mixed = scrambled(found.view(np.uint64) + np.uint64(7))
                digest = (np.bitwise_xor.reduce(found), mixed.sum().astype(np.int64)) if len(found) else (0, 0)
                rows.append({"n": len(found), "a": int(digest[0]), "b": int(digest[1]), "sketch": found[:SKETCH].copy()})
        types = [("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("sketch", pa.list_(pa.int64()))]
        return pa.array(rows, pa.struct(types))

    return sketch(text)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, most_rows: int) -> Iterator[pa.Table]:
    """Tables of complete groups, about ``most_rows`` rows each, from rows sorted by their first ``keys`` columns."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= most_rows:
            table = pa.Table.from_batches(held)
            new = group_starts(table, keys)
            if new[-1]:
                yield table[: new[-1]]
            table = table[new[-1] :]
            held, rows = table.combine_chunks().to_batches(), table.num_rows
    if rows:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: int) -> np.ndarray:
    columns = [table.column(k).to_numpy() for k in range(keys)]
    return np.flatnonzero(np.r_[True, np.any([column[1:] != column[:-1] for column in columns], axis=0)])


def sweep(count: int, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects; it tells which members are linked with a given one.

    Of any two members in different groups, one has to be asked.  So members
    of the smallest group come first, and once those not asked are all in one
    group, nothing is left to find.
    """
    label, links, asked = np.arange(count), [], np.zeros(count, bool)
    while True:
        waiting = np.flatnonzero(~asked)
        sizes = np.bincount(label[waiting], minlength=count)
        if (sizes > 0).sum() < 2:
            return links
        one = int(waiting[np.argmin(sizes[label[waiting]])])
        asked[one] = True
        near = np.flatnonzero(linked(one))
        for group, at in zip(*np.unique(label[near], return_index=True)):
            if group != label[one]:
                links.append((one, int(near[at])))
                label[label == group] = label[one]


def alike_sketches(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the union's smallest numbers show enough common ones, row by row.  Short sketches end in ``NONE``."""
    both = np.sort(np.concatenate([np.broadcast_to(one, others.shape), others], axis=1), axis=1)
    twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != NONE)
    rank = np.cumsum(np.c_[both[:, :1] != NONE, ~twice & (both[:, 1:] != NONE)], axis=1)
    shared = (twice & (rank[:, 1:] <= SKETCH)).sum(axis=1)
    return shared * SKETCH >= LEAST_SHARED * np.minimum(rank[:, -1], SKETCH)


def links_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one list whose sketches are alike; rows are (value, i, j, doc_id, sketch)."""
    for table in whole_groups(batches, 3, 20_000):
        starts = group_starts(table, 3)
        sizes = np.diff(np.r_[starts, table.num_rows])
        docs = table.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), "<i8").reshape(-1, SKETCH)
        pairs = []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= 16)]):
            left, right = np.triu_indices(size, 1)
            at = starts[sizes == size][:, None]
            left, right = (at + left).ravel(), (at + right).ravel()
            for low in range(0, len(left), PAIRS_AT_ONCE):
                a, b = left[low : low + PAIRS_AT_ONCE], right[low : low + PAIRS_AT_ONCE]
                alike = alike_sketches(sketches[a], sketches[b])
                pairs.append(np.stack([a[alike], b[alike]]))
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            own = sketches[start : start + size]
            found = sweep(size, lambda one: alike_sketches(own[one], own))
            pairs.append(start + np.array(found, np.int64).reshape(-1, 2).T)
        if pairs:
            a, b = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_pydict({"a": docs[a], "b": docs[b]})


def links_in_families(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links inside families; rows are (family, i, j, doc_id, shingles)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = round(similarity * 100)
        for table in whole_groups(batches, 3, 500):
            starts = group_starts(table, 3)
            docs, sets = table.column("doc_id").to_numpy(), [np.frombuffer(s, "<i8") for s in table.column("shingles").to_pylist()]
            pairs = []
            for low, high in zip(starts, np.r_[starts[1:], len(docs)]):
                own = sets[low:high]
                lengths = np.array([len(one) for one in own])
                values, numbers = np.unique(np.concatenate(own), return_inverse=True)
                owner, ends = np.repeat(np.arange(len(own)), lengths), np.cumsum(lengths)
                marked = np.zeros(len(values), bool)

                def linked(one: int) -> np.ndarray:
                    mine = numbers[ends[one] - lengths[one] : ends[one]]
                    marked[mine] = True
                    shared = np.bincount(owner[marked[numbers]], minlength=len(own))
                    marked[mine] = False
                    return 100 * shared >= percent * (lengths + lengths[one] - shared)

                pairs += [(docs[low + a], docs[low + b]) for a, b in sweep(len(own), linked)]
            if pairs:
                a, b = zip(*pairs)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def dealt_in_blocks(rows: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with block numbers i and j, so that any two rows of a key meet and no task gets over two blocks of it."""
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other", count)
    return dealt.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join every two of ``sets`` (doc_id, n, sketch) which may be 80 % alike into one family.

    A document enters the lists of its rarest numbers only, as many as it
    takes to meet every partner; so a passage that very many texts share
    brings together only those that consist of little else.
    """
    values = sets.select("doc_id", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    size = F.least(F.col("n"), F.lit(SKETCH))
    prefix = F.when(F.col("n") <= WHOLE, F.col("n") - F.ceil(F.col("n") * 0.8) + 1).otherwise(size - LEAST_SHARED + 1)
    ranked = values.join(common, "value").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("members", "value"))).alias("found"))
    entered = F.slice("found", F.lit(1), F.greatest(F.lit(0), (prefix - size).cast("int") + F.size("found")))
    lists = (
        ranked.join(sets, "doc_id")
        .select("doc_id", F.explode(entered).alias("list"), packed_sketch("sketch").alias("sketch"))
        .select(F.col("list.value").alias("value"), "doc_id", "sketch", F.col("list.members").alias("members"))
    )
    dealt = dealt_in_blocks(lists, "value", "members").select("value", "i", "j", "doc_id", "sketch")
    return dealt.mapInArrow(links_in_lists, "a long, b long")


@F.arrow_udf(BinaryType())
def packed_sketch(sketches: pa.Array) -> pa.Array:
    return pa.array([np.array((row + [NONE] * SKETCH)[:SKETCH], "<i8").tobytes() for row in sketches.to_pylist()], pa.binary())


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document: id, number of shingles, the smallest id of its group, and whether it is that one.

    Two documents are linked when their shared shingles make up at least
    ``similarity`` (0.8 or more) of all their shingles; a group is whatever
    links connect.  Documents without words are linked with nothing.  Rows
    without an id take the group of equal texts, if there is one, else none;
    they never link others.  Equal rows share their group.
    """
    if similarity < 0.8:
        raise ValueError("the sketches are made for a similarity of 0.8 or more")
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("body"))
    sketched = stored(texts.select("doc_id", sketch_column(F.col("body"), shingle_words).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = sketched.where("n > 0").groupBy("a", "b", "n").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "sketch"))).alias("one"))
    sets = classes.select("one.doc_id", "n", "one.sketch").where("doc_id is not null")
    families = connected_components(candidate_links(sets)).toDF("doc_id", "family")
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    similar, _ = split_by_ids(texts, families.select("doc_id"), "doc_id")
    members = similar.join(families.join(sizes, "family"), "doc_id")

    @F.arrow_udf(BinaryType())
    def packed_shingles(column: pa.Array) -> pa.Array:
        found = (shingles for part in text_slices(column) for shingles in shingle_sets(part, shingle_words))
        return pa.array([shingles.tobytes() for shingles in found], pa.binary())

    full = members.select("family", "doc_id", packed_shingles("body").alias("shingles"), "members")
    dealt = dealt_in_blocks(full, "family", "members").select("family", "i", "j", "doc_id", "shingles")
    links = dealt.mapInArrow(links_in_families(similarity), "a long, b long")
    groups = connected_components(links).toDF("first_id", "component")
    component = classes.select("a", "b", "n", F.col("one.doc_id").alias("first_id")).join(groups, "first_id", "left")
    component = component.select("a", "b", "n", F.coalesce("component", "first_id").alias("component"))
    grouped = sketched.drop("sketch").join(component, ["a", "b", "n"], "left")
    return grouped.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Ids may be missing or shared: only documents with nearly equal texts count as copies.
    """
    rows, key = with_row_key(docs)
    found = stored(near_copies(rows, key, text_col).select("doc_id", "component_id"), "near-copies")
    # Rows that are their group's first are grouped only if others are.
    others = found.where("doc_id <> component_id")
    firsts = others.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    return one_of_each(rows, key, others.unionByName(firsts), id_col, largest=False)
