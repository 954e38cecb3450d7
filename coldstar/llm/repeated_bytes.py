"""Removes every byte that lies in a long string which occurs elsewhere too.

Sorting every suffix of a corpus takes many times its size.  Here each window
of ``length`` bytes names one suffix by its content alone: the one that starts
at its least hashed position.  Equal windows name equal suffixes, so only named
ones are sorted, and of these only those whose start occurs more than once.

Each task sorts its suffixes and sends them, cut by range, as front-coded runs:
every suffix without the prefix that it shares with the one before.  A loser
tree merges the runs of a range and uses the known shared prefixes, so no byte
of them is compared again.  Neighbours in the merged order that share their
start are then compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from coldstar.llm.bit_filter import key_filter, passes, scrambled, split_by_ids
from coldstar.llm.common import in_small_batches, stored, text_slices, with_row_key

#: Bytes hashed to pick a window's suffix, and bytes that equal windows share behind its start at least.
GRAM, SHARED = 32, 100
#: Bytes of a suffix by which ranges are cut.
HEAD = 16
BYTES = scrambled(np.arange(1, 257, dtype=np.uint64))
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
RUN = "part int, doc_id array<long>, low array<long>, before array<binary>, shared array<int>, rest array<binary>"
SPANS = "doc_id long, start long, stop long"


def rolling_hashes(data: np.ndarray, length: int, factor: int = FACTORS[0]) -> np.ndarray:
    """64-bit polynomial hash of every run of ``length`` bytes."""
    powers = np.full(len(data) + 1, factor, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    inverse = np.full(len(data) - length + 1, pow(factor, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers[:-1], out=sums[1:])
    return (sums[length:] - sums[:-length]) * inverse


def least_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, where its least one is; the first of equal ones."""
    places = np.uint64((1 << 28) - 1)
    marked = scrambled(hashes) & ~places | np.arange(len(hashes), dtype=np.uint64)
    padded = np.concatenate([marked, np.full(-len(marked) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 :][:count]) & places).astype(np.int64)


def named_suffixes(ids: np.ndarray, texts: pa.Array, length: int) -> Iterator[tuple]:
    """For parts of the texts: their bytes and, for each named suffix, document, place of its text, first and last window, and start."""
    at = 0
    for part in text_slices(texts):
        own = ids[at : at + len(part)]
        at += len(part)
        raw = [text.as_buffer().to_pybytes() for text in part]
        long = [i for i, text in enumerate(raw) if len(text) >= length]
        if not long:
            continue
        data = np.frombuffer(b"".join(raw[i] for i in long), np.uint8)
        sizes = np.array([len(raw[i]) for i in long])
        begins = np.cumsum(sizes) - sizes
        named = least_positions(rolling_hashes(data, GRAM), length - SHARED + 1)[: len(data) - length + 1]
        owner = np.repeat(np.arange(len(long)), sizes)
        inside = np.flatnonzero(owner[: len(named)] == owner[length - 1 :])
        new = np.flatnonzero(np.r_[True, (named[inside][1:] != named[inside][:-1]) | (owner[inside][1:] != owner[inside][:-1])])
        first, last = inside[new], inside[np.r_[new[1:], len(inside)] - 1]
        yield data, own[long][owner[first]], begins[owner[first]], first, last, named[first]


def document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        yield batch.column(0).to_numpy(zero_copy_only=False), pc.fill_null(batch.column(1), "")


def suffix_keys(length: int):
    """(key, head) of every named suffix: the hash of its first ``SHARED`` bytes and the bytes that place it in a range."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_batches(batches):
            for data, _, _, _, _, start in named_suffixes(ids, texts, length):
                heads = data[start[:, None] + np.arange(HEAD)]
                yield pa.RecordBatch.from_pydict({
                    "key": rolling_hashes(data, SHARED)[start].view(np.int64),
                    "head": pa.array([head.tobytes() for head in heads], pa.binary()),
                })

    return keys


def shared_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes needn't be looked at."""
    size = min(len(one), len(other)) - known
    apart = int.from_bytes(one[known : known + size]) ^ int.from_bytes(other[known : known + size])
    return known + size - (apart.bit_length() + 7) // 8


def front_coded_runs(length: int, repeated, bounds: list[bytes], most_suffixes: int = 10_000):
    """Sorted runs of the suffixes whose start may occur again, cut at ``bounds``."""

    def run(part: int, rows: list[tuple]) -> pa.RecordBatch:
        shared = [0] + [shared_prefix(a[0], b[0]) for a, b in zip(rows, rows[1:])]
        columns = {
            "part": [part], "doc_id": [[row[1] for row in rows]], "low": [[row[2] for row in rows]],
            "before": [[row[3] for row in rows]], "shared": [shared], "rest": [[row[0][n:] for row, n in zip(rows, shared)]],
        }
        types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], names=list(columns))

    def cut(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows.sort()
        heads = np.array([row[0][:HEAD] for row in rows], f"S{HEAD}")
        parts = np.searchsorted(np.array(bounds, f"S{HEAD}"), heads, "right") if bounds else np.zeros(len(rows), int)
        edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True])
        for low, high in zip(edges[:-1], edges[1:]):
            yield run(int(parts[low]), rows[low:high])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for ids, texts in document_batches(batches):
            for data, docs, begins, first, last, start in named_suffixes(ids, texts, length):
                kept = np.flatnonzero(passes(repeated.value, rolling_hashes(data, SHARED)[start].view(np.int64)))
                raw = data.tobytes()
                for doc, begin, low, high, at in zip(*(column[kept].tolist() for column in (docs, begins, first, last, start))):
                    held.append((raw[at : high + length], doc, low - begin, raw[low:at]))
                if len(held) >= most_suffixes:
                    yield from cut(held)
                    held = []
        if held:
            yield from cut(held)

    return runs


class SuffixRun:
    """A front-coded run, read one suffix at a time."""

    def __init__(self, row: dict):
        self.rows = zip(row["shared"], row["rest"], row["doc_id"], row["low"], row["before"])
        self.suffix, self.known, self.record = b"", 0, None
        self.advance()

    def advance(self) -> None:
        """Go to the next suffix; ``known`` is what it shares with the last.  At the end it is -1."""
        following = next(self.rows, None)
        if following is None:
            self.suffix, self.known, self.record = b"", -1, None
        else:
            self.known, rest, *self.record = following
            self.suffix = self.suffix[: self.known] + rest


def merged(runs: list[SuffixRun]) -> Iterator[tuple[int, bytes, list]]:
    """All suffixes in order, each with the length of the prefix it shares with the one before.

    ``known`` of every run is what its suffix shares with the last winner that
    passed it.  Who shares more with that winner is smaller; only on a tie are
    bytes compared, from there on.
    """

    def play(one: int, other: int) -> tuple[int, int]:
        a, b = runs[one], runs[other]
        if a.known != b.known:
            return (one, other) if a.known > b.known else (other, one)
        if a.known < 0:
            return one, other
        shared = shared_prefix(a.suffix, b.suffix, a.known)
        wins, loses = (one, other) if a.suffix[shared:] <= b.suffix[shared:] else (other, one)
        runs[loses].known = shared
        return wins, loses

    count = len(runs)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while runs[best].known >= 0:
        yield runs[best].known, runs[best].suffix, runs[best].record
        runs[best].advance()
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def window_hashes(regions: list[bytes], length: int, most_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two hashes of every window of the regions in order, computed for about ``most_bytes`` at a time."""
    low = size = 0
    for high, region in enumerate(regions, 1):
        size += len(region)
        if size >= most_bytes or high == len(regions):
            sizes = np.array([len(one) for one in regions[low:high]])
            data = np.frombuffer(b"".join(regions[low:high]), np.uint8)
            room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
            inside = np.flatnonzero(room >= length)
            yield tuple(rolling_hashes(data, length, factor)[inside] for factor in FACTORS)
            low, size = high, 0


def repeated_windows(group: list[tuple[bytes, list]], length: int) -> pa.RecordBatch:
    """Spans of the windows that occur more than once among the suffixes with what stands before them.

    Suffixes in equal surroundings repeat each other throughout and are looked
    at once.
    """
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(before + suffix, len(numbers)) for suffix, (_, _, before) in group])
    regions = list(numbers)
    counts = np.array([len(region) - length + 1 for region in regions])
    one, other = (np.concatenate(column) for column in zip(*window_hashes(regions, length)))
    owner = np.repeat(np.arange(len(regions), dtype=np.int32), counts)
    order = np.lexsort((other, one))
    same = (one[order][1:] == one[order][:-1]) & (other[order][1:] == other[order][:-1])
    found = (np.bincount(which) > 1)[owner]
    found[order[1:][same]] = found[order[:-1][same]] = True
    at = np.flatnonzero(found)
    edge = (np.diff(at) > 1) | (np.diff(owner[at]) > 0)
    low, high = at[np.r_[True, edge][: len(at)]], at[np.r_[edge, True][: len(at)]]
    begins = (np.cumsum(counts) - counts)[owner[low]]
    spans = np.bincount(owner[low], minlength=len(regions))
    # Every suffix takes the spans of its region.
    member = np.repeat(np.arange(len(group)), spans[which])
    first = np.cumsum(spans) - spans
    span = np.arange(len(member)) - np.repeat(np.cumsum(spans[which]) - spans[which], spans[which]) + first[which[member]]
    docs, lows = (np.array([record[k] for _, record in group], np.int64)[member] for k in (0, 1))
    return pa.RecordBatch.from_pydict({"doc_id": docs, "start": lows + (low - begins)[span], "stop": lows + (high - begins)[span] + length})


def merge_ranges(length: int, most_bytes: int = 1 << 19):
    """Merge the runs of every range and report repeated windows among suffixes that share their start."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[SuffixRun]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["part"], []).append(SuffixRun(row))
        for runs in parts.values():
            ready, group, size = [], [], 0
            for shared, suffix, record in merged(runs):
                if shared < SHARED:
                    if len(group) > 1:
                        ready += group
                        size += sum(len(one) + len(other[2]) for one, other in group)
                    group = []
                    if size > most_bytes:
                        yield repeated_windows(ready, length)
                        ready, size = [], 0
                group.append((suffix, record))
            ready += group if len(group) > 1 else []
            if ready:
                yield repeated_windows(ready, length)

    return spans


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, stop) of byte spans made of windows of ``length`` bytes that occur more than once in ``docs``."""
    spark = docs.sparkSession
    keys = stored(docs.mapInArrow(suffix_keys(length), "key long, head binary"), "suffix-keys")
    repeated = key_filter(keys.select("key"), least=2)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(row["head"] for row in keys.groupBy("key").agg(F.min("head").alias("head")).orderBy(F.xxhash64("key")).limit(100 * parts).collect())
    bounds = sorted({bytes(head) for head in sample[100::100]})
    runs = docs.mapInArrow(front_coded_runs(length, repeated, bounds), RUN)
    return runs.repartition(parts, "part").mapInArrow(merge_ranges(length), SPANS)


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per document: id, bytes it had, bytes and runs removed, and the SHA-256 and text of what is left.

    Texts are taken as UTF-8; null counts as empty.  A byte goes when any
    string of ``length`` bytes around it starts at another place too, in the
    same document or another one; all copies go.  Ids may be missing or
    shared; every row is judged by its own text.  Where a cut splits a
    character, ``kept_text`` leaves out the rest of it; the digest has all
    remaining bytes.
    """
    if length < 2 * SHARED:
        raise ValueError(f"length has to be {2 * SHARED} at least")
    rows, key = with_row_key(in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("body")))
    texts = rows.withColumnRenamed(key, "doc_id")
    spans = stored(repeated_spans(texts.select("doc_id", "body"), length), "repeated-spans")
    removed = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    kind = StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept_sha256", StringType()).add("kept_text", StringType())

    @F.arrow_udf(kind)
    def cut(column: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for text, low, high in zip(pc.fill_null(column, ""), starts.to_pylist(), stops.to_pylist()):
            raw, left, end, runs = text.as_buffer().to_pybytes(), [], 0, 0
            for start, stop in zip(low or (), high or ()):
                if start > end or not runs:
                    left.append(raw[end:start])
                    runs += 1
                end = max(end, stop)
            kept = b"".join([*left, raw[end:]])
            rows.append(dict(zip(kind.names, (len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))))
        return pa.array(rows, pa.struct(list(zip(kind.names, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))))

    maybe, surely = split_by_ids(texts, removed.select("doc_id"), "doc_id")
    cuts = maybe.join(removed, "doc_id", "left").select("id", cut("body", "spans.start", "spans.stop").alias("cut"))
    none = F.array().cast("array<long>")
    return cuts.unionByName(surely.select("id", cut("body", none, none).alias("cut"))).select(F.col("id").alias("doc_id"), "cut.*")
