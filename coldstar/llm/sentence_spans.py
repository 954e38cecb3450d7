"""Removes passages that documents repeat, found as runs of sentences and of parts of long sentences.

A sentence of more than ``WINDOW`` words is cut where the hash of two
neighbouring words is the least of ``WINDOW`` in a row.  The cuts depend on the
words around them alone, so a passage is cut alike wherever it stands, and
every passage of 50 words holds whole runs that are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StringType, StructType

from coldstar.llm.bit_filter import scrambled, split_by_ids
from coldstar.llm.common import in_small_batches, stored, text_slices, with_group_values, with_large_groups_split

#: Marks behind which a sentence or clause ends, besides the end of a line.
MARKS = ".!?;,\u3002\u3001\uff01\uff0c\uff0e\uff1b\uff1f\uff61\u0964\u0965\u06d4\u061f\u061b\u060c\u0589\u1362"
#: First and last characters of scripts that put no spaces between words; two of their characters count as a word.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3003, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Words in a part of a long sentence at most.
WINDOW = 8
#: A run is long enough with so many words or characters, or with three whole sentences of fewer characters.
WORDS, CHARS, SENTENCES, SENTENCE_CHARS = 24, 150, 3, 60
BYTES = scrambled(np.arange(1, 257, dtype=np.uint64))
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def code_points(data: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and number of bytes of the characters that start at ``lead``, all of two bytes or more."""
    sizes = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(int)
    codes = data[lead].astype(np.int64) & (0xFF >> (sizes + 1))
    for k in range(1, 4):
        more = sizes > k
        codes[more] = codes[more] << 6 | data[lead[more] + k] & 0x3F
    return codes, sizes


class Words:
    """Where the words, pieces and sentences of some texts are; ``text_words`` has each text's first word, and the end."""

    def __init__(self, raw: list[bytes]):
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        self.text_bytes = np.cumsum([0] + [len(text) + 1 for text in raw])
        space = (data == 32) | ((data >= 9) & (data <= 13))
        mark, alone = np.isin(data, [ord(one) for one in MARKS if one.isascii()]), np.zeros(len(data), bool)
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            codes, sizes = code_points(data, lead)
            other = np.isin(codes, [ord(one) for one in MARKS])
            for k in range(3):
                mark[lead[other & (sizes > k)] + k] = True
            alone[lead] = ~other & np.any([(codes >= low) & (codes <= high) for low, high in UNSPACED], axis=0)
        behind = np.r_[True, (space | mark)[:-1]]
        self.first = np.flatnonzero(~space & (alone | behind & ~(mark & np.r_[False, mark[:-1]])))
        self.text_words = np.searchsorted(self.first, self.text_bytes)
        count = len(self.first)
        if not count:
            self.ends, self.piece = self.first, np.zeros(0, bool)
            return
        bounds = np.r_[self.first, len(data)]
        letter = np.flatnonzero(~space)
        self.ends = letter[np.searchsorted(letter, bounds[1:]) - 1] + 1
        place = np.arange(self.first[0], len(data)) - np.repeat(self.first, np.diff(bounds))
        powers = np.cumprod(np.full(place.max() + 1, FACTORS[0], np.uint64))
        letters = np.where(space[self.first[0] :], np.uint64(0), BYTES[data[self.first[0] :]] * powers[place])
        self.hashes = scrambled(np.add.reduceat(letters, self.first - self.first[0]))
        # Characters with one for the space behind a word, and words in halves.
        whole = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        self.chars = np.r_[0, np.cumsum(whole[self.ends] - whole[self.first] + 1)]
        self.halves = np.r_[0, np.cumsum(np.where(alone[self.first], 1, 2))]
        lines = np.r_[0, np.cumsum(data == 10)]
        closed = mark[self.ends - 1] | (lines[bounds[1:]] > lines[self.ends])
        self.sentence = np.r_[True, closed[:-1]]
        self.piece = self.sentence | self.cuts()

    def cuts(self) -> np.ndarray:
        """Which words start a further part of a long sentence."""
        count, chosen = len(self.first), np.zeros(len(self.first), bool)
        if count < WINDOW:
            return chosen
        pairs = scrambled(self.hashes + np.r_[np.uint64(0), self.hashes[:-1]] * np.uint64(5))
        windows = np.lib.stride_tricks.sliding_window_view(pairs, WINDOW)
        started = np.r_[0, np.cumsum(self.sentence)]
        inside = np.flatnonzero(started[WINDOW:] == started[:-WINDOW])
        chosen[inside + np.argmin(windows[inside], axis=1)] = True
        return chosen

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the shortest runs of pieces that are long enough, from every piece on and up to every piece."""
        starts = np.flatnonzero(self.piece)
        stops = np.r_[starts[1:], len(self.first)]
        opened = np.r_[0, np.cumsum(self.sentence)]
        # Sentences that began before a piece, and those that are over behind it.
        begun, over = opened[starts], opened[stops] - np.r_[~self.sentence[starts[1:]], False]

        def reach(sums: np.ndarray, least: int) -> np.ndarray:
            return np.searchsorted(sums[stops], sums[starts] + least)

        def back(sums: np.ndarray, least: int) -> np.ndarray:
            return np.searchsorted(sums[starts], sums[stops] - least, "right") - 1

        last = np.minimum(reach(self.chars, CHARS), reach(self.halves, 2 * WORDS))
        last = np.minimum(last, np.maximum(reach(self.chars, SENTENCE_CHARS), np.searchsorted(over, begun + SENTENCES)))
        first = np.maximum(back(self.chars, CHARS), back(self.halves, 2 * WORDS))
        first = np.maximum(first, np.minimum(back(self.chars, SENTENCE_CHARS), np.searchsorted(begun, over - SENTENCES, "right") - 1))
        pieces = np.arange(len(starts))
        low, high = np.r_[pieces, first], np.r_[last, pieces]
        held = (low >= 0) & (high < len(starts))
        low, high = np.divmod(np.unique(low[held] * len(starts) + high[held]), len(starts))
        low, high = starts[low], stops[high]
        text = np.searchsorted(self.text_words, low, "right")
        whole = high <= self.text_words[text]
        return low[whole], high[whole]

    def run_hashes(self, low: np.ndarray, high: np.ndarray, factor: int) -> np.ndarray:
        """64-bit hashes of the words from ``low`` up to ``high``, whatever space is between them."""
        powers, inverse = (np.full(len(self.first) + 1, one, np.uint64) for one in (factor, pow(factor, -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        sums = np.r_[np.uint64(0), np.cumsum(self.hashes * np.cumprod(powers)[:-1])]
        return scrambled((sums[high] - sums[low]) * np.cumprod(inverse)[low] + (high - low).astype(np.uint64))


def passage_runs(id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A 96-bit hash of every run, with its document, first word and number of words; rows are (doc_id, body, version)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(pc.fill_null(batch.column(1), "")):
                words = Words([text.as_buffer().to_pybytes() for text in part])
                if len(words.first):
                    low, high = words.runs()
                    text = np.searchsorted(words.text_words, low, "right") - 1
                    a, b = (words.run_hashes(low, high, factor) for factor in FACTORS)
                    yield pa.RecordBatch.from_pydict({
                        "a": a.view(np.int64),
                        "b": (b >> np.uint64(32)).astype(np.uint32).view(np.int32),
                        "doc_id": batch.column(0).take(pa.array(at + text)).cast(id_type),
                        "version": batch.column(2).take(pa.array(at + text)),
                        "at": (low - words.text_words[text]).astype(np.int32),
                        "size": (high - low).astype(np.int32),
                    })
                at += len(part)

    return found


KIND = StructType().add("text", StringType()).add("n_sentences", IntegerType()).add("n_removed", IntegerType())


@F.arrow_udf(KIND)
def without_runs(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """Each text without the words from any of ``starts`` up to its stop, and how many pieces it had and lost."""
    rows, spans = [], zip(starts.to_pylist(), stops.to_pylist())
    for part in text_slices(pc.fill_null(texts, "")):
        raw = [text.as_buffer().to_pybytes() for text in part]
        words = Words(raw)
        for k, text in enumerate(raw):
            begin, end = words.text_words[k : k + 2]
            pieces = words.piece[begin:end]
            gone = np.zeros(end - begin + 1, np.int64)
            lows, highs = next(spans)
            np.add.at(gone, np.array(lows or (), np.int64), 1)
            np.add.at(gone, np.array(highs or (), np.int64), -1)
            gone = np.cumsum(gone)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            # The space before a run goes with it.
            edges = np.r_[0, words.ends[begin:end] - words.text_bytes[k]][turns].tolist()
            if len(turns) and turns[-1] == len(gone):
                edges[-1] = len(text)
            left = b"".join(text[low:high] for low, high in zip([0, *edges[1::2]], [*edges[::2], len(text)]))
            rows.append({"text": left.decode(), "n_sentences": int(pieces.sum()), "n_removed": int((pieces & gone).sum())})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_sentences", pa.int32()), ("n_removed", pa.int32())]))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the text that is left, and how many sentences it had and lost.

    Parts of long sentences count as sentences.  A run of them of 24 words or
    150 characters, or of three whole sentences and 60 characters, that occurs
    anywhere before, by document id and then place, goes with every sentence
    it covers; the first occurrence stays.  White space makes no difference.
    Null texts come back empty.  Rows that repeat an id along with its text
    count as the same place and keep it.
    """
    # Rows that share an id, or have none, are told apart by a hash of their texts.
    texts = in_small_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("version"))
    id_type = texts.schema["doc_id"].dataType
    kind = f"a long, b int, doc_id {id_type.simpleString()}, version long, at int, size int"
    runs = texts.mapInArrow(passage_runs(to_arrow_type(id_type)), kind)
    often = stored(runs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "frequent-runs")
    repeated = stored(with_large_groups_split(runs, often, ["a", "b"], "times", F.xxhash64("doc_id", "at")), "repeated-runs")
    place = F.struct("doc_id", "version", "at")
    firsts = repeated.groupBy("a", "b", "times").agg(F.min(place).alias("first"))
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("version").eqNullSafe(F.col("first.version"))
    # Where a run overlaps its own first occurrence, only what lies behind that goes.
    start = F.when(same_text, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    later = with_group_values(repeated, firsts, ["a", "b", "times"], "times").where(~place.eqNullSafe(F.col("first")))
    spans = later.select("doc_id", "version", F.struct(start.alias("start"), (F.col("at") + F.col("size")).alias("stop")).alias("span"))
    marks = stored(spans.groupBy("doc_id", "version").agg(F.collect_set("span").alias("spans")), "repeated-passages").toDF("marked_id", "marked_version", "spans")
    maybe, surely = split_by_ids(texts, marks.select("marked_id"), "doc_id")
    own = maybe["doc_id"].eqNullSafe(marks["marked_id"]) & maybe["version"].eqNullSafe(marks["marked_version"])
    none = F.array().cast("array<int>")
    cut = maybe.join(marks, own, "left").select("doc_id", without_runs("body", "spans.start", "spans.stop").alias("cut"))
    return cut.unionByName(surely.select("doc_id", without_runs("body", none, none).alias("cut"))).select("doc_id", "cut.*")
