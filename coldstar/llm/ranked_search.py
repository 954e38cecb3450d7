"""Ranks all documents for each of a set of search texts, skipping those that are too short to score.

Every document is a vector of impacts, one per term, and a search text a
vector of term weights; the score is their product.  Documents are ordered by
the length of their vectors.  The longest ones are scored first and set a mark
for each search.  By the inequality of Cauchy and Schwarz no score exceeds the
product of both lengths, so whole buckets of shorter documents are skipped.
In the others, the product over a search's heaviest terms plus the lengths of
the rest is a closer bound.  What passes it is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstar.llm.common import in_small_batches, stored, with_row_key

#: Characters of search texts that are looked for in one pass over the documents, so that what tasks hold stays bounded.
SEARCHED_AT_ONCE = 8_000_000
#: Documents of a bucket.
BUCKET = 512
#: Share of the documents, those with the longest vectors, that set the first marks.
LONGEST = 0.01
#: Share of a search's squared length that its heaviest terms make up.
HEAVY = 0.9
IMPACT = 1_000_000_000
NO_ID = np.iinfo(np.int64).max

#: ASCII letters in lower case and digits stand for themselves, other ASCII characters end a term.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: str | None) -> Counter[bytes]:
    return Counter((text or "").encode().translate(TERM_BYTES).split())


def term_vectors(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number of terms of each document, and which of the numbered ones it holds how often."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, times = [], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                known = [(numbers[term], count) for term, count in counts.items() if term in numbers]
                found = np.array(known, np.int64).reshape(-1, 2)
                totals.append(counts.total())
                terms.append(found[:, 0].astype("<i4").tobytes())
                times.append(found[:, 1].astype("<i4").tobytes())
            kinds = pa.int64(), pa.binary(), pa.binary()
            columns = [batch.column("doc_id"), *map(pa.array, (totals, terms, times), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "total", "terms", "times"])

    return vectors


def packed(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows one after the other, and the row of each."""
    rows = [np.frombuffer(row, kind) for row in column.to_pylist()]
    return np.concatenate(rows) if rows else np.empty(0, kind), np.repeat(np.arange(len(rows)), list(map(len, rows)))


def corpus_counts(vectors: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, number of all their terms, and for each numbered term how many documents hold it."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(packed(batch.column("terms"), "<i4")[0], minlength=terms)
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(held).astype(np.int32), "held": held[held > 0]})

    documents, total = vectors.where("total > 0").agg(F.count(F.lit(1)), F.sum("total")).first()
    held = np.zeros(terms, np.int64)
    for term, count in vectors.select("terms").mapInArrow(counts, "term int, held long").groupBy("term").agg(F.sum("held")).collect():
        held[term] = count
    return documents, total or 0, held


def impact_vectors(weights: np.ndarray, documents: int, total: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Impacts in place of counts, and the length of each vector; every coordinate bears the root of its term's weight."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row = packed(batch.column("terms"), "<i4")
            times = packed(batch.column("times"), "<i4")[0].astype(np.int64)
            damping = 75 + 25 * batch.column("total").to_numpy() * documents // total
            impacts = IMPACT * times // (1000 * times + 12 * damping[row])
            squares = np.bincount(row, weights[terms] * impacts.astype(float) ** 2, minlength=batch.num_rows)
            parts = np.split(impacts.astype("<i8"), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "length": np.sqrt(squares), "terms": batch.column("terms"),
                "impacts": pa.array([part.tobytes() for part in parts][: batch.num_rows], pa.binary()),
            })

    return vectors


@dataclass
class Postings:
    """For every term the searches that have it, with the term's weight in each."""

    starts: np.ndarray
    search: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, term: np.ndarray, search: np.ndarray, weight: np.ndarray, terms: int) -> Postings:
        order = np.argsort(term, kind="stable")
        return cls(np.searchsorted(term[order], np.arange(terms + 1)), search[order], weight[order])

    def meeting(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a position in ``terms`` and a posting of the term there."""
        many = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(np.arange(len(terms)), many)
        return at, np.arange(len(at)) + np.repeat(self.starts[terms] - np.cumsum(many) + many, many)


@dataclass
class Searches:
    """A block of searches: all their postings, those of the heaviest terms, and the lengths of all and of the rest."""

    all: Postings
    heavy: Postings
    length: np.ndarray
    rest: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, counts: list[Counter[int]], weights: np.ndarray) -> Searches:
        entries = np.array([(term, search, times) for search, one in enumerate(counts) for term, times in one.items()], np.int64).reshape(-1, 3)
        term, search, times = entries[np.argsort(-weights[entries[:, 0]] * entries[:, 2] ** 2, kind="stable")].T
        squares = weights[term] * times.astype(float) ** 2
        whole = np.bincount(search, squares, minlength=len(counts))
        heavy, so_far = np.zeros(len(term), bool), np.zeros(len(counts))
        for k in range(len(term)):
            heavy[k] = so_far[search[k]] < HEAVY * whole[search[k]]
            so_far[search[k]] += squares[k]
        rest = np.bincount(search[~heavy], squares[~heavy], minlength=len(counts))
        postings = [Postings.of(term[part], search[part], weights[term[part]] * times[part], len(weights)) for part in (heavy | True, heavy)]
        return cls(*postings, np.sqrt(whole), np.sqrt(rest), weights)


def best_of_each(search: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``top`` best of each search, in order, and their ranks from 0."""
    order = np.lexsort((doc, -score, search))
    first = np.searchsorted(search[order], search[order])
    rank = np.arange(len(order)) - first
    return order[rank < top], rank[rank < top]


def best_documents(searches: Searches, marks: np.ndarray, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``top`` documents of each search among those of a task, which come by falling length; none below ``marks``."""
    count = len(marks)
    rows_at_once = min(BUCKET, max(1, (1 << 20) // max(1, count)))

    def bucket_scores(bucket: pa.RecordBatch, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, score and row of every pair in the bucket that may reach its mark."""
        length = bucket.column("length").to_numpy()
        open_searches = searches.length * length[0] * (1 + 1e-9) >= least
        if not open_searches.any():
            return (np.empty(0, np.int64),) * 3
        terms, row = packed(bucket.column("terms"), "<i4")
        impacts = packed(bucket.column("impacts"), "<i8")[0]
        at, posting = searches.heavy.meeting(terms)
        pair, cells = row[at] * count + searches.heavy.search[posting], len(length) * count
        product = np.bincount(pair, searches.heavy.weight[posting] * impacts[at].astype(float), minlength=cells)
        squares = np.bincount(pair, searches.weights[terms[at]] * impacts[at].astype(float) ** 2, minlength=cells)
        others = np.sqrt(np.maximum(0, np.repeat(length**2, count) * (1 + 1e-9) - squares))
        bound = (product + np.tile(searches.rest, len(length)) * others) * (1 + 1e-9)
        passing = (bound >= np.tile(least, len(length))) & np.tile(open_searches, len(length))
        at = np.flatnonzero(passing.reshape(len(length), count).any(axis=1)[row])
        some, posting = searches.all.meeting(terms[at])
        pair = row[at[some]] * count + searches.all.search[posting]
        wanted = passing[pair]
        exact = np.zeros(cells, np.int64)
        np.add.at(exact, pair[wanted], searches.all.weight[posting[wanted]] * impacts[at[some[wanted]]])
        found = np.flatnonzero(exact)
        return found % count, exact[found], found // count

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = marks.copy()
        best = (np.empty(0, np.int64),) * 3
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for start in range(0, batch.num_rows, rows_at_once):
                number, score, row = bucket_scores(batch.slice(start, rows_at_once), least)
                if len(number):
                    best = tuple(map(np.concatenate, zip(best, (number, score, ids[start + row]))))
                    chosen, rank = best_of_each(*best, top)
                    best = tuple(column[chosen] for column in best)
                    full = rank == top - 1
                    least[best[0][full]] = np.maximum(least[best[0][full]], best[1][full])
        yield pa.RecordBatch.from_pydict({"search": best[0], "score": best[1], "doc_id": pa.array(best[2], mask=best[2] == NO_ID)})

    return search


def ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """Position in ``texts``, score, document and rank of the best documents for each."""
    counts = [term_counts(text) for text in texts]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
    vectors = stored(docs.mapInArrow(term_vectors(numbers), "doc_id long, total long, terms binary, times binary"), "term-vectors")
    documents, total, held = corpus_counts(vectors, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in held.tolist()], np.int64)
    searches = Searches.of([Counter({numbers[term]: times for term, times in one.items()}) for one in counts], weights)
    kind = "doc_id long, length double, terms binary, impacts binary"
    impacts = stored(vectors.where("total > 0").mapInArrow(impact_vectors(weights, documents, total), kind).where("length > 0"), "impact-vectors")
    limit = (impacts.approxQuantile("length", [1 - LONGEST], LONGEST / 10) or [0.0])[0]

    def best(part: DataFrame, marks: np.ndarray) -> DataFrame:
        found = part.sortWithinPartitions(F.desc("length")).mapInArrow(best_documents(searches, marks, top), "search long, score long, doc_id long")
        return stored(ranked(found, ["search"], top), "best-documents")

    marks = np.ones(len(texts), np.int64)
    longest = best(impacts.where(F.col("length") >= limit), marks)
    for number, score in longest.where(F.col("rank") == top).select("search", "score").collect():
        marks[number] = score
    return ranked(longest.drop("rank").unionByName(best(impacts.where(F.col("length") < limit), marks).drop("rank")), ["search"], top)


def ranked_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``items``: item, rank, document and score.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z in lower case.  Rare terms weigh more, and repeats
    in a document or its length count less and less.  Null, empty and
    termless texts find nothing and aren't found.  Equal scores are ordered by
    id, documents without one last.  Every row counts: repeated documents are
    ranked one after the other, and each of several items with the same id
    has a ranking of its own.  Documents are read once per
    ``SEARCHED_AT_ONCE`` characters of items.
    """
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed, key = with_row_key(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")))
    size = keyed.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found = max(1, math.ceil(size / SEARCHED_AT_ONCE)), None
    for number in range(blocks):
        block = keyed.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == number).select(key, "text").collect()
        place = items.sparkSession.createDataFrame([(at, row[0]) for at, row in enumerate(block)], f"search long, {key} long")
        part = search_block(texts, [row[1] for row in block], top).join(F.broadcast(place), "search")
        found = part if found is None else found.unionByName(part)
    return found.join(keyed.drop("text"), key).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
