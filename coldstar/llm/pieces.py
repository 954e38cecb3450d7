"""SentencePiece encoding and decoding: the best split of a text into pieces of a given vocabulary.

Pieces stand in a double-array trie over their UTF-8 bytes.  Viterbi's
algorithm finds the split with the highest sum of log scores; bytes that no
piece covers fall back to byte pieces.  A piece's whitespace marker stands for
a space, so no piece reaches across the start of a word, and each distinct
word has to be split only once.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstar.llm.common import in_small_batches, text_slices

MARKER = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: A run of spaces with the word behind it; every encoded text starts with a space.
WORD = re.compile(rb" +[^ ]*")
#: Words that a Python worker remembers at most, and the longest of them in bytes.
REMEMBERED, LONGEST = 200_000, 64
#: Bytes of words that are split side by side, which bounds the memory for their possible pieces.
AT_ONCE = 1 << 17


@dataclass
class PieceTrie:
    """Vocabulary as a double array: from state ``s``, byte ``b`` leads to ``base[s] + b`` if that state's ``check`` is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    surface: list[bytes]


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log scores of the pieces.

    Vocabularies made by merging give each piece minus its rank; the
    frequency of ranked words falls as one over the rank, hence the logarithm.
    Scores that aren't whole numbers are taken to be logarithms already.
    """
    if (scores == np.round(scores)).all():
        return -np.log(2.0 - np.minimum(scores, 0))
    return scores


def build_trie(pieces: list[str], scores: list[float], special: set[int] = frozenset()) -> PieceTrie:
    """The trie of all pieces but the ``special`` ones, which no text is encoded to."""
    byte_ids, surface = np.full(256, -1, np.int32), []
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for number, text in enumerate(pieces):
        match = BYTE_PIECE.fullmatch(text)
        raw = bytes([int(match[1], 16)]) if match else b"" if number in special else text.replace(MARKER, " ").encode()
        surface.append(raw)
        if match:
            byte_ids[raw[0]] = number
        elif raw:
            if b" " in raw.lstrip(b" "):
                raise ValueError(f"piece {text!r} reaches across the start of a word")
            node = 0
            for byte in raw:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.setdefault(node, number)
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary lacks byte pieces")
    size = 2 * len(children) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken, place, free = bytearray(size), {0: 0}, 256
    taken[0] = 1
    todo = [0]
    for node in todo:
        row = sorted(children[node])
        while taken[free]:
            free += 1
        start = free - row[0] if row else 0
        while any(taken[start + byte] for byte in row):
            start += 1
        base[place[node]] = start
        for byte in row:
            child, spot = children[node][byte], start + byte
            taken[spot], place[child], check[spot] = 1, spot, place[node]
            piece[spot] = ends.get(child, -1)
            todo.append(child)
    score = log_scores(np.array(scores, float))
    used = [number for number in ends.values()]
    return PieceTrie(base, check, piece, score, byte_ids, float(score[used].min()) - 10.0, surface)


def load_pieces(model_file: str) -> PieceTrie:
    """The vocabulary of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
    return build_trie([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], special)


def piece_edges(trie: PieceTrie, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every piece found in ``text`` as (start, length, id, score); ``room`` is how far the word goes on from each byte."""
    starts = np.arange(len(text))
    states = np.zeros(len(text), np.int32)
    found = [(starts, np.ones(len(text), np.int32), trie.byte_ids[text], np.full(len(text), trie.byte_score))]
    length = 0
    while len(starts):
        after = trie.base[states] + text[starts + length]
        alive = trie.check[after] == states
        starts, states, length = starts[alive], after[alive], length + 1
        ids = trie.piece[states]
        whole = ids >= 0
        found.append((starts[whole], np.full(whole.sum(), length, np.int32), ids[whole], trie.score[ids[whole]]))
        going = room[starts] > length
        starts, states = starts[going], states[going]
    return tuple(np.concatenate(column) for column in zip(*found))


def split_words(trie: PieceTrie, words: list[bytes]) -> list[bytes]:
    """The ids of the best split of every word, as packed 32-bit numbers.  All words are solved side by side."""
    lengths = np.array([len(word) for word in words])
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), lengths)
    offset = np.arange(len(text)) - (ends - lengths)[owner]
    start, length, ids, score = piece_edges(trie, text, lengths[owner] - offset)
    # Node i + owner[i] stands before byte i, so that each word has a node of its own after its last byte.
    reach = offset[start] + length
    order = np.argsort(reach.astype(np.uint16) if lengths.max() < 1 << 16 else reach, kind="stable")
    source, length, ids, score = (start + owner[start])[order], length[order], ids[order], score[order]
    target, reach = source + length, reach[order]
    # Shorter pieces come first at every distance from the word's start; pieces of one length end at different nodes.
    groups = np.flatnonzero(np.r_[True, (reach[1:] != reach[:-1]) | (length[1:] != length[:-1]), True]).tolist()
    best, via = np.full(len(text) + len(words), -np.inf), np.zeros(len(text) + len(words), np.int64)
    best[ends - lengths + np.arange(len(words))] = 0
    for low, high in zip(groups[:-1], groups[1:]):
        total, to = best[source[low:high]] + score[low:high], target[low:high]
        won = np.flatnonzero(total >= best[to])
        best[to[won]] = total[won]
        via[to[won]] = low + won
    node, word, steps = ends + np.arange(len(words)), np.arange(len(words)), []
    begin = ends - lengths + np.arange(len(words))
    while len(word):
        edge = via[node]
        steps.append((word, ids[edge]))
        node = source[edge]
        going = node > begin[word]
        node, word = node[going], word[going]
    of, chosen = (np.concatenate(column)[::-1] for column in zip(*steps))
    packed = chosen[np.argsort(of, kind="stable")].astype("<i4").tobytes()
    stops = (4 * np.cumsum(np.bincount(of, minlength=len(words)))).tolist()
    return [packed[a:b] for a, b in zip([0, *stops], stops)]


def independent_parts(trie: PieceTrie, word: bytes, most: int = AT_ONCE) -> list[bytes]:
    """``word`` in parts of ``most`` bytes or less whose best splits make up that of the word.

    Cuts lie where no piece reaches across, so every split passes through
    them.  Where there is no such place, a part is as long as it has to be.
    """
    parts, low, size, reach = [], 0, most, max(map(len, trie.surface))
    while len(word) - low > size:
        text = np.frombuffer(word[low : low + size], np.uint8)
        start, length, *_ = piece_edges(trie, text, np.arange(len(text), 0, -1))
        steps = np.bincount(start + 1, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
        free = np.flatnonzero(np.cumsum(steps)[1 : max(1, size - reach)] == 0) + 1
        if len(free):
            parts.append(word[low : low + free[-1]])
            low, size = low + int(free[-1]), most
        else:
            size *= 2
    return [*parts, word[low:]]


class Encoder:
    """Encodes texts on one Python worker and remembers the shorter words it has split."""

    def __init__(self, trie: PieceTrie):
        self.trie, self.known = trie, {}

    def split(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of every word, found for about ``AT_ONCE`` bytes at a time."""
        parts = [(k, part) for k, word in enumerate(words) for part in (independent_parts(self.trie, word) if len(word) > AT_ONCE else (word,))]
        batch = np.cumsum([len(part) for _, part in parts]) // AT_ONCE
        bounds = np.flatnonzero(np.r_[True, batch[1:] != batch[:-1], True]).tolist() if parts else []
        found: list[list[bytes]] = [[] for _ in words]
        for low, high in zip(bounds, bounds[1:]):
            for (k, _), ids in zip(parts[low:high], split_words(self.trie, [part for _, part in parts[low:high]])):
                found[k].append(ids)
        return [b"".join(ids) for ids in found]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words = [WORD.findall(b" " + text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({word for row in words for word in row if word not in self.known})
        self.known.update(zip(new, self.split(new)))
        coded = [np.frombuffer(b"".join(map(self.known.__getitem__, row)), "<i4") for row in words]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
        return coded

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.trie.surface.__getitem__, ids.tolist()))[1:]


ENCODERS: dict[str, Encoder] = {}


def worker_encoder(vocabulary: str, trie: Broadcast) -> Encoder:
    """This worker's encoder for the named vocabulary; one of another vocabulary makes room."""
    if vocabulary not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[vocabulary] = Encoder(trie.value)
    return ENCODERS[vocabulary]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, piece ids, their number, and whether they decode to the very text.

    A null text counts as empty; an empty text has the one piece of its
    leading space.  Repeated rows each get their row.  Very long texts are
    split in parts, without spaces too, with the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    vocabulary = uuid.uuid4().hex

    @F.arrow_udf("struct<pieces:array<int>,restored:boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(vocabulary, shared)
        ids, restored = [np.zeros(0, "<i4")], []
        sizes = [0]
        for part in text_slices(pc.fill_null(texts, "")):
            raw = [text.as_buffer().to_pybytes() for text in part]
            for text, row in zip(raw, encoder.encode(raw)):
                ids.append(row)
                sizes.append(len(row))
                restored.append(encoder.decode(row) == text)
        pieces = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([pieces, pa.array(restored, pa.bool_())], ["pieces", "restored"])

    coded = in_small_batches(docs).select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("coded"))
    return coded.select("doc_id", "coded.pieces", F.size("coded.pieces").alias("n_pieces"), "coded.restored")


def decode_documents(coded: DataFrame, model_file: str) -> DataFrame:
    """The texts of ``coded`` (doc_id, pieces); unknown numbers and null lists decode to nothing."""
    shared = coded.sparkSession.sparkContext.broadcast(load_pieces(model_file).surface)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        table = dict(enumerate(shared.value))
        texts = (b"".join(table.get(i, b"") for i in row or ())[1:] for row in rows.to_pylist())
        return pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())

    return coded.select("doc_id", decode("pieces").alias("text"))
