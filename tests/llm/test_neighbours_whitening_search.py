"""Fingerprint groups, whitening and ranked search against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coldstar.llm import bit_neighbours, ranked_search, whitening

DOCS = "doc_id long, text string, fingerprint string, length int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(count: int, seed: int = 5) -> dict:
    """Made-up texts: prose with a few changed words, copies, null, blank, short and very long ones."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdeéfg") for _ in range(pick.randint(1, 6))) for _ in range(400)]
    base = pick.choices(vocabulary, k=400)
    found = {0: None, 1: "", 2: " \n\t", 3: "one TWO", 4: "One two", 5: "É x y-z 12", 6: "wide " * 60_000, 7: "ab" * 50_000}
    for k in range(10, count):
        edited = list(base) if k % 3 else pick.choices(vocabulary, k=pick.randint(1, 300))
        for at in pick.sample(range(len(edited)), min(len(edited), k % 7)):
            edited[at] = pick.choice(vocabulary).upper()
        found[k] = pick.choice([" ", "  ", "\n"]).join(edited)
    return found


def documents(spark, texts: dict, more: list = []):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in [*texts.items(), *more]], DOCS)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [512, 16])
def test_fingerprint_groups(spark, monkeypatch, tree_size):
    monkeypatch.setattr(bit_neighbours, "TREE_SIZE", tree_size)
    texts = made_up_texts(150)
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert 5 < len(set(group.values())) < len(set(prints.values()))
    found = bit_neighbours.bit_neighbours(documents(spark, texts)).collect()
    assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def test_fingerprint_groups_of_odd_rows(spark):
    docs = documents(spark, {3: "some words here"}, [(3, "some words here"), (None, "some words here"), (None, "nobody else has this")])
    found = Counter((r["doc_id"], r["component_id"]) for r in bit_neighbours.bit_neighbours(docs).collect())
    assert found == {(3, 3): 2, (None, 3): 1, (None, None): 1}
    assert bit_neighbours.bit_neighbours(docs.limit(0)).count() == 0


def test_tree_connects_all_near_members():
    pick = random.Random(1)
    members = list({pick.getrandbits(64) ^ sum(1 << pick.randrange(64) for _ in range(k % 4)) for k in range(50)})
    members += [members[0] ^ 1 << k for k in range(64)]
    links = list(bit_neighbours.tree_links(members))
    assert all((members[a] ^ members[b]).bit_count() <= 3 for a, b in links)
    near = {(a, b) for b in range(len(members)) for a in range(b) if (members[a] ^ members[b]).bit_count() <= 3}
    def groups(pairs):
        label = list(range(len(members)))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}
    assert groups(links) == groups(near) and len(links) == len(members) - len(groups(near))


VECTORS = "vec_id long, embedding array<float>, x string, component int"


def test_whitening(spark):
    pick = np.random.default_rng(3)
    rows = pick.normal(size=(300, 8)) @ np.diag([9, 5, 3, 2, 1, 0.5, 0.1, 0.01]) + 4
    rows[:, 7] = rows[:, 6]
    vectors = [(i, [float(c) for c in row], "x", 1) for i, row in enumerate(rows.astype(np.float32))]
    odd = [(900, None, "x", 1), (901, [None] * 8, "x", 1), (902, [float("nan")] * 8, "x", 1), (903, [float("-inf")] * 8, "x", 1), (904, [], "x", 1), (905, [1.0], "x", 1)]
    frame = spark.createDataFrame([*vectors, *odd, (None, *vectors[7][1:]), *vectors[:50]], VECTORS)
    x = np.floor(256 * rows.astype(np.float32).astype(float)).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    found = whitening.whiten(frame).collect()
    assert Counter(r["vec_id"] for r in found) == {None: 4, **{i: 8 if i < 50 else 4 for i in range(300)}}
    turns = {}
    for r in found:
        at, k = 7 if r["vec_id"] is None else r["vec_id"], r["component"]
        want = (x[at] - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        turns.setdefault(k, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(turns[k] * want, abs=1e-9)
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert (r["n"], r["deviation"]) == (300, int(((300 * x[at] - x.sum(axis=0)) ** 2).sum())) and r["identity_error"] < 1e-9


def test_whitening_without_differences(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(5)], VECTORS)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "x", 1) for i in range(5)], VECTORS)
    found = whitening.whiten(line).collect()
    assert {r["component"] for r in found} == {1} and np.std([r["whitened"] for r in found]) == pytest.approx(1)


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_ranking(texts: list, items: list, top: int) -> set:
    counts = [(i, Counter(TERM.findall(lower(text)))) for i, text in texts]
    lengths = [c.total() for _, c in counts if c]
    held = Counter(term for _, c in counts for term in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, terms in counts:
            m = 75 + 25 * terms.total() * len(lengths) // sum(lengths)
            score = sum(
                math.floor(1000 * math.log((2 * len(lengths) + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                for t in TERM.findall(lower(text)) if t in terms
            )
            scores += [(-score, doc)] if score > 0 else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("bucket,at_once", [(512, 8_000_000), (7, 500)])
def test_ranked_documents(spark, monkeypatch, bucket, at_once):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "SEARCHED_AT_ONCE", at_once)
    texts = made_up_texts(200)
    items = [(k, " ".join(texts[20 + 9 * k].split()[:25])) for k in range(12)] + [(50, None), (51, "- -"), (52, "ONE one nowhere"), (None, "wide É")]
    frame = spark.createDataFrame([(i, text, 3) for i, text in items], "item_id long, text string, rank int")
    found = ranked_search.ranked_documents(documents(spark, texts), frame, top=6).collect()
    assert len(found) > 60 and {tuple(r) for r in found} == plain_ranking(list(texts.items()), items, 6)


def test_ranked_documents_of_odd_rows(spark):
    docs = documents(spark, {4: "blue house", 5: None, 6: "tree"}, [(4, "blue house"), (None, "blue house")])
    items = spark.createDataFrame([(1, "House!"), (1, "House!")], "item_id long, text string")
    found = ranked_search.ranked_documents(docs, items).collect()
    assert Counter((r["item_id"], r["rank"], r["doc_id"]) for r in found) == {(1, 1, 4): 2, (1, 2, 4): 2, (1, 3, None): 2}
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
