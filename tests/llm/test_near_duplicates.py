"""Near-duplicate joins against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from commitlens.llm import components, near_texts, near_vectors


def _groups(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_texts(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randint(0, 40))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 12, 60, 200]))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    sets = [_shingles(t) for t in texts]
    pairs = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    root = _groups(range(len(sets)), pairs)
    found = {r.doc_id: r for r in near_texts.near_duplicates(docs).collect()}
    assert len(pairs) > 20
    for i, own in enumerate(sets):
        links = sum(i in p for p in pairs)
        assert (found[i].n_shingles, found[i].component_id, found[i].n_links) == (len(own), root[i], links)
    assert near_texts.near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("rows_at_once", [512, 16])
def test_vectors(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", rows_at_once)
    monkeypatch.setattr(components, "BLOCK_ROWS", rows_at_once)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) * 0.25).astype(np.float32).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, vectors[0], None)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = [r for r in rows if r[0] < 300]
    x = np.array([r[1] for r in usable], dtype=float)
    cosine = (x @ x.T) / np.linalg.norm(x, axis=1) / np.linalg.norm(x, axis=1)[:, None]
    pairs = [
        (usable[a][0], usable[b][0]) for a in range(len(x)) for b in range(a)
        if cosine[a, b] >= 0.93 and usable[a][2] == usable[b][2]
    ]
    root = _groups([r[0] for r in rows], pairs)
    assert len(pairs) > 20
    for i, _, _ in rows:
        assert (found[i].n_links, found[i].component_id) == (sum(i in p for p in pairs), root[i])


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six"
    rows = [(1, text), (1, text), (2, text), (1, "seven eight nine ten eleven"), (3, "seven eight nine ten eleven"), (None, text), (4, None)]
    found = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]

    vectors = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0), (5, [1.0, 0.0], None)]
    found = near_vectors.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1), (5, 5)]


def test_most_pairs_at_the_threshold_are_found_across_many_lists(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 20)
    rng = np.random.default_rng(11)
    one, step = rng.normal(size=(2, 1000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    step -= (step * one).sum(axis=1, keepdims=True) * one
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    other = 0.935 * one + np.sqrt(1 - 0.935**2) * step
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([one, other]))]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    linked = found.where("n_links = 1 and component_id = vec_id % 1000").count()
    assert linked >= 0.98 * len(rows)
    assert found.where("n_links > 1").count() == 0


def test_only_rows_that_may_link_meet_another_block(spark):
    """Of a large block, a small one meets just the rows that have something in common with it."""
    members = spark.createDataFrame([(i, 1, "a", [i % 50]) for i in range(100)] + [(200, 1, "b", [7])], "id long, copies long, block string, prefix array<long>")
    pairs = spark.createDataFrame([("a", "b", [7])], "left string, right string, common array<long>")
    every = lambda a, b: np.ones((len(a), len(b)), dtype=bool)
    found = components.compare_blocks(members, pairs, every, "arrays_overlap(prefix, common)").collect()
    assert sorted((r.id, r.links, r.root) for r in found) == [(7, 1, 7), (57, 1, 7), (200, 2, 7)]
