"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random

import pytest

from commitlens.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(others))
    for word in counts:
        root = word
        while forms[root][0]:
            root = forms[root][0]
        form, n_near = forms[word]
        out[word] = (form, root, counts[word], n_near, counts.get(form))
    return out


def made_up_words(seed: int, n: int, pieces: list[str]) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choices(pieces, k=draw.randint(3, 6))) for _ in range(n)}
    return {w: draw.choice([2, 2, 3, 25, 30, 300, 4000]) for w in sorted(words) if len(w) >= 7}


@pytest.mark.parametrize("bucket_chars", [40, spelling.BUCKET_CHARS])
def test_variants_equal_a_comparison_of_all_pairs(spark, bucket_chars):
    """Also when nearly every bucket is dealt again, so that each pair must still count once."""
    counts = made_up_words(3, 900, ["ab", "a", "ba", "éb", "bab", "aa"]) | {"x" * 300: 2, "x" * 299: 40, "x" * 150 + "y" + "x" * 149: 2}
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"), bucket_chars).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(rows) == len(got) and got == by_brute_force(counts)
    assert sum(v[0] is not None and v[1] != v[0] for v in got.values()) > 0


def test_words_are_counted_over_whole_texts(spark):
    """Made-up texts: null, empty, very long, repeated rows, a clashing column; only A-Z are lower-cased."""
    texts = [None, "", "ÉCLAIRS éclairs ÉCLAIRS", "short words", "letters1letters-LETTERS", "letters1letters-LETTERS", "abcdefg " * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"ÉclairS".replace("S", "s"): 2, "letters": 6, "abcdefg": 50_000}
    assert spelling.document_variants(docs.limit(0)).count() == 0
