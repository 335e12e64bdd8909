"""The backoff model against one written out with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlens.llm import backoff_lm


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for separator in "\t\n\v\f\r":
        lowered = lowered.replace(separator, " ")
    return [w for w in lowered.split(" ") if w] + ["</s>"]


class PlainModel:
    def __init__(self, texts: list[str | None]) -> None:
        found = [words_of(t) for t in texts]
        self.words = Counter(w for t in found for w in t)
        self.pairs = Counter(p for t in found for p in zip(["<s>", *t], t))
        self.total = sum(self.words.values())
        self.followers = defaultdict(dict)
        for (first, second), n in self.pairs.items():
            self.followers[first][second] = n
        self.kept_words, self.kept_pairs = (self.kept(c) for c in (self.words, self.pairs))
        mass = sum(self.kept_words[min(n, 6)] * n for n in self.words.values())
        self.whole = self.total + (mass >= self.total * (1 - 1e-12))
        self.unseen = 1 - mass / self.whole

    def kept(self, counts: Counter) -> np.ndarray:
        by_count = Counter(counts.values())
        return backoff_lm.discounts(np.array([by_count[r] for r in range(7)]))

    def alone(self, word: str) -> float:
        n = self.words.get(word, 0)
        return self.kept_words[min(n, 6)] * n / self.whole if n else self.unseen

    def after(self, first: str, second: str) -> float:
        seen = self.followers.get(first)
        if not seen:
            return self.alone(second)
        total = sum(seen.values())
        mass = sum(self.kept_pairs[min(n, 6)] * n for n in seen.values())
        whole = total + (mass >= total * (1 - 1e-12))
        if second in seen:
            return self.kept_pairs[min(seen[second], 6)] * seen[second] / whole
        return (1 - mass / whole) / (1 - sum(self.alone(w) for w in seen)) * self.alone(second)


def made_up_texts(n: int) -> list[str | None]:
    """Texts made up for the test: null, empty, repeated, and some with words that no other has."""
    draw = random.Random(11)
    words = [f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 5, 30]))) for _ in range(n)]
    return [None, "", " \n", "Only HERE é", "ONLY here É", texts[0], texts[0], *texts]


@pytest.mark.parametrize("part_tokens, pack_bytes", [(backoff_lm.PART_TOKENS, backoff_lm.PACK_BYTES), (300, 1)])
def test_scores_equal_a_plain_model(spark, part_tokens, pack_bytes):
    """Also when frequent contexts lie in several parts."""
    texts = made_up_texts(300)
    learn = [i % 5 > 0 for i in range(len(texts))]
    model = PlainModel([t for t, l in zip(texts, learn) if l])
    docs = spark.createDataFrame([(i, t, l, 1) for i, (t, l) in enumerate(zip(texts, learn))], "doc_id long, text string, l boolean, pack int").repartition(3)
    got = {r.doc_id: r for r in backoff_lm.score_texts(docs, F.col("l"), part_tokens, pack_bytes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found, row = words_of(text), got[i]
        base = sum(math.log10((model.words[w] + 0.1) / (model.total + 0.1 * (len(model.words) + 1))) for w in found)
        score = sum(math.log10(model.after(*p)) for p in zip(["<s>", *found], found))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(w in model.words for w in found), model.total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score), text
    for context in [*list(model.followers)[:50], "never seen"]:
        assert sum(model.after(context, w) for w in [*model.words, "never seen"]) == pytest.approx(1)


def test_discounts_stay_between_nothing_and_all():
    kept = backoff_lm.discounts(np.array([0, 1000, 300, 150, 90, 60, 45]))
    assert kept[0] == 0 and (np.diff(kept) > 0).all() and kept[-1] == 1
    for odd in ([], [0, 5], [0, 1, 50, 1], [0, 0, 9, 9, 9, 9, 9], [0, 7, 7, 7, 7, 7, 7]):
        assert ((backoff_lm.discounts(np.array(odd))[1:] > 0) & (backoff_lm.discounts(np.array(odd)) <= 1)[1:]).all()


def test_held_out_texts_are_likelier_than_by_counts_alone(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [r for r in backoff_lm.score_texts(docs, F.col("doc_id") % 10 > 0).collect() if not r.learnt]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_without_rows_or_without_learning(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert backoff_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert [r.score for r in backoff_lm.score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0.0] * 3
