"""Document quality by a generalised additive model with pairwise interactions.

Every document is described by a few measures of its text. The model has one lookup table per measure and one
per chosen pair of measures; a score is the sum of the table entries its bins select. The tables are
learned by boosting: shallow trees on one measure at a time, round after round, then trees over the pairs
that explain most of what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import byte_bpe
from commitlens.llm.language_id import held_out

#: Labelled documents that the model is fitted on, about; chosen by a hash of `doc_id`.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.7
BINS = 32
ROUNDS = 60
PAIRS = 6
RATE = 0.2

MEASURES = (
    "length", "upper", "digits", "punctuation", "spaces", "line_breaks", "non_ascii", "word_length",
    "distinct_words", "commonest_word", "repeats", "symbols",
)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of `MEASURES` per text; an empty or null text has zeros."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    bytes_in, filled = np.diff(ends), np.flatnonzero(np.diff(ends))
    starts = (ends - ends[0])[:-1][filled]
    code = np.arange(256)
    between = lambda a, b: (code >= ord(a)) & (code <= ord(b))
    letters = between("a", "z") | between("A", "Z")
    kinds = [between("A", "Z"), between("0", "9"), (code > 32) & (code < 127) & ~letters & ~between("0", "9"),
             code == 32, code == 10, code > 127]
    out = np.zeros((len(texts), len(MEASURES)))
    if not len(filled):
        return out
    size = bytes_in[filled]
    out[filled, 0] = np.log1p(size)
    for i, kind in enumerate(kinds, 1):
        out[filled, i] = np.add.reduceat(kind[data].astype(np.int64), starts) / size

    words, codes, counts = byte_bpe.cut_words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    n = np.maximum(counts, 1)
    out[:, 7] = bytes_in / n
    pairs, uses = np.unique(text * len(words) + codes, return_counts=True)
    owner = pairs // max(len(words), 1)
    out[:, 8] = np.bincount(owner, minlength=len(texts)) / n
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, uses)
    out[:, 9] = most / n
    same = (codes[2:] == codes[:-2]) | (codes[2:] == codes[1:-1])
    out[:, 10] = np.bincount(text[2:][same & (text[2:] == text[:-2])], minlength=len(texts)) / n
    symbol = np.array([not any(c.isalnum() for c in w.decode()) and len(w.strip()) > 1 for w in words], dtype=bool)
    out[:, 11] = np.bincount(text[symbol[codes]], minlength=len(texts)) / n
    return out


def measure_documents(docs: DataFrame) -> DataFrame:
    """`doc_id` and `measures` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_bpe.slices(batch):
                flat = pa.array(measure(part["text"]).ravel())
                lists = pa.FixedSizeListArray.from_arrays(flat, len(MEASURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "measures"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, measures array<double>")


@dataclass
class Model:
    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of measures."""
        bins = self.bins(x)
        total = np.full(len(x), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Values of a tree with a few leaves over ordered bins, split where the loss falls most."""
    cuts = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    for _ in range(leaves - 1):
        options = [
            (gain_of(a, c) + gain_of(c, b) - gain_of(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)
        ]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    values = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        values[a:b] = _leaf(g[b] - g[a], w[b] - w[a])
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values and gain of the best tree with one cut in each of two measures, four leaves in all."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    quarters = []
    for s in (g, w):
        a = s[1:-1, 1:-1]
        top, left = s[1:-1, -1:], s[-1:, 1:-1]
        quarters.append((a, top - a, left - a, s[-1, -1] - top - left + a))
    gain = sum(x**2 / (y + 1.0) for x, y in zip(*quarters, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = np.zeros_like(gradient)
    leaf = [_leaf(x[i, j], y[i, j]) for x, y in zip(*quarters, strict=True)]
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf
    return values, float(gain.max())


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost the tables on rows of measures `x` with labels `y` of 0 and 1. Without rows every score is 0.5."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    model = Model(edges)
    model.tables = [np.zeros(len(e) + 1) for e in edges]
    if not len(x):
        return model
    rate = (y.sum() + 1) / (len(y) + 2)
    model.start = float(np.log(rate / (1 - rate)))
    bins, total = model.bins(x), np.full(len(x), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[:, i], v, len(table)) for v in slopes())
            step = RATE * _tree(gradient, weight)
            table += step
            total += step[bins[:, i]]

    shapes = {(i, j): (len(edges[i]) + 1, len(edges[j]) + 1) for i, j in combinations(range(len(edges)), 2)}
    shapes = {p: s for p, s in shapes.items() if min(s) > 1}

    def pair_step(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        rows, columns = shapes[pair]
        cell = bins[:, pair[0]] * columns + bins[:, pair[1]]
        return _pair_tree(*(np.bincount(cell, v, rows * columns).reshape(rows, columns) for v in slopes()))

    model.pairs = sorted(shapes, key=lambda p: -pair_step(p)[1])[:PAIRS]
    model.pair_tables = [np.zeros(shapes[p]) for p in model.pairs]
    for _ in range(ROUNDS // 3):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * pair_step(pair)[0]
            table += step
            total += step[bins[:, pair[0]], bins[:, pair[1]]]
    return model


def fit_documents(measured: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on about `rows` documents of `labels` (`doc_id`, `quality`); null labels are left out."""
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, rows / max(1, labels.count()))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / F.lit(float(1 << 31))
    table = measured.join(labels.where(place <= share), "doc_id").select("measures", "quality").toArrow()
    x = np.array(table["measures"].to_pylist(), dtype=float).reshape(-1, len(MEASURES))
    return fit(x, table["quality"].to_numpy().astype(float))


def score_documents(measured: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """`doc_id`, `score` and `predicted`, 1 where the score reaches `threshold`. Rows are kept as they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pc.list_flatten(batch["measures"]).to_numpy().reshape(-1, len(MEASURES))
            score = model.score(flat)
            columns = [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return measured.mapInArrow(run, "doc_id long, score double, predicted int")


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all of `docs` by a model learned from the labels that are not held out.

    The measures are written to the shared folder first, so every text is read once.
    """
    path = session.new_run_dir(spark, "quality_measures")
    measure_documents(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    return score_documents(measured, fit_documents(measured, labels.where(~held_out(F.col("doc_id")))))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = classify(
        spark, spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet")
    )
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
