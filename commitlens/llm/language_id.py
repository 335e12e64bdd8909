"""Language identification by unigram pieces, summed over all ways to cut a word into them.

Every language has a probability for each piece of a fixed public vocabulary. The probability of a word is the sum,
over all its segmentations, of the product of its pieces' probabilities; a forward pass over the word
adds them up. The pieces' probabilities are learned by expectation maximisation from the same sums. A
text's language is the one under which its words are likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import byte_bpe

#: Labelled documents per language that the model is fitted on, about; chosen by a hash of `doc_id`.
TRAINING_DOCUMENTS = 1000
ROUNDS = 3
UNDETERMINED = "und"

#: Longer words are scored in parts of this many bytes.
PART_BYTES = 24

#: Parts whose segmentations are held in memory together.
PARTS_AT_ONCE = 20_000
_FLOOR = 1e-9


@dataclass
class Model:
    languages: list[str]
    vocabulary: str
    probabilities: np.ndarray  # piece x language


class Segmentations:
    """All pieces inside a list of short byte strings, for sums over their segmentations."""

    def __init__(self, vocab: byte_bpe.Vocabulary, parts: list[bytes]) -> None:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        start, end, self.piece = vocab.pieces_inside(data, sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        shift = np.arange(len(parts))  # every part has one more border than bytes
        self.start, self.end = start + shift[part[start]], end + shift[part[start]]
        inside = end - (np.cumsum(sizes) - sizes)[part[start]]
        self.by_end = [np.flatnonzero(inside == i) for i in range(1, int(sizes.max(initial=0)) + 1)]
        left = sizes[part[start]] - (start - (np.cumsum(sizes) - sizes)[part[start]])
        self.by_start = [np.flatnonzero(left == i) for i in range(1, len(self.by_end) + 1)]
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        self.borders = int((sizes + 1).sum())

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Per border and language, the probability of everything before it."""
        sums = np.zeros((self.borders, p.shape[1]))
        sums[self.first] = 1
        for edges in self.by_end:
            np.add.at(sums, self.end[edges], sums[self.start[edges]] * p[self.piece[edges]])
        return sums

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece per language, for parts seen `counts` times."""
        before, after = self.forward(p), np.zeros((self.borders, p.shape[1]))
        after[self.last] = counts / np.maximum(before[self.last], 1e-300)
        for edges in self.by_start:
            np.add.at(after, self.start[edges], after[self.end[edges]] * p[self.piece[edges]])
        uses = np.zeros_like(p)
        np.add.at(uses, self.piece, before[self.start] * p[self.piece] * after[self.end])
        return uses


def _parts(word: bytes) -> list[bytes]:
    word = word.decode().lower().encode()
    return [word[i : i + PART_BYTES] for i in range(0, len(word), PART_BYTES)]


def _is_word(word: bytes) -> bool:
    return word.decode().strip()[:1].isalpha()


def fit(labelled: DataFrame, vocabulary: str | None = None, per_language: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from `doc_id`, `text` and `lang`; rows with a null `lang` or text are left out.

    About `per_language` documents of each language are used, whole. Their word counts come to the driver.
    """
    spark = labelled.sparkSession
    definition = byte_bpe.definition(spark, vocabulary)
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], definition.value, np.zeros((0, 0)))
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, per_language / size)).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33) / F.lit(float(1 << 31))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["lang"], language))
                for part in byte_bpe.slices(own):
                    words, codes, _ = byte_bpe.cut_words(part["text"])
                    n = np.bincount(codes, minlength=len(words))
                    columns = [pa.array([language] * len(words)), pa.array(words, pa.binary()), pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counted = rows.where(place <= share).mapInArrow(count, "lang string, word binary, n long")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    coded = words["word"].combine_chunks().dictionary_encode()
    n = np.zeros((len(coded.dictionary), len(languages)))
    language = np.searchsorted(languages, words["lang"].to_pylist())
    n[coded.indices.to_numpy(), language] = words["n"].to_numpy()
    parts, of_word = [], []
    for i, word in enumerate(coded.dictionary.to_pylist()):
        if _is_word(word):
            parts += (own := _parts(word))
            of_word += [i] * len(own)
    vocab = byte_bpe.vocabulary(definition.value)
    del words, coded
    counts = n[np.array(of_word, dtype=np.int64)]
    p = np.full((len(vocab.pieces), len(languages)), 1 / len(vocab.pieces))
    for _ in range(ROUNDS):
        uses = np.full_like(p, 0.01)
        for at in range(0, len(parts), PARTS_AT_ONCE):
            here = slice(at, at + PARTS_AT_ONCE)
            uses += Segmentations(vocab, parts[here]).expected(p, counts[here])
        p = np.maximum(uses / uses.sum(axis=0), _FLOOR)
    return Model(languages, definition.value, p)


class _Scorer:
    """Log-probabilities of words per language, each distinct word worked out once."""

    def __init__(self, model: Model) -> None:
        self._model, self._vocab = model, byte_bpe.vocabulary(model.vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._scores = np.zeros((0, len(self._model.languages) + 1))

    def _learn(self, words: list[bytes]) -> np.ndarray:
        if new := [w for w in words if w not in self._number]:
            scores = np.zeros((len(new), self._scores.shape[1]))
            lettered = [i for i, w in enumerate(new) if _is_word(w)]
            parts = [_parts(new[i]) for i in lettered]
            cut = Segmentations(self._vocab, [x for own in parts for x in own])
            likely = np.log(np.maximum(cut.forward(self._model.probabilities)[cut.last], 1e-300))
            np.add.at(scores[:, 1:], np.repeat(lettered, [len(x) for x in parts]).astype(np.int64), likely)
            scores[lettered, 0] = 1
            self._number.update(zip(new, range(len(self._scores), len(self._scores) + len(new)), strict=True))
            self._scores = np.concatenate([self._scores, scores])
        return np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words with letters per text, and the log-probability of each text per language."""
        if len(self._number) > byte_bpe.REMEMBERED:
            self._forget()
        words, codes, sizes = byte_bpe.cut_words(texts)
        numbers = self._learn(words)[codes]
        ends = np.cumsum(sizes)
        sums = np.zeros((len(sizes), self._scores.shape[1]))
        filled = np.flatnonzero(sizes)
        if len(filled):
            sums[filled] = np.add.reduceat(self._scores[numbers], (ends - sizes)[filled], axis=0)
        return sums[:, 0], sums[:, 1:]


_SCORERS: dict[int, _Scorer] = {}


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id`, `lang_pred` and `score`, the probability of that language among those learned.

    A text without letters, a null one, and every text under a model without languages is `und` with
    score 0. Equally likely languages go by their names' order. Rows are kept as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.languages, UNDETERMINED]
        if id(shared.value) not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[id(shared.value)] = _Scorer(shared.value)
        scorer = _SCORERS[id(shared.value)]
        for batch in batches:
            for part in byte_bpe.slices(batch):
                lettered, likely = scorer.score(part["text"])
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if len(names) > 1:
                    known = lettered > 0
                    top = likely.max(axis=1)
                    best[known] = likely.argmax(axis=1)[known]
                    score[known] = (1 / np.exp(likely - top[:, None]).sum(axis=1))[known]
                columns = [part["doc_id"], pa.array([names[i] for i in best.tolist()], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, on which models are judged and never trained."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model learned from those not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
