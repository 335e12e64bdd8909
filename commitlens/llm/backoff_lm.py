"""A Katz backoff model of word pairs, fitted on a corpus of any size and applied to all its texts.

A word that followed the one before it in training has its discounted share of what followed there. Any other word
has the context's backoff weight times its own discounted share of all tokens, and a word never seen shares what is
left of those. Discounts come from Good-Turing estimates. A context's backoff weight spreads exactly the probability
that its discounts set free over the words not seen there, so every distribution sums to one.

The texts never meet a whole model in one place:

1. Texts become packs of word numbers. Each pack lists its distinct words, which are counted and ranked over all
   packs. As frequent words come first, a word's rank tells its count, given one entry per different count.
2. Every pack gets the ranks of its words and deals its pairs to parts by their first word, so a part holds all that
   followed a context. Contexts too frequent for one part are dealt by both words; their sums are put together.
3. Each part is stored once, then read twice: for the numbers of pairs by count, which set the discounts, and to
   look up and score its pairs. Texts add up what the parts found.
"""

from __future__ import annotations

import dataclasses
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import byte_bpe
from commitlens.llm.shingles import mix, word_hashes

#: Stands for the end of a text among the words' hashes.
END = np.uint64(1)

#: Pairs seen so often or less have their counts discounted.
DISCOUNTED = 5

#: What the plain score adds to every count.
ADDED = 0.1

#: Bytes of text in a pack, and tokens that a part holds on average.
PACK_BYTES = 12 << 20
PART_TOKENS = 4_000_000

#: Bits of a word's rank when it travels with the word's place in its pack.
RANK_BITS = 40


def discounts(with_count: np.ndarray, most: int = DISCOUNTED) -> np.ndarray:
    """What is kept of counts 0, 1, 2 and so on; 1 for all beyond. `with_count[r]` is how many things were seen `r` times.

    Good-Turing factors hold up to `most`. Where numbers are too odd to keep them between 0 and 1, fewer counts are discounted.
    """
    seen = np.append(np.asarray(with_count, dtype=float), np.zeros(most + 2))
    for k in range(most, 1, -1):
        r = np.arange(1, k + 1)
        if not (seen[r] > 0).all():
            continue
        beyond = (k + 1) * seen[k + 1] / seen[1]
        if beyond >= 1:
            continue
        kept = ((r + 1) * seen[r + 1] / seen[r] / r - beyond) / (1 - beyond)
        if (kept > 0).all() and (kept < 1).all():
            return np.concatenate([[0.0], kept, np.ones(most + 1 - k)])
    return np.append(0.0, np.ones(most + 1))


def _squeezed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes; equal places of all numbers stand together, so that small numbers take little room."""
    data = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _spread(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    values = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(values.reshape(8, n).T).view("<i8").ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, an end after each text, and the number of tokens of every text."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    starts, words = word_hashes(np.frombuffer(b"\n".join(raw), dtype=np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in raw]))
    return np.insert(words, ends, END), np.diff(ends, prepend=0) + 1


_PACKS = pa.schema(
    [("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("sizes", pa.binary()), ("tokens", pa.binary()),
     ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("n_tokens", pa.int64())]
)


def _pack(parts: list[pa.RecordBatch], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    learn = np.concatenate([p["learn"].to_numpy(zero_copy_only=False) for p in parts]).astype(bool)
    sizes = np.concatenate([s for _, s in found])
    words, number, often = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True, return_counts=True)
    order = np.argsort(-often, kind="stable")  # small numbers for frequent words take less room
    words, place = words[order], np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    number = place[number]
    counts = np.bincount(number[np.repeat(learn, sizes)], minlength=len(words))
    row = {"doc_ids": [i for p in parts for i in p["doc_id"].to_pylist()], "learn": learn, "lengths": sizes, "sizes": _squeezed(sizes),
           "tokens": _squeezed(number), "words": words.view(np.int64), "counts": counts, "n_tokens": len(number)}
    return pa.RecordBatch.from_pylist([row], _PACKS)


def packs(docs: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """The texts of `docs` (`doc_id`, `learn`, `text`) as numbers into each pack's list of distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, found, size = [], [], 0
        for batch in batches:
            for part in byte_bpe.slices(batch):
                parts.append(part.select(["doc_id", "learn"]))
                found.append(tokens(part["text"]))
                size += part["text"].nbytes
                if size >= pack_bytes:
                    yield _pack(parts, found)
                    parts, found, size = [], [], 0
        if parts:
            yield _pack(parts, found)

    return docs.mapInArrow(run, "doc_ids array<long>, learn array<boolean>, lengths array<long>, sizes binary, tokens binary, words array<long>, counts array<long>, n_tokens long")


@dataclasses.dataclass
class Words:
    """Counts of ranked words: those from rank `first[i]` on, up to the next entry, occur `count[i]` times."""

    first: np.ndarray
    count: np.ndarray
    total: int
    known: int
    chance: np.ndarray = dataclasses.field(init=False)
    unseen: float = dataclasses.field(init=False)

    def __post_init__(self) -> None:
        size = np.diff(np.append(self.first, self.known))[: len(self.count)] if len(self.count) else np.zeros(0)
        size = np.where(self.count > 0, size, 0)
        with_count = np.zeros(DISCOUNTED + 2)
        few = (self.count > 0) & (self.count <= DISCOUNTED + 1)
        with_count[self.count[few]] = size[few]
        kept = discounts(with_count)[np.minimum(self.count, DISCOUNTED + 1)] * self.count
        mass = float((kept * size).sum())
        whole = self.total if mass < self.total * (1 - 1e-12) else self.total + 1
        self.chance = kept / whole
        self.unseen = 1 - mass / whole
        self.chance[self.count == 0] = self.unseen

    def base(self) -> np.ndarray:
        """log10 of the plain probability of words with each count."""
        return np.log10((self.count + ADDED) / (self.total + ADDED * (self.known + 1)))

    def place(self, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, rank, side="right") - 1


def _ranked(packed: DataFrame, path: str) -> tuple[DataFrame, Words]:
    """`word`, `rank` of all distinct words, the most frequent in training first, and their counts."""
    spark = packed.sparkSession
    pairs = packed.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counted = pairs.groupBy("word").agg(F.sum("n").alias("n"))
    in_order = counted.repartitionByRange(F.desc("n"), "word").sortWithinPartitions(F.desc("n"), "word")
    in_order.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    part = F.shiftright("at", 33)
    before, starts = 0, {}
    for r in sorted(words.groupBy(part.alias("part")).count().collect()):
        starts[r["part"]] = before - (r["part"] << 33)
        before += r["count"]
    start = F.element_at(F.create_map(*[F.lit(x) for item in starts.items() for x in item]), part) if starts else F.lit(0)
    words = words.select("word", "n", (F.col("at") + start).alias("rank"))
    steps = sorted((r["first"], r["n"]) for r in words.groupBy("n").agg(F.min("rank").alias("first")).collect())
    first, count = (np.array([s[i] for s in steps], dtype=np.int64) for i in (0, 1))
    known = int(first[-1]) if len(count) and count[-1] == 0 else before
    size = np.diff(np.append(first, before))
    return words.select("word", "rank"), Words(first, count, int((count * size).sum()), known)


_PAIRS = "part int, pack long, first binary, second binary, times binary, docs binary, known binary, base array<double>"


def _spread_hash(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return mix(first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second).astype(np.uint64))


def _pack_ranks(packed: DataFrame, ranks: DataFrame) -> DataFrame:
    """`pack` and `ranks`, the rank of each of its words behind the word's place."""
    listed = packed.select("pack", F.posexplode("words").alias("at", "word")).join(ranks, "word")
    coded = F.shiftleft(F.col("at").cast("long"), RANK_BITS) + F.col("rank")
    return listed.groupBy("pack").agg(F.collect_list(coded).alias("ranks"))


def _dealt(packed: DataFrame, ranks: DataFrame, words: Words, parts: int, frequent: int) -> DataFrame:
    """The pairs of every pack by part: distinct pairs in order, how often each occurs, and in which texts.

    A text is given as twice its place in the pack, plus one if the model learns from it. One row of each pack also has the
    figures of its texts that need no pairs: their known tokens and plain scores.
    """
    base = words.base()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                known = batch["ranks"][k].values.to_numpy()
                rank = np.empty(len(known), dtype=np.int64)
                rank[known >> RANK_BITS] = known & ((1 << RANK_BITS) - 1)
                second, sizes = rank[_spread(batch["tokens"][k].as_py())], _spread(batch["sizes"][k].as_py())
                place, starts = words.place(second), np.cumsum(sizes) - sizes
                plain = [_squeezed(np.add.reduceat((words.count[place] > 0).astype(np.int64), starts)), np.add.reduceat(base[place], starts)]
                first = np.roll(second, 1)
                first[starts] = -1
                learn = np.array(batch["learn"][k].as_py(), dtype=np.int64)
                doc = np.repeat(2 * np.arange(len(sizes)) + learn, sizes)
                part = (_spread_hash(first + 1, np.where(first < frequent, second + 1, 0)) % np.uint64(parts)).astype(np.int32)
                order = np.lexsort((second, first, part))
                first, second, doc, part = first[order], second[order], doc[order], part[order]
                new = np.ones(len(first), dtype=bool)
                new[1:] = (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(part) != 0)
                borders = np.flatnonzero(np.diff(part, prepend=-1))
                for start, end in zip(borders, [*borders[1:], len(part)]):
                    at = start + np.flatnonzero(new[start:end])
                    data = [np.diff(first[at], prepend=0), second[at], np.diff(at, append=end), doc[start:end]]
                    columns = [pa.array([part[start]], pa.int32()), batch["pack"].slice(k, 1), *[pa.array([_squeezed(x)], pa.binary()) for x in data],
                               pa.array([plain[0]], pa.binary()), pa.array([plain[1]], pa.list_(pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "pack", "first", "second", "times", "docs", "known", "base"])
                    plain = [None, None]

    return packed.select("pack", "learn", "sizes", "tokens").join(ranks, "pack").mapInArrow(run, _PAIRS)


@dataclasses.dataclass
class Part:
    """All pairs of one part: distinct ones in order with their training counts, and who uses which."""

    first: np.ndarray
    second: np.ndarray
    count: np.ndarray
    rows: list[dict]
    number: np.ndarray  # for each pair of each row, its place among the distinct ones

    def uses(self) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Row by row, for each token its pair and its text; only one pack is spread out at a time."""
        at = 0
        for row in self.rows:
            times = _spread(row["times"])
            yield row, np.repeat(self.number[at : at + len(times)], times), _spread(row["docs"]) >> 1
            at += len(times)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """Parts from rows of which those of one part stand together."""

    def whole(rows: list[dict]) -> Part:
        first = np.concatenate([np.cumsum(_spread(r["first"])) for r in rows])
        second = np.concatenate([_spread(r["second"]) for r in rows])
        order = np.lexsort((second, first))
        new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))
        number = np.empty(len(order), dtype=np.int32)
        number[order] = np.cumsum(new) - 1
        learnt = []
        for row in rows:
            times = _spread(row["times"])
            learnt.append(np.add.reduceat(_spread(row["docs"]) & 1, np.cumsum(times) - times))
        count = np.bincount(number, np.concatenate(learnt)).astype(np.int64)
        kept = order[new]
        return Part(first[kept], second[kept], count, rows, number)

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["part"] != row["part"]:
                yield whole(rows)
                rows = []
            rows.append(row)
    if rows:
        yield whole(rows)


def _context_sums(part: Part, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per context of a part, where it starts; per context, followers by training count (all beyond as their total) and the followers' own chance."""
    starts = np.flatnonzero(np.diff(part.first, prepend=-2))
    seen = part.count > 0
    few = [np.add.reduceat((part.count == r).astype(float), starts) for r in range(1, DISCOUNTED + 1)]
    many = np.add.reduceat(np.where(part.count > DISCOUNTED, part.count, 0).astype(float), starts)
    own = np.add.reduceat(np.where(seen, words.chance[words.place(part.second)], 0.0), starts)
    return starts, np.stack([*few, many], axis=1), own


def _statistics(stored: DataFrame, words: Words, frequent: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, float]]]:
    """Discounts of pair counts, and the sums of contexts that lie in several parts; there are at most as many as parts times eight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            with_count = np.bincount(part.count[part.count <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
            starts, followers, own = _context_sums(part, words)
            spread = np.flatnonzero(part.first[starts] < frequent)
            rows = [(-2, with_count.astype(float), 0.0), *[(int(part.first[starts[i]]), followers[i], own[i]) for i in spread]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.float64())), pa.array([r[2] for r in rows], pa.float64())],
                ["context", "followers", "own"],
            )

    found = stored.mapInArrow(run, "context long, followers array<double>, own double")
    sums = [F.sum(F.col("followers")[i]).alias(f"f{i}") for i in range(DISCOUNTED + 1)]
    rows = {r["context"]: (np.array(r[2:], dtype=float), r["own"]) for r in found.groupBy("context").agg(F.sum("own").alias("own"), *sums).collect()}
    with_count, _ = rows.pop(-2, (np.zeros(DISCOUNTED + 1), 0.0))
    return discounts(np.append(0, with_count)), rows


def pair_scores(part: Part, words: Words, kept: np.ndarray, spread: dict[int, tuple[np.ndarray, float]]) -> np.ndarray:
    """log10 of the probability of every pair's second word after its first."""
    starts, followers, own = _context_sums(part, words)
    for i in np.flatnonzero(part.first[starts] <= max(spread, default=-2)):
        followers[i], own[i] = spread[int(part.first[starts[i]])]
    by_count = np.append(np.arange(1, DISCOUNTED + 1), 1.0)
    total = followers @ by_count
    mass = followers @ (by_count * kept[1:])
    whole = np.where(mass < total * (1 - 1e-12), total, total + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        backoff = np.where(total > 0, (1 - mass / whole) / np.maximum(1 - own, words.unseen), 1.0)
        context = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(part.first))))
        seen = kept[np.minimum(part.count, DISCOUNTED + 1)] * part.count / whole[context]
        return np.log10(np.where(part.count > 0, seen, backoff[context] * words.chance[words.place(part.second)]))


def _drop_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when its driver collects garbage, but holds on to the last query until another one has run.
    """
    spark.range(1).repartition(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def score_texts(docs: DataFrame, learn: Column, part_tokens: int = PART_TOKENS, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """`doc_id`, `learnt`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every row of `docs`.

    The model learns from rows where `learn` is true and scores all. Tokens are a text's words, A-Z as a-z, and one end;
    a null text is empty. `n_known` tokens occur in training. `score` is the text's log10 probability; `base_score` is
    that of counts alone, with `ADDED` added to each. Every row has its own result, also if ids repeat or are null.
    """
    spark = docs.sparkSession
    path = session.new_run_dir(spark, "backoff_lm")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    packs(rows, pack_bytes).withColumn("pack", F.monotonically_increasing_id()).write.parquet(f"{path}/packs")
    packed = spark.read.parquet(f"{path}/packs")
    ranks, words = _ranked(packed, path)
    _drop_shuffles(spark)
    parts = max(1, -(-(packed.agg(F.sum("n_tokens")).first()[0] or 0) // part_tokens))
    # Words this frequent are dealt by pairs; so are beginnings of texts, whose rank is -1.
    frequent = int((np.diff(np.append(words.first, words.known))[: len(words.count)] * (words.count > part_tokens // 8)).sum())
    _pack_ranks(packed, ranks).write.parquet(f"{path}/ranks")
    _drop_shuffles(spark)
    dealt = _dealt(packed, spark.read.parquet(f"{path}/ranks"), words, parts, frequent)
    stored = dealt.repartition(parts, "part").sortWithinPartitions("part").checkpoint()
    _drop_shuffles(spark)
    kept, spread = _statistics(stored.drop("known", "base"), words, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            score = pair_scores(part, words, kept, spread)
            for row, pair, doc in part.uses():
                columns = [pa.array([row["pack"]], pa.int64()), pa.array([np.bincount(doc, score[pair])], pa.list_(pa.float64())),
                           pa.array([row["known"]], pa.binary()), pa.array([row["base"]], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["pack", "score", "known", "base"])

    def add_up(rows: pa.Table) -> pa.Table:
        found = rows.to_pylist()
        known, base = next((_spread(r["known"]), r["base"]) for r in found if r["base"] is not None)
        score = np.zeros(len(known))
        for row in found:
            score[: len(row["score"])] += row["score"]
        columns = [pa.array(np.full(len(known), found[0]["pack"])), pa.array(np.arange(len(known))), pa.array(known), pa.array(base, pa.float64()), pa.array(score)]
        return pa.table(columns, ["pack", "at", "n_known", "base_score", "score"])

    found = stored.mapInArrow(run, "pack long, score array<double>, known binary, base array<double>")
    sums = found.groupBy("pack").applyInArrow(add_up, "pack long, at long, n_known long, base_score double, score double")
    texts = packed.select("pack", F.posexplode(F.arrays_zip("doc_ids", "learn", "lengths")).alias("at", "doc"))
    return texts.join(sums, ["pack", "at"]).select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.learn").alias("learnt"), F.col("doc.lengths").alias("n_tokens"), "n_known",
        F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model that learns from nine tenths of them, dealt by their id."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, ~held_out).withColumn("held_out", ~F.col("learnt")).drop("learnt")
