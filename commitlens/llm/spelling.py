"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Words are compared many at a time. For a block of words there is one bitset per position and letter, whose bit `v`
says that word `v` has that letter there. A word is then looked up letter by letter, for all words of the block at
once: one set holds the words that agree so far, three more those that are one replacement, one extra letter or one
missing letter away, and each letter moves them on by an `and` with the bitset of the same, the next or the previous
position.

Only words that can be near meet in a block. One edit leaves the first or the last half of a word as it is, so every
word is dealt to buckets by each of its halves. A bucket that grows too large is dealt again by half of what is still
free in its words, and so on until only one letter is free. A pair counts in one bucket only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import byte_bpe

#: Words are runs of these after A-Z became a-z.
WORD = re.compile("[a-zÀ-ÿ]+")

#: A word is a variant of a near word that occurs so many times as often.
TIMES_AS_OFTEN = 10

#: Characters of a bucket's words beyond which it is dealt again.
BUCKET_CHARS = 32_768

#: Words compared at once; a bucket is never cut, so a block may hold one bucket more.
BLOCK_WORDS = 512

#: Distinct words counted by one task before they are handed on.
COUNTED_WORDS = 100_000


def count_words(docs: DataFrame, least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """`word` and `n`, how often it occurs in the texts of `docs`, for words long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in byte_bpe.slices(batch):
                for text in part["text"].cast(pa.binary()).to_pylist():
                    words = WORD.findall((text or b"").lower().decode())
                    counts.update([w for w in words if len(w) >= least_chars])
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _bucket(least: Column, first: Column, last: Column, apart: Column) -> Column:
    """A bucket of words of `least` letters or one more, with their first and last letters in common.

    Its pairs differ in the first `apart` letters, as pairs that agree there meet in another bucket.
    """
    return F.struct(least.alias("least"), first.alias("first"), last.alias("last"), apart.alias("apart"))


def _dealt(words: DataFrame, buckets: Column) -> DataFrame:
    """One row per word and bucket, with the bucket's `key`; buckets whose pairs all belong elsewhere are left out."""
    rows = words.withColumn("bucket", F.explode(buckets)).where("bucket.first < bucket.apart")
    key = F.xxhash64("bucket.least", "bucket.first", "bucket.last", F.expr("left(word, bucket.first)"), F.expr("right(word, bucket.last)"))
    return rows.withColumn("key", key)


def bucketed(words: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """`word`, `n`, `bucket` and `key`: words with equal keys are to be compared."""
    spark = words.sparkSession
    path = session.new_run_dir(spark, "spelling_buckets")
    size, none = F.char_length("word"), F.lit(0)
    halves = [b for n in (size, size - 1) for b in (_bucket(n, F.floor(n / 2).cast("int"), none, n + 2), _bucket(n, none, F.floor(n / 2).cast("int"), F.floor(n / 2).cast("int")))]
    rows, done, level = _dealt(words, F.array(*halves)), [], 0
    while True:
        rows.write.parquet(f"{path}/{level}")
        rows = spark.read.parquet(f"{path}/{level}")
        free = F.col("bucket.least") - F.col("bucket.first") - F.col("bucket.last")
        large = rows.groupBy("key").agg(F.sum(size).alias("chars"), F.max(free).alias("free")).where((F.col("chars") > bucket_chars) & (F.col("free") > 1))
        large = large.select("key").checkpoint()
        if large.isEmpty():
            return _union([*done, rows])
        done.append(rows.join(large, "key", "left_anti"))
        half = F.floor(free / 2).cast("int")
        b = F.col("bucket")
        onward = F.array(
            _bucket(b["least"], b["first"] + half, b["last"], b["apart"]),
            _bucket(b["least"], b["first"], b["last"] + half, F.least(b["apart"], b["first"] + half)),
        )
        rows, level = _dealt(rows.join(large, "key", "left_semi").withColumn("onward", onward).drop("bucket", "key"), F.col("onward")).drop("onward"), level + 1


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions `i`, `j` of all pairs of the distinct `words` that are exactly one edit apart, in both orders."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    letters = np.array([words[i] for i in order]).view(np.uint32).reshape(len(words), -1)
    known, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    if known[0] != 0:
        known, codes = np.append(0, known).astype(np.uint32), codes + 1
    width = -(-len(words) // 64) * 64

    def having(position: int) -> np.ndarray:
        """Per letter the words that have it at `position`; letter 0 stands for none."""
        table = np.zeros((len(known), width), dtype=bool)
        if 0 <= position < codes.shape[1]:
            table[codes[:, position], np.arange(len(words))] = True
            table[0] = False
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)

    def of_size(wanted: np.ndarray) -> np.ndarray:
        different, which = np.unique(wanted, return_inverse=True)
        table = np.zeros((len(different), width), dtype=bool)
        table[:, : len(words)] = sizes[None, :] == different[:, None]
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)[which]

    shape = (len(words), width // 64)
    same = np.full(shape, np.iinfo(np.uint64).max)
    replaced, longer, shorter = (np.zeros(shape, dtype=np.uint64) for _ in range(3))
    before, here = having(-1), having(0)
    for i in range(int(sizes[0]) if len(sizes) else 0):
        after = having(i + 1)
        going = slice(0, int(np.searchsorted(-sizes, -i)))  # the longest words come first; these have a letter here
        letter = codes[going, i]
        agrees = here[letter]
        replaced[going] = (replaced[going] & agrees) | (same[going] & ~agrees)
        longer[going] = (longer[going] | same[going]) & after[letter]
        shorter[going] = (shorter[going] & before[letter]) | same[going]
        same[going] &= agrees
        before, here = here, after
    found = (replaced & of_size(sizes)) | ((longer | same) & of_size(sizes + 1)) | (shorter & of_size(sizes - 1))
    i, byte = np.nonzero(found.view(np.uint8))
    hit, bit = np.nonzero(np.unpackbits(found.view(np.uint8)[i, byte][:, None], axis=1, bitorder="little"))
    return order[i[hit]], order[8 * byte[hit] + bit]


def _near_in_block(block: pa.Table) -> pa.RecordBatch:
    """Per word its number of near words in its bucket and the most frequent of them."""
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    words, n = block["word"].to_pylist(), block["n"].to_numpy()
    key, start, longer = block["key"].to_numpy(), block["start"].to_numpy(), block["longer"].to_numpy()
    distinct, number = np.unique(np.array(words), return_inverse=True)
    if len(distinct) < len(words):  # a word stands in several buckets of this block
        i, j = near_words(distinct.tolist())
        at = np.argsort(number, kind="stable")
        first = np.searchsorted(number[at], np.arange(len(distinct) + 1))
        left, right = np.diff(first)[i], np.diff(first)[j]
        pair = np.repeat(np.arange(len(i)), left * right)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
        i, j = at[first[i[pair]] + within // right[pair]], at[first[j[pair]] + within % right[pair]]
    else:
        i, j = near_words(words)
    counted = (key[i] == key[j]) & (start[i] != start[j]) & ~(longer[i] & longer[j])
    i, j = i[counted], j[counted]
    best = np.full(len(words), len(words))
    np.minimum.at(best, i, j)
    hit = np.flatnonzero(best < len(words))
    columns = [pa.array([words[k] for k in hit], pa.string()), pa.array(np.bincount(i, minlength=len(words))[hit], pa.int64()),
               pa.array([words[k] for k in best[hit]], pa.string()), pa.array(n[best[hit]], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "best", "best_n"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in tables of about `BLOCK_WORDS` rows, no key in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["key"].to_numpy()
        borders = np.append(np.flatnonzero(np.diff(key)) + 1, len(key))
        if held and len(key) and held[-1]["key"][-1].as_py() != key[0]:
            borders = np.append(0, borders)
        done = 0
        for border in borders[:-1]:
            if sum(map(len, held)) + border - done >= BLOCK_WORDS:
                yield pa.Table.from_batches([*held, batch.slice(done, border - done)])
                held, done = [], border
        held.append(batch.slice(done))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def near_counts(words: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """`word`, `n_near`, `best` and `best_n`, the most frequent near word, of all words that have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _near_in_block(block)

    start = F.when(F.expr("bucket.apart > bucket.least"), F.xxhash64("word")).otherwise(F.xxhash64(F.expr("left(word, bucket.apart)")))
    longer = F.char_length("word") > F.col("bucket.least")  # two of these meet in the buckets of their own length
    rows = bucketed(words, bucket_chars).select("key", "word", "n", start.alias("start"), longer.alias("longer"), F.col("bucket.least").alias("least"))
    found = rows.repartition("key").sortWithinPartitions("least", "key").drop("least").mapInArrow(run, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n"))


def variants(words: DataFrame, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """`word`, `n`, `n_near`, `form`, `form_n` and `root` of all distinct `words` (`word`, `n`).

    `form` is the most frequent near word (of equals, the first in code-point order) if it occurs `TIMES_AS_OFTEN`
    times as often as the word, else null. `root` is where following forms ends. `n_near` counts all near words.
    """
    spark = words.sparkSession
    path = session.new_run_dir(spark, "spelling")
    words.select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near_counts(words, bucket_chars).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    often = F.col("best_n") >= TIMES_AS_OFTEN * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best")).alias("form"), F.when(often, F.col("best_n")).alias("form_n")
    )
    found.write.parquet(f"{path}/forms")
    found = spark.read.parquet(f"{path}/forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow tenfold with every form, so chains are short; each round doubles the steps taken.
    for _ in range(math.ceil(math.log2(1 + math.log(most, TIMES_AS_OFTEN)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts of `docs`; a null text has none, nor does an empty table."""
    return variants(count_words(docs))
