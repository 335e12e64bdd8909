"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with adaptive prefixes.

Shingles are put in one order for all documents, rare ones first. Two sets that are similar enough share at
least `l` shingles among the first `n - ceil(t * n) + l` of each, for every `l`. Documents whose prefix would meet
many others get a longer prefix and a higher `l`, so a pair must share more shingles before it is verified;
for a pair the smaller `l` counts. Documents that share no prefix shingle with another one drop out early,
without their text being moved. The rest are compared block by block, and copies only once. Of two blocks, only
documents with a prefix shingle that both blocks have are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import byte_bpe, components
from commitlens.llm.shingles import SHINGLE_WORDS, shingle_sets

#: Two documents link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 85

#: Shingles with hashes below this share of all come first in the order; only these are counted.
COUNTED_SHARE = 0.3

_CUT = np.uint64(int(COUNTED_SHARE * 2**64))
_COLUMNS = 4096


def prefix_size(n: int, percent: int = PERCENT) -> int:
    """Length of the shortest prefix that must share a shingle with every similar set."""
    return n + (percent * n) // -100 + 1


def longest_extension(n: int) -> int:
    return 1 + n // 20


def _digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def shingled(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its set's size and digest, and the leading shingles that its prefix may need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_bpe.slices(batch):
                sets = shingle_sets(part["text"], shingle_words)
                counted = [int(np.searchsorted(s, _CUT)) for s in sets]
                needed = [min(len(s), max(c, prefix_size(len(s), percent) + longest_extension(len(s)))) for s, c in zip(sets, counted)]
                lists = pa.array([s[:k].view(np.int64) for s, k in zip(sets, needed)], pa.list_(pa.int64()))
                digests = pa.array([_digest(s.tobytes()) for s in sets], pa.binary())
                columns = [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), digests, pa.array(counted, pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "digest", "counted", "leading"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, n long, digest binary, counted long, leading array<long>")


def _prefixes(distinct: DataFrame, percent: int) -> DataFrame:
    """Per document that may have a partner: `id`, `digest`, `level` (the `l` of its prefix), `prefix`, `first_prefix`, `block`.

    Shingles that only one document has come first in the order, so only shared ones need to be gathered.
    """
    below_cut = F.col("shingle").between(0, int(_CUT) - 1) if int(_CUT) < 1 << 63 else F.lit(True)
    rows = distinct.select("row", F.explode("leading").alias("shingle"))
    uses = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = rows.withColumn("uses", uses).where("uses > 1")
    late = ~below_cut
    key = F.struct(late.alias("late"), F.when(late, 0).otherwise(F.col("uses")).alias("rank"), "shingle", "uses")
    gathered = shared.groupBy("row").agg(F.sort_array(F.collect_list(key)).alias("shared"))
    known = distinct.select("row", "id", "digest", "n", "counted", "copies").join(gathered, "row")
    alone = F.col("counted") - F.size(F.filter("shared", lambda s: ~s["late"]))
    shortest = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    sized = known.withColumn("room", (shortest - alone).cast("int")).where("room > 0")
    first = F.slice("shared", 1, F.col("room"))
    cost = F.aggregate(first, F.lit(0).cast("long"), lambda total, s: total + s["uses"] - 1)
    level = F.least(1 + F.floor(F.col("n") / 20), 1 + F.floor(F.log2(1 + cost))).cast("int")
    levelled = sized.withColumns({"first_prefix": first, "level": level})
    most = F.array_max(F.transform("first_prefix", lambda s: s["uses"]))
    levelled = levelled.withColumn("most", most)
    home = F.filter("first_prefix", lambda s: s["uses"] * 2 >= F.col("most"))[0]
    part = F.pmod(F.xxhash64("id"), F.ceil(home["uses"] / components.BLOCK_ROWS))
    return levelled.select(
        "id",
        "digest",
        "n",
        "copies",
        "level",
        F.transform("first_prefix", lambda s: s["shingle"]).alias("first_prefix"),
        F.transform(F.slice("shared", 1, F.col("room") + F.col("level") - 1), lambda s: s["shingle"]).alias("prefix"),
        F.concat_ws(".", home["shingle"], part).alias("block"),
    )


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    sizes = np.array([len(x) for x in (*left, *right)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    on_left = np.bincount(column[row < len(left)], minlength=len(values)) > 0
    on_both = on_left & (np.bincount(column[row >= len(left)], minlength=len(values)) > 0)
    number = np.cumsum(on_both) - 1
    row, column = row[on_both[column]], number[column[on_both[column]]]
    for start in range(0, int(on_both.sum()), _COLUMNS):
        here = (column >= start) & (column < start + _COLUMNS)
        table = np.zeros((len(sizes), min(_COLUMNS, int(on_both.sum()) - start)), dtype=np.float32)
        table[row[here], column[here] - start] = 1
        out += table[: len(left)] @ table[len(left) :].T
    return out


def similar(left: pd.DataFrame, right: pd.DataFrame, percent: int = PERCENT) -> np.ndarray:
    """Which documents of two blocks are similar, verifying only pairs that share enough of their prefixes."""
    enough = np.minimum(left.level.to_numpy()[:, None], right.level.to_numpy()[None, :])
    candidate = _common(list(left.prefix), list(right.prefix)) >= enough
    n, m = left.n.to_numpy()[:, None], right.n.to_numpy()[None, :]
    candidate &= 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
    rows, columns = np.flatnonzero(candidate.any(axis=1)), np.flatnonzero(candidate.any(axis=0))
    if not len(rows):
        return candidate
    sets = [[np.frombuffer(s, dtype=np.uint64) for s in side.shingles.iloc[at]] for side, at in ((left, rows), (right, columns))]
    shared = _common(*sets).astype(np.int64)
    total = n[rows] + m[:, columns] - shared
    verified = np.zeros_like(candidate)
    verified[np.ix_(rows, columns)] = 100 * shared >= percent * total
    return verified & candidate


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `n_links` of every row of `docs` (`doc_id`, `text`).

    A shingle is a run of `shingle_words` words. Two documents link when their shingle sets' Jaccard similarity
    is at least `percent` / 100. A text of fewer words than a shingle is one shingle; a null text, or one without words, has none and links with
    nothing, nor does a row without `doc_id`. `component_id` is the smallest `doc_id` reachable by links. Every
    row has its own result; rows that share a `doc_id` but not a text are in one group. Other columns are not read.
    """
    spark = docs.sparkSession
    path = session.new_run_dir(spark, "near_texts")
    shingled(docs, percent, shingle_words).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    usable = sets.where("n > 0 and id is not null")
    distinct = usable.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("least"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.select("digest", "copies", F.col("least.id").alias("first"), F.col("least.row").alias("row"))
    leading = sets.join(distinct.select("row", "copies"), "row")
    _prefixes(leading, percent).write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_bpe.slices(batch):
                binary = [s.tobytes() for s in shingle_sets(part["text"], shingle_words)]
                columns = [part["doc_id"], pa.array(map(_digest, binary), pa.binary()), pa.array(binary, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "shingles"])

    wanted = docs.select("doc_id", "text").join(prefixes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    wanted.mapInArrow(whole_sets, "id long, digest binary, shingles binary").write.parquet(f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole").dropDuplicates(["id", "digest"])
    members = prefixes.drop("first_prefix").join(whole, ["id", "digest"])
    meets = prefixes.select("block", F.explode("first_prefix").alias("shingle")).distinct()
    left, right = (meets.withColumnRenamed("block", side) for side in ("left", "right"))
    other = F.when(F.col("left") != F.col("right"), F.col("shingle"))
    pairs = left.join(right, "shingle").where("left <= right").groupBy("left", "right").agg(F.collect_set(other).alias("common"))
    found = components.compare_blocks(members, pairs, lambda a, b: similar(a, b, percent), "arrays_overlap(prefix, common)")
    found.write.parquet(f"{path}/links")

    groups = distinct.select("digest", "first", "copies").withColumn("usable", F.lit(True))
    rows = sets.select("id", "n", "digest", F.expr("n > 0 and id is not null").alias("usable"))
    members = rows.join(groups, ["digest", "usable"], "left").select("id", "first", "copies", F.col("n").alias("n_shingles"))
    linked = components.link_copies(members, spark.read.parquet(f"{path}/links"))
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
