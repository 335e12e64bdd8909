"""Near-duplicate embeddings: inverted lists with product-quantised residuals and exact reranking.

Unit vectors go to the list of their nearest centroid. What is left after subtracting the centroid is
stored as one code per subspace, with the length of the error that the codes make. A vector also visits every
list whose border with its own list is near. There it sums distances from a table per subspace; only stored
vectors whose coded distance, less their error, is small enough have their exact cosine worked out.

How near a border must be follows from the geometry: a partner lies at most `reach` away, but only the part of
that step which crosses the border counts, and in `d` dimensions that is about `reach / sqrt(d)`. Visits cover
`BORDER_STEPS` times as much. A pair is found if either vector visits the other's list. On random directions in
64 dimensions this finds 99.9 percent of the pairs right at the threshold, with 20 lists as with 2500.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import components

COSINE = 0.93

#: Vectors that centroids and codes are fitted on, about; every vector is indexed.
TRAINING_VECTORS = 20_000

#: Vectors of one label that a list holds, about.
LIST_ROWS = 512
MOST_LISTS = 4096
BORDER_STEPS = 1.5
SUBSPACES = 8
CODES = 32

#: Vectors whose distances to all centroids are held in memory together.
PLACED_AT_ONCE = 1024
_ROUNDING = 1e-5


@dataclass
class Index:
    centroids: np.ndarray
    codes: np.ndarray  # subspace x code x dimension
    crossing: float  # share of a step between partners that may lead across a border

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as rows of subspaces, padded with zeros to the index's width."""
        width = self.codes.shape[0] * self.codes.shape[2]
        padded = np.zeros((len(vectors), width))
        padded[:, : vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), *self.codes.shape[::2])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means from evenly spaced starting points; empty groups keep their last centre."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def fit(vectors: list[np.ndarray], rows: int) -> Index:
    """Fit an index for labels of about `rows` vectors on a sample of unit vectors; shorter ones are padded with zeros."""
    width = -(-max(map(len, vectors)) // SUBSPACES) * SUBSPACES
    points = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        points[i, : len(v)] = v
    centroids = _means(points, max(1, min(MOST_LISTS, rows // LIST_ROWS)))
    rest = points - centroids[_squares(points, centroids).argmin(axis=1)]
    parts = rest.reshape(len(points), SUBSPACES, -1)
    codes = [_means(parts[:, s], CODES) for s in range(SUBSPACES)]
    spread = rest.T @ rest
    dimensions = np.trace(spread) ** 2 / max((spread**2).sum(), 1e-300)  # that the vectors really use
    crossing = min(1.0, BORDER_STEPS / np.sqrt(max(dimensions, 1.0)))
    return Index(centroids, np.stack([np.resize(c, (CODES, c.shape[1])) for c in codes]), float(crossing))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision; scaling by the largest part first keeps squares finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _placed(distinct: DataFrame, index: Index, cosine: float) -> DataFrame:
    """Each vector's list, the lists it looks in (its own and those it visits), its codes and their error."""
    shared = distinct.sparkSession.sparkContext.broadcast(index)
    reach = float(np.sqrt(2 - 2 * cosine)) + _ROUNDING

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in (b.slice(at, PLACED_AT_ONCE) for b in batches for at in range(0, len(b), PLACED_AT_ONCE)):
            units = np.concatenate([index.cut(_unit(np.array([v], dtype=float))) for v in batch["embedding"].to_pylist()])
            flat = units.reshape(len(units), -1)
            squares = _squares(flat, index.centroids)
            own = squares.argmin(axis=1)
            between = np.sqrt(_squares(index.centroids[own], index.centroids))
            near = squares - squares[np.arange(len(own)), own][:, None] <= 2 * reach * index.crossing * between
            near[np.arange(len(own)), own] = True
            rest = index.cut(flat - index.centroids[own])
            codes = np.stack([_squares(rest[:, s], index.codes[s]).argmin(axis=1) for s in range(SUBSPACES)], axis=1)
            coded = np.stack([index.codes[s][codes[:, s]] for s in range(SUBSPACES)], axis=1)
            error = np.sqrt(((rest - coded) ** 2).sum(axis=(1, 2)))
            columns = [
                *(batch[c] for c in ("id", "copies", "label", "size", "embedding")),
                pa.array(own, pa.int32()),
                pa.array([np.flatnonzero(n).astype(np.int32) for n in near], pa.list_(pa.int32())),
                pa.array([c.astype(np.uint8).tobytes() for c in codes], pa.binary()),
                pa.array(error),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "id long, copies long, label int, size int, embedding array<float>, list int, probes array<int>, codes binary, error double"
    names = [c.split(" ")[0] for c in schema.split(", ")]
    return distinct.select(*names[:5]).mapInArrow(run, schema)


def similar(stored: pd.DataFrame, queries: pd.DataFrame, index: Index, cosine: float) -> np.ndarray:
    """Pairs of a list's vectors and of queries with at least the given cosine: coded distances first, then exact ones.

    Where two vectors visit each other's list, the pair counts in the list with the lower number only.
    """
    a, b = (_unit(np.stack(side.embedding.to_list()).astype(float)) for side in (stored, queries))
    here = stored["list"].iloc[0]
    query = index.cut(index.cut(b).reshape(len(b), -1) - index.centroids[here])
    codes = np.frombuffer(b"".join(stored.codes), dtype=np.uint8).reshape(-1, SUBSPACES)
    squares = np.zeros((len(a), len(b)))
    for s in range(SUBSPACES):
        squares += _squares(index.codes[s], query[:, s])[codes[:, s]]
    reach = np.sqrt(2 - 2 * cosine) + stored.error.to_numpy() + _ROUNDING
    i, j = np.nonzero(np.sqrt(squares) <= reach[:, None])
    found = np.zeros(squares.shape, dtype=bool)
    for at in range(0, len(i), 1 << 16):
        x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
        found[x, y] = (a[x] * b[y]).sum(axis=1) >= cosine
    home = queries["list"].to_numpy()
    if (home < here).any():
        visits = np.zeros((len(a), len(index.centroids)), dtype=bool)
        visits[np.repeat(np.arange(len(a)), stored.probes.map(len)), np.concatenate(stored.probes.to_list())] = True
        found &= ~(visits[:, home] & (home < here))
    return found


def _in_blocks(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every vector once per list it looks in, in blocks of bounded size, and the pairs of blocks to compare.

    A list's own vectors are compared with each other and with its visitors.
    """
    place = ["label", "size", "at", "visiting"]
    looking = placed.withColumn("at", F.explode("probes")).withColumn("visiting", (F.col("at") != F.col("list")).cast("int"))
    sizes = looking.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / components.BLOCK_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = looking.join(sizes, place).withColumn("block", F.concat_ws(".", *place, part))

    blocks = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    named = blocks.select(*place, F.concat_ws(".", *place, "part").alias("block"))
    stored = named.where("visiting = 0").select("label", "size", "at", F.col("block").alias("left"))
    others = named.select("label", "size", "at", "visiting", F.col("block").alias("right"))
    pairs = stored.join(others, ["label", "size", "at"]).where("visiting = 1 or left <= right").select("left", "right")
    return members.drop("at", "visiting", "parts"), pairs


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` of every row of `vectors` (`vec_id`, `embedding`, `label`).

    Two vectors link when their labels are equal, their sizes too, and their cosine in double precision is at
    least `cosine`. Rows without `vec_id` or label, null, empty and zero vectors, and those with a null or non-finite part link
    with nothing. `component_id` is the smallest `vec_id` reachable; `kept` marks it. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    path = session.new_run_dir(spark, "near_vectors")
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    key = ["label", "embedding"]
    distinct = rows.where("usable").groupBy(*key).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    labels = distinct.groupBy("label").count()
    count, squares = labels.agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
    count = count or 0
    share = min(1.0, TRAINING_VECTORS / max(1, count))
    place = F.shiftrightunsigned(F.xxhash64("first"), 33) / F.lit(float(1 << 31))
    sample = distinct.where(place <= share).select("embedding").toArrow()["embedding"].to_pylist()
    index = fit([_unit(np.array([v], dtype=float))[0] for v in sample] or [np.ones(1)], int((squares or 0) / max(1, count)))

    named = distinct.select(F.col("first").alias("id"), "copies", "label", F.size("embedding").alias("size"), "embedding")
    _placed(named, index, cosine).write.parquet(f"{path}/placed")
    members, pairs = _in_blocks(spark.read.parquet(f"{path}/placed"))
    found = components.compare_blocks(members, pairs, lambda a, b: similar(a, b, index, cosine))
    found.write.parquet(f"{path}/links")

    firsts = distinct.select(*key, "first", "copies").withColumn("usable", F.lit(True))
    members = rows.join(firsts, [*key, "usable"], "left").select("id", "first", "copies")
    linked = components.link_copies(members, spark.read.parquet(f"{path}/links"))
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
