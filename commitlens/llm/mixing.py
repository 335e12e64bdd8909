"""Interleave sources by target weights with proportionate-fair deadlines, in built-in functions only.

Each source's documents are dealt into blocks. In an ideal mix all sources advance at once, each by its share of the
parts of those that have blocks left, also in fractions of a block. Block `i` of a source is released at the slot in which
that mix begins it and due in the slot in which it is done; every slot takes the released block with the earliest deadline.
So at any slot a source is less than one block from its place in the ideal mix, also after others have run out. No
document is dropped or repeated.

Between two sources running out, the order repeats after as many slots as there are parts. One such cycle is worked out,
and every block finds its slot by arithmetic, so the work does not grow with the documents. Only where thousands of
sources of different size run out one after another are most slots worked out singly, at most one per block.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a block.
BLOCK_ROWS = 16

#: Parts that all sources have in sum, about, when they are weighted by size.
DAMPED_PARTS = 1000

_RUNS = pa.schema([("source", pa.string()), *[(c, pa.int64()) for c in ("first", "until", "start", "share", "cycle")], ("slots", pa.list_(pa.int64()))])


def damped_parts(rows: Mapping[str, int]) -> dict[str, int]:
    """Parts in proportion to the square root of each source's rows: large sources lead, but less than by their size."""
    whole = sum(math.sqrt(n) for n in rows.values())
    return {s: max(1, round(DAMPED_PARTS * math.sqrt(n) / whole)) for s, n in rows.items()}


class IdealMix:
    """When the ideal mix begins each block: time runs in slots, and in turns, in which a source advances by its parts."""

    def __init__(self, blocks: Mapping[str, int], parts: Mapping[str, int]) -> None:
        self.parts = parts
        ends = sorted(blocks, key=lambda s: blocks[s] / parts[s])
        self.turns = [blocks[s] / parts[s] for s in ends]
        self.done, self.sums = [0], [sum(parts[s] for s in ends)]  # blocks of finished sources, parts of the others
        for s in ends:
            self.done.append(self.done[-1] + blocks[s])
            self.sums.append(self.sums[-1] - parts[s])

    def stretch(self, source: str, block: int) -> int:
        """How many sources have run out when `source` begins `block`."""
        return min(bisect_left(self.turns, block / self.parts[source]), len(self.turns) - 1)

    def release(self, source: str, block: int) -> int:
        k = self.stretch(source, block)
        return self.done[k] + self.sums[k] * block // self.parts[source]

    def deadline(self, source: str, block: int) -> int:
        k = self.stretch(source, block + 1)
        return self.done[k] - (-self.sums[k] * (block + 1) // self.parts[source])


def schedule(blocks: Mapping[str, int], parts: Mapping[str, int]) -> list[dict]:
    """The slots of all blocks: per source, runs of blocks from `first` up to `until`, of which every `share` repeat after
    `cycle` slots."""
    ideal, total = IdealMix(blocks, parts), sum(blocks.values())
    done, single, rows = dict.fromkeys(blocks, 0), {s: array("q") for s in blocks}, []
    slot, released, ready = 0, [], []

    def close() -> None:
        for s, slots in single.items():
            if slots:
                rows.append({"source": s, "first": done[s] - len(slots), "until": done[s], "start": 0, "share": len(slots), "cycle": 0, "slots": slots})
                single[s] = array("q")

    def begin() -> None:
        released[:] = [(ideal.release(s, i), s) for s, i in done.items() if i < blocks[s]]
        ready.clear()
        heapq.heapify(released)

    begin()
    stretch, mark, before = -1, 0, {}
    while slot < total:
        now = stretch
        while now + 1 < len(ideal.turns) and (now < 0 or ideal.done[now] + ideal.sums[now] * ideal.turns[now] <= slot):
            now += 1
        cycle = ideal.sums[now]
        if now != stretch:
            stretch, mark, before = now, slot, dict(done)
        elif slot - mark == cycle:
            left = {s: parts[s] for s in blocks if before[s] < done[s]}
            turns = math.floor(ideal.turns[now] - (slot - ideal.done[now]) / cycle) - 2
            if turns > 0 and sum(left.values()) == cycle and all(done[s] - before[s] == p for s, p in left.items()):
                repeated = {s: [x - mark for x in single[s][-p:]] for s, p in left.items()}
                close()
                for s, p in left.items():
                    rows.append({"source": s, "first": done[s], "until": done[s] + turns * p, "start": slot, "share": p, "cycle": cycle, "slots": repeated[s]})
                    done[s] += turns * p
                slot += turns * cycle
                begin()
            mark, before = slot, dict(done)
        while released and released[0][0] <= slot:
            _, s = heapq.heappop(released)
            heapq.heappush(ready, (ideal.deadline(s, done[s]), s))
        _, s = heapq.heappop(ready)
        single[s].append(slot)
        done[s] += 1
        if done[s] < blocks[s]:
            heapq.heappush(released, (ideal.release(s, done[s]), s))
        slot += 1
    close()
    return rows


def mix(docs: DataFrame, parts: Mapping[str, int] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows of `docs` with `mix_slot`, the slot of their block, and `mix_row`, their place in the block.

    `parts` maps sources to whole numbers; a source not named there has one part. Without `parts`, sources are weighted by
    the square root of their size. A null source counts as one named ''. Within a source, rows follow a hash of `doc_id`, read
    as an unsigned number, however many rows there are. One row per source comes to the driver.
    Columns of `docs` whose names start with `_mix` or equal the new ones are replaced.
    """
    if parts and min(parts.values()) < 1:
        raise ValueError("parts must be 1 or more")
    docs = docs.drop("mix_slot", "mix_row", *[c for c in docs.columns if c.startswith("_mix")])
    columns = docs.columns
    source, order = F.coalesce("source", F.lit("")), F.xxhash64("doc_id")
    keyed = docs.withColumns({"_mix_source": source, "_mix_order": order})
    ranges = max(1, math.isqrt(docs.count()))
    keyed = keyed.withColumn("_mix_range", F.floor((F.shiftrightunsigned("_mix_order", 33) * ranges) / F.lit(float(1 << 31))))
    key = ["_mix_source", "_mix_range"]
    sizes = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_mix_size"))
    totals = {r["_mix_source"]: r["n"] for r in sizes.groupBy("_mix_source").agg(F.sum("_mix_size").alias("n")).collect()}
    shares = damped_parts(totals) if parts is None else {s: parts.get(s, 1) for s in totals}
    placed = schedule({s: -(-n // block_rows) for s, n in totals.items()}, shares)

    before = Window.partitionBy("_mix_source").orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key, F.coalesce(F.sum("_mix_size").over(before), F.lit(0)).alias("_mix_before"))
    within = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("_mix_order") < 0, "_mix_order", "doc_id")) - 1
    numbered = keyed.withColumn("_mix_within", within).join(offsets, key)
    row = F.col("_mix_before") + F.col("_mix_within")
    numbered = numbered.withColumns({"_mix_block": F.floor(row / block_rows), "mix_row": (row % block_rows).cast("int")})

    columns_of_runs = [pa.array([np.asarray(r[f.name]) if f.name == "slots" else r[f.name] for r in placed], f.type) for f in _RUNS]
    table = docs.sparkSession.createDataFrame(pa.Table.from_arrays(columns_of_runs, schema=_RUNS))
    block = F.col("_mix_block")
    found = (F.col("_mix_source") == table["source"]) & (block >= table["first"]) & (block < table["until"])
    inside = block - table["first"]
    slot = table["start"] + F.floor(inside / table["share"]) * table["cycle"] + table["slots"][(inside % table["share"]).cast("int")]
    return numbered.join(F.broadcast(table), found).select(*[numbered[c] for c in columns], slot.alias("mix_slot"), "mix_row")


def in_mixed_order(docs: DataFrame, parts: Mapping[str, int] | None = None) -> DataFrame:
    """`docs` sorted into the mixed order; a table written from it holds the rows in that order."""
    mixed = mix(docs, parts)
    return mixed.orderBy("mix_slot", "mix_row").select(*docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot of every document when sources are weighted by the square root of their size."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix(docs.select("doc_id", "source"))
