"""Token ids in compact files: a static range asymmetric numeral system over independent blocks.

Documents are written in ascending `doc_id` order, each followed by an end id. A row of the files is a
segment of whole documents of about a million ids. It holds one frequency table, shared by blocks of
`BLOCK_IDS` ids that are coded side by side, one array operation per step for all of them. Every block
has a checkpoint (its final state and where its words start) and a checksum, so any block can be
decoded alone and damage is found where it is. Spark writes the segments as Parquet rows, so they can lie
in any store that Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens import session
from commitlens.llm import byte_bpe

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 20
PRECISION = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)

SEGMENT_SCHEMA = (
    "part long, number long, doc_ids array<long>, sizes array<long>, n_ids long, symbols binary, frequencies binary, "
    "states binary, word_starts binary, checksums binary, words binary"
)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of `2**PRECISION`, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << PRECISION
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct ids")
    shares = 1 + (counts * (total - len(symbols))) // counts.sum()
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def compress(ids: np.ndarray) -> dict[str, bytes | int]:
    """Code a run of unsigned 32-bit ids; the keys are the binary fields of a segment."""
    symbols, shares = frequencies(ids)
    n_blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(n_blocks * BLOCK_IDS, symbols[np.argmax(shares)], dtype=np.uint32)
    padded[: len(ids)] = ids
    checksums = [zlib.crc32(b.astype("<u4").tobytes()) for b in np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))]
    codes = np.searchsorted(symbols, padded).reshape(n_blocks, BLOCK_IDS).T
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    limit = share << np.uint64(63 - PRECISION)
    state = np.full(n_blocks, _LOW, dtype=np.uint64)
    words, full = np.zeros((BLOCK_IDS, n_blocks), dtype="<u4"), np.zeros((BLOCK_IDS, n_blocks), dtype=bool)
    for step in range(BLOCK_IDS - 1, -1, -1):
        code = codes[step]
        spill = state >= limit[code]
        full[step], words[step] = spill, state & np.uint64(0xFFFFFFFF)
        state = np.where(spill, state >> _WORD, state)
        quotient, rest = np.divmod(state, share[code])
        state = (quotient << np.uint64(PRECISION)) + rest + below[code]
    per_block = full.sum(axis=0)
    return {
        "n_ids": len(ids),
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": shares.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "word_starts": (np.cumsum(per_block) - per_block).astype("<u4").tobytes(),
        "checksums": np.array(checksums, dtype="<u4").tobytes(),
        "words": words.T[full.T].tobytes(),
    }


def decompress(segment: dict, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of blocks `first_block` up to `last_block` of a segment; a wrong checksum raises ValueError."""

    def of(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(segment[name], dtype=kind)

    symbols, share = of("symbols", "<u4"), of("frequencies", "<u4").astype(np.uint64)
    below, code_of = np.cumsum(share) - share, np.repeat(np.arange(len(share)), share.astype(np.int64))
    blocks = slice(first_block, last_block)
    state, at = of("states", "<u8")[blocks].astype(np.uint64), of("word_starts", "<u4")[blocks].astype(np.int64)
    words = np.append(of("words", "<u4"), np.uint32(0)).astype(np.uint64)
    codes = np.empty((BLOCK_IDS, len(state)), dtype=np.int64)
    for step in range(BLOCK_IDS):
        slot = state & np.uint64((1 << PRECISION) - 1)
        code = codes[step] = code_of[slot.astype(np.int64)]
        state = share[code] * (state >> np.uint64(PRECISION)) + slot - below[code]
        empty = state < _LOW
        state = np.where(empty, (state << _WORD) | words[np.minimum(at, len(words) - 1)], state)
        at += empty
    ids = symbols[codes.T.ravel()][: segment["n_ids"] - first_block * BLOCK_IDS]
    for i, expected in enumerate(of("checksums", "<u4")[blocks].tolist()):
        if zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].tobytes()) != expected:
            raise ValueError(f"block {first_block + i} is damaged")
    return ids


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0) -> None:
    """Encode every text, add `end_id` to each, and write all ids in ascending `doc_id` order to a new folder.

    A null text is empty and has only the end id. Documents that share a `doc_id` are all written,
    ordered by text. Other columns are not read.
    """
    definition = byte_bpe.definition(docs.sparkSession, vocabulary)

    def segment(number: int, doc_ids: list[int], sizes: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
        row = {"part": TaskContext.get().partitionId(), "number": number, "doc_ids": doc_ids, "sizes": sizes, **compress(np.concatenate(ids))}
        return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.encoder(definition.value)
        doc_ids, sizes, ids, held, number = [], [], [], 0, 0
        for batch in batches:
            for part in byte_bpe.slices(batch):
                found, counts = encoder.encode(part["text"])
                ends = np.cumsum(counts)
                found = np.insert(found, ends, np.uint32(end_id))
                counts = counts + 1
                group = (held + np.cumsum(counts) - counts) // SEGMENT_IDS
                for g in np.unique(group):
                    mine = np.flatnonzero(group == g)
                    if g and held:
                        yield segment(number, doc_ids, sizes, ids)
                        doc_ids, sizes, ids, held, number = [], [], [], 0, number + 1
                    start, stop = int(counts[: mine[0]].sum()), int(counts[: mine[-1] + 1].sum())
                    doc_ids += part["doc_id"].take(pa.array(mine)).to_pylist()
                    sizes += counts[mine].tolist()
                    ids.append(found[start:stop])
                    held += stop - start
        if held:
            yield segment(number, doc_ids, sizes, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(n, kinds[k]) for n, k in (field.split(" ") for field in SEGMENT_SCHEMA.split(", "))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back: `doc_id`, `start` (ids of all documents before it), `n_tokens`, `ids_crc32`.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers. Only the segments'
    sizes, one row per about a million ids, are summed up in order; the segments are decoded in parallel.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    starts = segments.select("part", "number", start.alias("segment_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, ends = decompress(row), np.cumsum(row["sizes"]).tolist()
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip([0, *ends], ends)]
                place = [[row["part"]] * len(ends), [row["number"]] * len(ends)]
                columns = [*place, row["doc_ids"], [0, *ends[:-1]], row["sizes"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["part", "number", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    schema = "part long, number long, doc_id long, inside long, n_tokens long, ids_crc32 long"
    return (
        segments.mapInArrow(run, schema)
        .join(starts, ["part", "number"])
        .select("doc_id", (F.col("segment_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of every document below the shared folder and read them back."""
    path = session.new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
    return read_token_files(spark, path)
