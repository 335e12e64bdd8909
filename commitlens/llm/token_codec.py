"""Encode whole documents to token ids and decode them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from commitlens.llm import byte_bpe


def encode(docs: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """`doc_id` and `ids`, the token ids of the whole text; a null text has none.

    Rows are kept as they come. `vocabulary` is the path of a byte-level BPE definition, by default
    the one in `TOKENIZER_DIR`. Special strings inside a text become their own ids. The columns named in
    `keep` follow unchanged.
    """
    definition = byte_bpe.definition(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.encoder(definition.value)
        for batch in batches:
            for part in byte_bpe.slices(batch):
                ids, sizes = encoder.encode(part["text"])
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, *[part[c] for c in keep]], ["doc_id", "ids", *keep])

    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    ids_field = StructField("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], ids_field, *[rows.schema[c] for c in keep]]))


def decode_ids(pieces: np.ndarray, ids: np.ndarray) -> str:
    """Text of a run of ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(pieces[ids].tolist()).decode("utf-8", errors="replace")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids and digest of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers, texts as UTF-8, both as lowercase hex
    SHA-256. A null text counts as empty. Each batch is encoded and decoded in one task, so only the
    digests leave it.
    """
    definition = byte_bpe.definition(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.encoder(definition.value)
        pieces = np.array([*byte_bpe.vocabulary(definition.value).pieces, None], dtype=object)[:-1]
        for batch in batches:
            for part in byte_bpe.slices(batch):
                ids, sizes = encoder.encode(part["text"])
                ends = np.cumsum(sizes).tolist()
                runs = [ids[a:b] for a, b in zip([0, *ends], ends)]
                of_ids = [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in runs]
                of_text = [hashlib.sha256(decode_ids(pieces, x).encode()).hexdigest() for x in runs]
                columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(of_ids), pa.array(of_text)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(run, schema)


def document_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"))
