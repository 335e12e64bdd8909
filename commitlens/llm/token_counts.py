"""Token counts of documents without their token ids.

A text's count is the sum over its words of pieces per word. Each batch of documents is reduced to word
frequencies, every distinct word is counted once per worker, and the counts are joined back and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from commitlens.llm import byte_bpe

CONTEXT_TOKENS = 1024


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens per document, and whether it is longer than `limit` tokens.

    A null text counts as empty. Special strings inside a text count as one token. Rows are kept as they
    come, repeated ones too; other columns of `docs` are not read. `vocabulary` is the path of a
    byte-level BPE definition, by default the one in `TOKENIZER_DIR`.
    """
    definition = byte_bpe.definition(docs.sparkSession, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.encoder(definition.value)
        for batch in batches:
            for part in byte_bpe.slices(batch):
                n_tokens = encoder.count(part["text"])
                n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                columns = [part["doc_id"], n_bytes, pa.array(n_tokens, pa.int64()), pa.array(np.greater(n_tokens, limit))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"))
