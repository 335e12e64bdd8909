"""BPE encoding, token counts and token files against the `tokenizers` library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from commitlens import session
from commitlens.llm import byte_bpe, token_codec, token_counts, token_files

PIECES = ["a", "b", "aa", " ", "  ", "\n", "\t", "é", "the", "'s", "'", "'ll", "1", "23", "!", "<|endoftext|>", "<|",
          "　", "漢", "😀", "ing", "\r", "\x00", "\x85"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    return [*made, "", None, "a" * 3000, "=" * 5000, " " * 999, "word " * 3000]


@pytest.fixture(scope="module")
def expected(texts):
    library = tokenizers.Tokenizer.from_file(byte_bpe.default_vocabulary())
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_ids_equal_the_library(texts, expected):
    with open(byte_bpe.default_vocabulary(), encoding="utf-8") as file:
        encoder = byte_bpe.Encoder(byte_bpe.Vocabulary(file.read()))
    ids, sizes = encoder.encode(pa.array(texts))
    assert sizes.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_counts_and_round_trip(docs, texts, expected):
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    assert [counts[i].n_tokens for i in range(len(texts))] == [len(x) for x in expected]
    digests = {r.doc_id: r for r in token_codec.round_trip(docs).collect()}
    import hashlib

    assert all(digests[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))


def test_token_files_read_back_in_order(spark, docs, expected):
    path = session.new_run_dir(spark, "token_files")
    token_files.write_token_files(docs, path)
    start = 0
    for row, ids in zip(sorted(token_files.read_token_files(spark, path).collect()), expected, strict=True):
        written = np.array([*ids, 0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(written), zlib.crc32(written.tobytes()))
        start += len(written)


def test_blocks_decode_alone_and_damage_is_found():
    ids = np.random.default_rng(1).zipf(1.3, 5000).astype(np.uint32) % 50_000
    segment = token_files.compress(ids)
    assert (token_files.decompress(segment) == ids).all()
    assert (token_files.decompress(segment, 2, 3) == ids[2048:3072]).all()
    damaged = bytearray(segment["words"])
    damaged[40] ^= 1  # corrupted on purpose
    with pytest.raises(ValueError, match="damaged"):
        token_files.decompress({**segment, "words": bytes(damaged)})


def test_empty_table(spark, docs):
    assert token_codec.round_trip(docs.limit(0)).collect() == []
    path = session.new_run_dir(spark, "token_files")
    token_files.write_token_files(docs.limit(0), path)
    assert token_files.read_token_files(spark, path).collect() == []
