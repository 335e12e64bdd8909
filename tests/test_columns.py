"""Column expressions: decay, graffiti decoding, day rounding and hash forms."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from commitlens.functions import decay, hexcodec, timecols
from commitlens.operators import bids
from tests import builders as b


def one(spark, df_sql_row, expr):
    return spark.createDataFrame([df_sql_row]).select(expr.alias("v")).first()["v"]


def decay_row(spark, start, end, dispatch, clamp=False):
    df = spark.createDataFrame(
        [(start, end, dispatch)], "decayStartTimeStamp long, decayEndTimeStamp long, dispatchTimestamp long"
    )
    return df.select(decay.decay_multiplier(clamp=clamp).alias("m")).first()["m"]


def test_example_decay(spark):
    m = decay_row(spark, 1729551277865, 1729551313865, 1729551277989)
    assert m == pytest.approx(0.9965555555555555, rel=1e-15)
    assert m * 0.05017327452651951 == pytest.approx(0.05000045546981705, rel=1e-12)


def test_late_and_early_dispatch(spark):
    assert decay_row(spark, 0, 1000, 1500) == -0.5
    assert decay_row(spark, 0, 1000, 1500, clamp=True) == 0.0
    assert decay_row(spark, 1000, 2000, 500) == 1.5
    assert decay_row(spark, 1000, 2000, 500, clamp=True) == 1.5


def test_zero_window_gives_null(spark):
    assert decay_row(spark, 5, 5, 1) is None
    assert decay_row(spark, 5, 5, 1, clamp=True) is None


def test_large_bid_to_eth(spark):
    df = spark.createDataFrame([(Decimal(20 * 10**18),)], "bid decimal(38,0)")
    assert df.select(decay.wei_to_eth("bid").alias("e")).first()["e"] == 20.0


@pytest.mark.parametrize(
    "value, expected",
    [
        ("0x", ""),
        ("0x636166c3a9", "café"),
        ("0x636166e9", "café"),
        ("0x707265636f6e662e6275696c646572", "preconf.builder"),
        ("0x00412020", "\x00A  "),
        ("0xF09F9880", "\U0001F600"),
        ("0xabc", None),
        ("0xzz", None),
        (None, None),
    ],
)
def test_graffiti_examples(spark, value, expected):
    df = spark.createDataFrame([(value,)], "e string")
    assert df.select(hexcodec.graffiti("e").alias("g")).first()["g"] == expected


def python_graffiti(hex_text: str) -> str:
    raw = bytes.fromhex(hex_text[2:])
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def test_graffiti_matches_python_codecs(spark):
    rng = random.Random(7)
    samples = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 24))) for _ in range(400)]
    samples += [b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", "ü€😀".encode(), b"abc\xff"]
    texts = ["0x" + s.hex() for s in samples]
    df = spark.createDataFrame([(t,) for t in texts], "e string")
    got = {r["e"]: r["g"] for r in df.select("e", hexcodec.graffiti("e").alias("g")).collect()}
    for t in texts:
        assert got[t] == python_graffiti(t), t


def test_nearest_day_boundary(spark):
    rows = [(dt.datetime(2024, 10, 21, 11, 59, 59, 999000),), (dt.datetime(2024, 10, 21, 12, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp")
    days = [r["d"] for r in df.select(timecols.nearest_day("t").alias("d")).collect()]
    assert days == [dt.date(2024, 10, 21), dt.date(2024, 10, 22)]
    label = df.select(timecols.day_label(timecols.nearest_day("t")).alias("l")).collect()
    assert [r["l"] for r in label] == ["2024-10-21T00:00:00", "2024-10-22T00:00:00"]


def test_day_of_millis_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1_729_555_199_999,), (1_729_555_200_000,)], "ms long")
        days = [r["d"] for r in df.select(timecols.day_of_millis("ms").alias("d")).collect()]
        assert days == [dt.date(2024, 10, 21), dt.date(2024, 10, 22)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hash_forms(spark):
    df = spark.createDataFrame([("ABcd",), ("0xAB",)], "h string")
    rows = df.select(
        hexcodec.always_prefixed("h").alias("a"), hexcodec.with_prefix("h").alias("w"), hexcodec.lookup_form("h").alias("l")
    ).collect()
    assert [tuple(r) for r in rows] == [("0xABcd", "0xABcd", "0xabcd"), ("0x0xAB", "0xAB", "0xab")]


def python_pieces(text):
    if text is None:
        return []
    return [p.strip().lower() for p in text.split(",") if p.strip()]


def test_reverting_split_matches_python(spark):
    rng = random.Random(11)
    # made-up revert lists with odd spacing, case and empty pieces
    def piece():
        return rng.choice(["", " ", "\t", "  "]) + "".join(rng.choice("0123456789abcdefABCDEF") for _ in range(8)) + rng.choice(["", " ", "\n"])

    texts = [None, "", ",", " , ,"] + [",".join(piece() if rng.random() > 0.2 else "" for _ in range(rng.randrange(1, 7))) for _ in range(60)]
    rows = [b.opened(i, reverting=t) for i, t in enumerate(texts)]
    df = b.frame(spark, "openedcommitmentstored", rows)
    got = {}
    for r in bids.reverting_hashes(df).collect():
        got.setdefault(r["transaction_hash"], []).append((r["position"], r["reverting_hash"]))
    for row, text in zip(rows, texts):
        want = python_pieces(text)
        have = [h for _, h in sorted(got.get(row["transaction_hash"], []))]
        assert have == want, text


def test_packed_text_comes_back_and_hex_takes_half_the_bytes(spark):
    texts = ["0x" + "ab" * 32, "01" * 32, "0xAB", "0xabc", "abc", "", "0x", "0xab\n", "ab\n", "é0", "\x01ab", "0x0xab", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("packed", hexcodec.packed("text")).cache()
    found = {r.text: (r.size, r.back) for r in rows.selectExpr("text", "length(packed) size", "packed").withColumn("back", hexcodec.unpacked("packed")).collect()}
    rows.unpersist()
    assert {t: back for t, (_, back) in found.items()} == {t: t for t in texts}
    assert found[texts[0]][0] == found[texts[1]][0] == 33
