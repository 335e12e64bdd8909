"""The command-line runners, and conversions at the edge of the library."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens import __main__ as cli
from commitlens.functions import convert, hexcodec
from commitlens.plans import view


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert "daily_rollup" in names and "commitments_view" in names and "table_inventory" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "winners.parquet")
    assert cli.main(["provider_winner_share", sf0001, "--output", out, "--show", "0"]) == 0
    assert spark.read.parquet(out).count() > 0


@pytest.mark.parametrize("value, source, target", [("1.7", "double", "bigint"), ("1.5", "decimal(3,1)", "decimal(38,0)"), ("9007199254740993", "bigint", "double"), ("1.7", "string", "int")])
def test_values_that_would_change_are_refused(spark, value, source, target):
    kind = lambda name: T.StructType.fromDDL(f"x {name}")["x"].dataType
    rows = spark.range(1).select(F.lit(value).cast(source).alias("x"))
    with pytest.raises(Exception, match="column x: not a"):
        rows.select(convert.convert("x", kind(source), kind(target))).collect()
    whole = spark.range(1).select(F.lit("2").cast(source).alias("x")).select(convert.convert("x", kind(source), kind(target)))
    assert whole.first()[0] == 2


def test_hashes_are_looked_up_in_lower_case_with_one_prefix(spark):
    rows = spark.createDataFrame([("0XAB",), ("AB",), ("0xab",)], "h string")
    assert {r[0] for r in rows.select(hexcodec.lookup_form("h")).collect()} == {"0xab"}
