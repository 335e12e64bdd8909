"""Stage tables stored by commitment, so that reports which join the stages need not bring them together each time."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.sources import logs

KEY = "commitmentIndex"

#: Numbered parts of each table; the number is part of a store's layout and stays as it was when the store was made.
PARTS = 64


def _name(path: str, stage: str) -> str:
    """The name under which this session knows a stored table."""
    return f"{stage}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def add_logs(spark: SparkSession, path: str, stages: Mapping[str, DataFrame], parts: int = PARTS) -> None:
    """Store the logs of each stage that the store at `path` lacks, each once as it first landed.

    Rows go into the part that their commitment has in every table. New logs become new files beside the stored ones.
    """
    for stage, rows in stages.items():
        stored = read_stage(spark, path, stage, parts)
        new = logs.not_stored(logs.first_landings(rows), stored)
        placed = new.repartition(parts, KEY).write.mode("append").format("parquet").option("path", f"{path}/{stage}")
        placed.bucketBy(parts, KEY).sortBy(KEY).saveAsTable(_name(path, stage))


def read_stage(spark: SparkSession, path: str, stage: str, parts: int = PARTS) -> DataFrame | None:
    """One stored stage; None if it has never been written. Joins on the commitment move none of its rows."""
    name = _name(path, stage)
    if not spark.catalog.tableExists(name):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{stage}")
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return None
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TABLE_SCHEMAS[stage])
        layout = f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {int(parts)} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{path}/{stage}'")
    return spark.table(name)


def stored_commitments(spark: SparkSession, path: str, parts: int = PARTS) -> DataFrame:
    """Per commitment the number of the part that holds it and its stored logs per stage."""
    counts = {"unopened_logs": "unopenedcommitmentstored", "opened_logs": "openedcommitmentstored", "processed_logs": "commitmentprocessed"}
    joined = None
    for column, stage in counts.items():
        part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("long")
        found = read_stage(spark, path, stage, parts).groupBy(KEY).agg(F.max(part).alias(f"{column}_part"), F.count(F.lit(1)).alias(column))
        joined = found if joined is None else joined.join(found, KEY, "full")
    return joined.select(KEY, F.coalesce(*[f"{c}_part" for c in counts]).alias("storage_part"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
