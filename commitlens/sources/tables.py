"""Reading stored tables.

A stored table is a Parquet file or folder named ``<table>.parquet`` under a
base folder. Reads declare the table's schema, so only the columns the jobs
need are decoded and footers are not inferred on every read.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commitlens import schemas
from commitlens.functions.convert import convert


class TableNotFound(LookupError):
    """Raised when a stored table does not exist."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one stored table.

    With ``declared`` the table's declared schema is used, so extra stored
    columns are ignored; otherwise the table is read as stored.
    """
    reader = spark.read
    if declared and name in schemas.TABLE_SCHEMAS:
        reader = reader.schema(schemas.TABLE_SCHEMAS[name])
    try:
        return reader.parquet(table_path(base_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise TableNotFound(f"table {name!r} not found under {base_dir}") from exc
        raise


def read_if_exists(spark: SparkSession, base_dir: str, name: str, declared: bool = True):
    """The table, or None when it has never been written."""
    try:
        return read_table(spark, base_dir, name, declared)
    except TableNotFound:
        return None


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def union_all(frames) -> DataFrame:
    """Union by column name, duplicates kept; frames known to be empty are skipped."""
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


VERSION = "_version"


def append_version(df: DataFrame, path: str, version: int) -> None:
    """Append ``df`` to a changelog table, tagging every row with ``version``.

    A changelog is never rewritten: a newer version of a key supersedes older
    ones when read with :func:`latest_rows`, and replaying a version appends
    identical rows, which read back as one.
    """
    from pyspark.sql import functions as F

    df.withColumn(VERSION, F.lit(int(version)).cast("long")).write.mode("append").parquet(path)


def latest_rows(changelog: DataFrame, key) -> DataFrame:
    """The newest version of each key of a changelog table, without the version column."""
    from pyspark.sql import functions as F

    key = [key] if isinstance(key, str) else list(key)
    values = [c for c in changelog.columns if c not in key and c != VERSION]
    best = changelog.groupBy(*key).agg(F.max(F.struct(VERSION, *values)).alias("_latest"))
    return best.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in values])


@contextmanager
def held(df: DataFrame):
    """Keep ``df`` cached (memory, then disk) while the block runs.

    Used by streaming micro-batches instead of ``checkpoint()``, whose files
    would pile up over a long-running query. A lost cached block is recomputed
    from the same inputs: a micro-batch's fixed file list and the table file
    lists fixed when the plan was built.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def landed_schema(name: str, fmt: str) -> T.StructType:
    """Schema to read landed files with. JSON values are read as text, so that
    one that does not convert is refused when the batch is conformed, not
    turned into null while it is read."""
    declared = schemas.TABLE_SCHEMAS[name]
    return T.StructType([T.StructField(f.name, T.StringType()) for f in declared]) if fmt == "json" else declared


def read_landed(spark: SparkSession, landing_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A landing folder of one event type read as a batch, Parquet or JSON lines, with the declared types."""
    reader = spark.read.schema(landed_schema(name, fmt)).format(fmt)
    rows = reader.load(f"{landing_dir.rstrip('/')}/{name}")
    if fmt != "json":
        return rows
    return rows.select(*[convert(f.name, T.StringType(), f.dataType).alias(f.name) for f in schemas.TABLE_SCHEMAS[name]])
