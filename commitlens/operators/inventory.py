"""Catalog-style reports over stored tables: sizes, columns and resume cursors."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.sources import tables as store

MIB = 1_048_576


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Each stored table with its row count and uncompressed and compressed MiB.

    Only Parquet footers are read, in one job over the files of all tables, so
    the cost grows with the number of files and not with the rows they hold.
    The file lists come from the tables' file indexes, which Spark already keeps.
    """

    def footer_sizes(batches):
        # Per file: rows, stored bytes and uncompressed data bytes, from its footer.
        # Defined here so that it is shipped by value: executors need only pyarrow.
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        for batch in batches:
            rows, stored, raw = [], [], []
            for path in batch["file_path"]:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                stored.append(filesystem.get_file_info(inner).size)
                with filesystem.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                rows.append(meta.num_rows)
                raw.append(sum(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)))
            yield pd.DataFrame(
                {
                    "table_name": batch["table_name"],
                    "rows": pd.Series(rows, dtype="int64"),
                    "file_size": pd.Series(stored, dtype="int64"),
                    "uncompressed_bytes": pd.Series(raw, dtype="int64"),
                }
            )

    spark = next(iter(tables.values())).sparkSession
    listing = [(name, path) for name, df in tables.items() for path in df.inputFiles()]
    files = spark.createDataFrame(listing, "table_name string, file_path string")
    sizes = files.mapInPandas(
        footer_sizes, "table_name string, rows long, file_size long, uncompressed_bytes long"
    )
    per_table = sizes.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("file_size").alias("compressed_bytes"),
        F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
    )
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.bround(F.coalesce("uncompressed_bytes", F.lit(0)) / F.lit(MIB), 3).cast("double").alias("uncompressed_size_mb"),
        F.bround(F.coalesce("compressed_bytes", F.lit(0)) / F.lit(MIB), 3).cast("double").alias("compressed_size_mb"),
    )


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Columns of one table in stored order with type and non-null count, from one aggregate scan."""
    return non_null_counts(name, df, df.columns).select("table_name", "ordinal", "column_name", "data_type", "non_null_count")


def non_null_counts(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column of ``columns``: its ordinal in the list, type and non-null values."""
    scanned = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)])
    profile = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return scanned.select(F.explode(profile).alias("_c")).select(F.lit(name).alias("table_name"), "_c.*")


def column_inventory(spark: SparkSession, base_dir: str, names) -> DataFrame:
    """Columns of the named stored tables; an unknown table raises TableNotFound."""
    frames = {name: store.read_table(spark, base_dir, name, declared=False) for name in names}
    return store.union_all([column_profile(name, df) for name, df in frames.items()])


def cursor_of(df: DataFrame, column: str = "block_number") -> DataFrame:
    """One row: the next block to fetch, max + 1, or 0 for an empty table. Only that column is read."""
    return df.agg(F.coalesce(F.max(column) + 1, F.lit(0)).cast("long").alias("cursor"))


def next_block(df: DataFrame, column: str = "block_number") -> int:
    """max + 1 of ``column``, or 0 for an empty table."""
    return cursor_of(df, column).first()["cursor"]


def resume_cursors(spark: SparkSession, base_dir: str, names) -> DataFrame:
    """Each table's resume cursor, one row per name; a missing table gives 0, any other error raises."""
    found = {name: store.read_if_exists(spark, base_dir, name) for name in names}
    missing = spark.createDataFrame([(0,)], "cursor long")
    parts = [(missing if df is None else cursor_of(df)).select(F.lit(name).alias("table_name"), "cursor") for name, df in found.items()]
    return store.union_all(parts)
