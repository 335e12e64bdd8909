"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens import session


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: link every larger neighbour of a
    node, then every smaller one, to the smallest neighbour. Each step is a
    minimum per node and a join, so a node with very many links is never
    gathered in one place. Every round is written to the shared folder.
    """
    spark = edges.sparkSession
    path = session.new_run_dir(spark, "components")

    def linked(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        return pairs.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))

    def keep(pairs: DataFrame, name: int) -> tuple[DataFrame, tuple]:
        pairs.distinct().write.parquet(f"{path}/{name}")
        stored = spark.read.parquet(f"{path}/{name}")
        return stored, tuple(stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    pairs, state = keep(edges.where("a != b").select(larger, smaller), 0)
    number, before = 0, None
    while state != before and state[0]:
        number, before = number + 1, state
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = linked(both, "v > u").where("u != v").distinct()
        onward = linked(pairs, "v != least")
        least = pairs.groupBy("u").agg(F.min("v").alias("v"))
        pairs, state = keep(onward.unionByName(least), number)
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
