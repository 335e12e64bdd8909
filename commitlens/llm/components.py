"""Comparisons between bounded blocks of rows, and the groups that their links make."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators import graph

#: Rows of a block are compared with one other block at a time, so a task holds at most two blocks.
BLOCK_ROWS = 512


def compare_blocks(
    members: DataFrame, pairs: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray], may_link: str = "true"
) -> DataFrame:
    """Links between the rows of paired blocks, as `id`, `links` and `root`, the least id of their local component.

    `members` has `block`, `id`, `copies` and whatever `compare` reads; `pairs` has `left` <= `right`, each
    pair once. `compare` gets both blocks (the same one twice if they are equal) and returns a matrix of
    booleans. `links` counts the copies of all rows linked to a row. `may_link` is a condition on the columns of `members`
    and `pairs`: between different blocks, only rows that meet it are brought together.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        left = rows[rows.block == rows.left.iloc[0]].reset_index(drop=True)
        same = rows.left.iloc[0] == rows.right.iloc[0]
        right = left if same else rows[rows.block == rows.right.iloc[0]].reset_index(drop=True)
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        found = compare(left, right)
        if same:
            np.fill_diagonal(found, False)
        a, b = left.id.to_numpy(), right.id.to_numpy()
        i, j = np.nonzero(found)
        root_a, root_b = a.copy(), b.copy()
        while len(i):
            least = np.minimum(root_a[i], root_b[j])
            before = root_a.sum(dtype=np.float64) + root_b.sum(dtype=np.float64)
            np.minimum.at(root_a, i, least)
            np.minimum.at(root_b, j, least)
            if same:
                root_a = root_b = np.minimum(root_a, root_b)
            if root_a.sum(dtype=np.float64) + root_b.sum(dtype=np.float64) == before:
                break
        out = [pd.DataFrame({"id": a, "links": found @ right.copies.to_numpy(), "root": root_a})]
        if not same:
            out.append(pd.DataFrame({"id": b, "links": found.T @ left.copies.to_numpy(), "root": root_b}))
        out = pd.concat(out)
        return out[out.links > 0]

    sides = pairs.withColumn("side", F.explode(F.array_distinct(F.array("left", "right"))))
    met = sides.join(members, F.expr(f"side = block and (left = right or ({may_link}))"))
    return met.select("left", "right", *members.columns).groupBy("left", "right").applyInPandas(run, "id long, links long, root long")


def link_copies(members: DataFrame, found: DataFrame) -> DataFrame:
    """Carry links between distinct rows over to their copies.

    `members` has `id`, its representative `first` (null for rows that link with nothing) and `copies`, the
    rows that `first` stands for. Returns its other columns with `id`, `n_links` and `component_id`.
    """
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    edges = found.select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = graph.components(edges).withColumnRenamed("node", "first")
    others = [c for c in members.columns if c not in ("first", "copies")]
    return (
        members.join(links.join(groups, "first", "left"), "first", "left")
        .select(
            *others,
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
    )
