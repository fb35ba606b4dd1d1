"""Exact links within large groups of candidates, compared in blocks.

Items that share a frequent key form a group, cut into blocks of about
``BLOCK``.  First every item is compared with the group's first block.  In a
group of near copies that joins nearly all; the items outside the group's
largest component are then compared with every block, which makes the result
exact.  A task holds two blocks, never a group, and returns only links enough
to connect what it has found to be alike.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.llm.linking import connected_components

BLOCK = 256

# From the texts of two blocks, a matrix of which are linked.
Compare = Callable[[pa.Array, pa.Array], np.ndarray]


def spanning(linked: np.ndarray) -> np.ndarray:
    """Links enough to connect everything that ``linked`` connects: a search from each unseen row."""
    kept = np.zeros_like(linked)
    row_left, column_left = np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for first in range(linked.shape[0]):
        waiting = [first] if row_left[first] else []
        row_left[first] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & column_left):
                column_left[column] = False
                kept[row, column] = True
                rows = np.flatnonzero(linked[:, column] & row_left)
                row_left[rows] = False
                kept[rows, column] = True
                waiting.extend(rows.tolist())
    return kept


def _compare_blocks(rows: DataFrame, compare: Compare) -> DataFrame:
    """Links between the asking and the other items that share a ``task``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        left, right = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        texts = (side.column("text").combine_chunks() for side in (left, right))
        i, j = np.nonzero(spanning(compare(*texts)))
        return pa.table({"a": left.column("node").take(i), "b": right.column("node").take(j)})

    return rows.groupBy("task").applyInArrow(run, "a long, b long")


def link_large_groups(shared: DataFrame, texts: DataFrame, compare: Compare) -> DataFrame:
    """Links ``a, b`` among items given as ``node, first`` (the smallest item of a shared key).

    ``texts`` holds ``node, text``.
    """
    groups = connected_components(shared, "node", "first").withColumnRenamed("component", "grp")
    sizes = groups.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(sizes, "grp").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).join(texts, "node").checkpoint()
    )
    if members.isEmpty():
        return members.select(F.col("node").alias("a"), F.col("node").alias("b"))
    asking = members.withColumn("asks", F.lit(True)).withColumn("task", F.xxhash64("grp", "block"))
    hub = members.where("block = 0").withColumn("asks", F.lit(False))
    hub = hub.withColumn("task", F.explode(F.expr("transform(sequence(0, blocks - 1), i -> xxhash64(grp, i))")))
    columns = ["task", "asks", "node", "text"]
    links = _compare_blocks(asking.select(columns).unionByName(hub.select(columns)), compare).checkpoint()

    joined = members.select("grp", "node", "blocks").join(connected_components(links), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    largest = joined.groupBy("grp", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("grp").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest")
    )
    apart = joined.join(largest, "grp").where("component != largest").select("node")
    # Blocks of what is left, each sent to meet every block of its group.
    left = members.join(apart, "node", "left_semi").withColumn("asks", F.lit(True))
    counts = left.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    left = left.join(counts, "grp").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), "parts"))
    left = left.withColumn("task", F.explode(F.expr("transform(sequence(0, blocks - 1), i -> xxhash64(grp, i, part))")))
    others = members.join(counts, "grp").withColumn("asks", F.lit(False))
    others = others.withColumn(
        "task", F.explode(F.expr("transform(sequence(0, parts - 1), i -> xxhash64(grp, block, cast(i as bigint)))"))
    )
    return links.unionByName(_compare_blocks(left.select(columns).unionByName(others.select(columns)), compare))
