"""Relational helpers: orphan rows, insert-if-absent and top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
                null_is_orphan: bool = False) -> DataFrame:
    """Rows of ``child`` whose ``key`` matches no ``parent`` row.

    ``null_is_orphan`` decides whether a null key counts as unmatched
    (``LEFT JOIN ... IS NULL``) or is skipped (``NOT IN``).  The parent side
    is reduced to its distinct keys first, so a parent with repeated keys
    does not multiply anything.
    """
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    unmatched = child.join(keys, key, "left_anti")
    if not null_is_orphan:
        unmatched = unmatched.where(F.col(key).isNotNull())
    return unmatched


def count_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
                  null_is_orphan: bool = False, name: str = "orphans") -> DataFrame:
    """One row with the number of ``child`` rows whose ``key`` matches no ``parent`` row.

    Rows are counted per key first, so the join moves one row per key and
    task however often a key occurs.  Null keys count as in
    :func:`orphan_rows`.
    """
    counted = child.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    missing = orphan_rows(counted, key, parent, parent_key, null_is_orphan)
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias(name))


def insert_if_absent(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``existing`` plus the rows of ``new`` whose ``keys`` it lacks."""
    return existing.unionByName(new.join(existing.select(*keys), list(keys), "left_anti"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when
    the answer is no; a larger side is returned unmarked and the join falls
    back to the planner's measured choice (a shuffle join).  Use it for
    lookups whose size the data decides, such as a calendar spanning the
    first to the last purchase day: joining a large fact to a few hundred
    days by a shuffle would put each day's rows in one task.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def update_rows(
    df: DataFrame,
    condition: Column,
    changes: dict[str, Column],
    touched: str | None = None,
    touched_value: Column | None = None,
) -> DataFrame:
    """A new snapshot of ``df`` with ``changes`` applied where ``condition`` holds.

    Parquet tables have no in-place update, so the result is the whole table
    with changed values; write it as a new snapshot.  Rows where the
    condition is false or null stay as they are.  With ``touched`` (e.g.
    ``updated_at``) that column is set to ``touched_value`` on changed rows.
    """
    hit = F.coalesce(condition, F.lit(False))
    assignments = dict(changes)
    if touched is not None:
        assignments[touched] = touched_value
    return df.withColumn("__hit", hit).select(
        *[
            F.when(F.col("__hit"), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )
