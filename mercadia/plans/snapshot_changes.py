"""What was added, removed and changed between two snapshots of a table.

All rows of a key are compared as a whole, in any order and with repeats
counted.  Each side is reduced to a count and two sums of hashes per key before
anything is shuffled, so a key with very many rows costs no more than another.
Only the rows of keys that differ are read again and stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadia.plans.storage import publish, shared_dir

STATES = ["keys_added", "keys_removed", "keys_changed", "keys_unchanged"]


def _hashes(columns: list[str]) -> list[Column]:
    """Two independent hashes; a null counts as a value of its own."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def compare_snapshots(older: DataFrame, newer: DataFrame, keys: list[str] | None, root: str, name: str) -> DataFrame:
    """One row with the number of keys in each of :data:`STATES`.

    Both snapshots have the same columns; without ``keys`` all columns together
    are the key.  The rows of added, removed and changed keys are stored as
    table ``name`` under ``root`` with their ``state`` and ``side``, so changed
    ones stand there as ``before`` and ``after``.
    """
    shared_dir(newer.sparkSession)
    columns = newer.columns
    one, two = _hashes(keys or columns)
    sides = older.select(*columns, F.lit("before").alias("side")).unionByName(newer.select(*columns, F.lit("after").alias("side")))
    keyed = sides.withColumns({"__k1": one, "__k2": two})
    # Parts of the hashes, so that their sums cannot overflow.
    rows = [F.shiftrightunsigned(h, 24) for h in _hashes(columns)]

    def figures(side: str) -> Column:
        mine = F.col("side") == side
        return F.struct(F.count_if(mine), *[F.coalesce(F.sum(F.when(mine, r)), F.lit(0)) for r in rows])

    before, after = F.col("before"), F.col("after")
    state = (
        F.when(before["col1"] == 0, STATES[0]).when(after["col1"] == 0, STATES[1]).when(before != after, STATES[2]).otherwise(STATES[3])
    )
    named = [figures(side).cast("struct<col1:bigint,col2:bigint,col3:bigint>").alias(side) for side in ("before", "after")]
    states = keyed.groupBy("__k1", "__k2").agg(*named).select("__k1", "__k2", state.alias("state")).checkpoint()
    differing = states.where(F.col("state") != STATES[3])
    publish(keyed.join(differing, ["__k1", "__k2"]).drop("__k1", "__k2"), root, name)
    return states.agg(*[F.count_if(F.col("state") == s).alias(s) for s in STATES])
