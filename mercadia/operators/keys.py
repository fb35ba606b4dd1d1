"""Dense surrogate keys without moving the rows.

A global ``row_number()`` would send every row to one task.  Instead the
input is checkpointed to the shared ``spark.checkpoint.dir``, which fixes its
partitions.  Each partition's rows are numbered where they lie, and the
number of rows in all earlier partitions is added; those offsets, one row
per partition, are the only thing that is broadcast.

Upstream joins run once, the lineage is cut, and a lost executor re-reads
the checkpoint, so a recomputed partition yields the same keys.  Which row
gets which key is not defined beyond that.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row's place in its partition in the lower 33 bits.
_PLACE_BITS = 33


def with_dense_key(df: DataFrame, key_name: str, first: bool = True) -> DataFrame:
    """Add ``key_name``: distinct integers 1..N over the N rows of ``df``.

    With ``first`` the key becomes the first column, else the last.
    """
    from mercadia.plans.storage import shared_dir

    shared_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    counts = fixed.groupBy(F.spark_partition_id().alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    placed = fixed.select("*", F.spark_partition_id().alias("__part"), place.alias("__place"))
    key = (F.col("__off") + F.col("__place") + 1).cast("bigint").alias(key_name)
    columns = [F.col(f"`{c}`") for c in df.columns]
    return placed.join(F.broadcast(offsets), "__part").select(*([key, *columns] if first else [*columns, key]))
