"""Keep the first row of each key, in table order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order_col``.

    Implemented as an aggregation of ``min(struct(order, row...))`` per key,
    which Spark plans with a partial aggregate before the shuffle: a key
    repeated on many rows (even a third of the table) is reduced to one row
    per input partition before anything moves, so no single task receives
    all of its rows.  Rows with a null key form one group, like SQL.
    ``order_col`` must be unique per row (e.g. the table position ``_pos``).
    The result keeps every column of ``df``, ``order_col`` included.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    # Expressions are passed as SQL text: one call per expression, however
    # many columns the table has.
    packed = ", ".join([f"`{order_col}` AS __o", *[f"`{c}`" for c in rest]])
    unpacked = {order_col: "__first.__o", **{c: f"__first.`{c}`" for c in rest}}
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"min(struct({packed}))").alias("__first"))
        .selectExpr(*[f"`{c}`" if c in keys else f"{unpacked[c]} AS `{c}`" for c in df.columns])
    )
