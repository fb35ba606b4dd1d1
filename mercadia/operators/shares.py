"""Each group's share of the total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadia.functions.rounding import pct_r2


def share_of_total(grouped: DataFrame, count_col: str, total: Column | None = None) -> Column:
    """``r2(count / total * 100)`` for an already aggregated frame.

    ``grouped`` has one row per group (a handful of rows: statuses, scores,
    payment types), so the empty window that sums the counts works on
    aggregated rows only.  Pass ``total`` when the denominator is not the sum
    of the shown counts.
    """
    whole = total if total is not None else F.sum(count_col).over(Window.partitionBy())
    return pct_r2(F.col(count_col), whole)
