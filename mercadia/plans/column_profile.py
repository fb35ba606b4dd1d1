"""A profile of every column of a table, in one pass and bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType

from mercadia.functions.formatting import fixed_text

# Size of the distinct-count sketches, as a power of two; their standard error is 0.8 %.
DISTINCT_SIZE = 14
# Values that may be counted at once: a value's count is off by at most 1/7500 of the rows.
TRACKED_VALUES = 10_000


def _as_text(value: Column, kind: DataType) -> Column:
    return fixed_text(value, kind.scale) if isinstance(kind, DecimalType) else value.cast("string")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, least, greatest, median and most frequent value.

    Counts, least and greatest value are exact.  Distinct values, median and
    most frequent value come from sketches that tasks build and merge.
    """
    profiles = []
    for i, field in enumerate(table.schema):
        column, kind = F.col(f"`{field.name}`"), field.dataType
        least = F.min(column)
        median = F.percentile_approx(column, 0.5, 10_000) if isinstance(kind, NumericType) else F.lit(None)
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(column.cast("string"), F.lit(DISTINCT_SIZE)))
        # Nulls would be counted as a value.
        frequent = F.expr(f"approx_top_k(`{field.name}`, 1, {TRACKED_VALUES}) FILTER (WHERE `{field.name}` IS NOT NULL)")
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("num_rows"),
                F.count_if(column.isNull()).alias("num_nulls"),
                F.least(F.coalesce(distinct, F.lit(0)), F.count(column)).alias("num_distinct"),
                _as_text(least, kind).alias("min_value"),
                _as_text(F.max(column), kind).alias("max_value"),
                (_as_text(median, kind) if isinstance(kind, NumericType) else median.cast("string")).alias("median_value"),
                # No value stands out where all are about as frequent.
                _as_text(F.coalesce(F.get(frequent["item"], F.lit(0)), least), kind).alias("top_value"),
            ).alias(f"c{i}")
        )
    found = table.agg(*profiles)
    return found.select(F.lit(name).alias("table_name"), F.inline(F.array(*found.columns)))
