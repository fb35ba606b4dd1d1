"""Exact means, ratios and half-away-from-zero rounding.

Reports round a ratio of two aggregates (a sum over a count, or a count over
a count) to a fixed number of decimals, half away from zero, *from the exact
value*.  Dividing first and rounding the quotient would round twice: a
decimal quotient is already rounded at its sixth place, a double quotient is
binary.  Here the ratio is rounded with integer arithmetic on decimal(38,0)
values, which is exact for any realistic table size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
# Sums are taken over values with at most this many decimals (money has two).
_NUM_SCALE = 4


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of non-negative integral decimals (b > 0), exact."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` is an integral or decimal value with at most four decimals,
    ``den`` an integral count.  Returns ``decimal(38, digits)``; null when
    either side is null or ``den`` is not positive.
    """
    unit = 10**_NUM_SCALE
    n = (num.cast(f"decimal(38,{_NUM_SCALE})") * F.lit(unit)).cast(_INT)
    d = (den.cast(_INT) * F.lit(unit)).cast(_INT)
    scaled = F.abs(n) * F.lit(2 * 10**digits)
    q = _idiv((scaled + d).cast(_INT), (d * F.lit(2)).cast(_INT))
    signed = F.when(n < 0, -q).otherwise(q)
    # Dividing a decimal(38,0) would keep only six places (Spark's precision
    # rule); a decimal(38, digits) dividend keeps ``digits`` places exactly.
    value = (signed.cast(f"decimal(38,{digits})") / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when((d > 0) & n.isNotNull(), value)


def ratio_r2(num: Column, den: Column) -> Column:
    """``r2(num / den)`` as a double, rounded exactly (see module notes)."""
    return round_half_up(num, den, 2).cast("double")


def pct_r2(part: Column, whole: Column) -> Column:
    """``r2(part / whole * 100)`` as a double; null when ``whole`` is 0."""
    return ratio_r2(part * F.lit(100), whole)


def exact_mean(col: Column) -> Column:
    """Mean over non-null values as a double; null when there are none.

    The sum is exact (decimal or long) and divided once, so the result is
    the exact mean rounded to the nearest double.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def mean_r2(col: Column) -> Column:
    """``r2(mean(col))`` over non-null values, as a double."""
    return ratio_r2(F.sum(col), F.count(col))
