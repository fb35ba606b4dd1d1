"""Numbers as report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency prefix of money text (Brazilian real).
MONEY_PREFIX = "R$ "


def money_text(amount: Column) -> Column:
    """'R$ ' + amount rounded half away from zero to cents, comma thousands.

    ``amount`` must already be a decimal rounded to two places (see
    :func:`mercadia.functions.rounding.round_half_up`), so no second rounding
    happens here; e.g. ``R$ 1,234,567.80``.
    """
    return F.concat(F.lit(MONEY_PREFIX), F.format_number(amount.cast("decimal(38,2)"), 2))


def fixed_text(amount: Column, digits: int) -> Column:
    """Plain decimal text with exactly ``digits`` places, no separators.

    ``amount`` must already be rounded to ``digits`` places.
    """
    return amount.cast(f"decimal(38,{digits})").cast("string")
