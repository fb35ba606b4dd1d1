"""Parsing and arithmetic for the warehouse's time columns."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of time text: YYYY-MM-DD HH:MM:SS, no zone.  \z is
# the very end; $ would also match before a closing line break.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_time_text(col: Column) -> Column:
    """Time text to ``timestamp_ntz``; anything else becomes null.

    Text must match ``YYYY-MM-DD HH:MM:SS`` exactly and name a real instant
    (no 30 February, no hour 24).  Empty text, other layouts and junk such as
    ``0000-00-00 00:00:00`` give null instead of failing the job.
    """
    return F.when(col.rlike(TIME_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Two hours late gives 0 and two hours early gives -1; null if either end
    is null.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")


def yyyymmdd(col: Column) -> Column:
    """Integer day key ``yyyyMMdd`` of a date or timestamp; null stays null."""
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock value given.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
