"""Joins to the version of a record that was valid at a given time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, versions: DataFrame, key: str, time: str, columns: dict[str, str]) -> DataFrame:
    """``events`` with columns of the version valid at ``time``: ``valid_from <= time < valid_to``.

    ``columns`` maps columns of ``versions`` to their new names.  The join is
    hashed on ``key`` and the interval only tested on rows that share it, so
    no range join is needed and a busy key can be split.  Events outside all
    versions of their key, or without a time, get nulls; where versions don't
    overlap, every event gives one row.
    """
    held = versions.select(
        F.col(key).alias("__key"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        *[F.col(old).alias(new) for old, new in columns.items()],
    )
    valid = (F.col(key) == F.col("__key")) & (F.col("__from") <= F.col(time)) & (F.col(time) < F.col("__to"))
    return events.join(held, valid, "left").drop("__key", "__from", "__to")
