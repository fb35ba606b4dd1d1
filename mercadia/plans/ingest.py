"""Typed operational tables from the raw source tables.

Ingestion declares types, turns time text into timestamps and keeps the
first row of the keys that the operational schema declares unique where the
raw data repeats them (customers by ``customer_id``, reviews by
``review_id``).  Every other row loads unchanged, repeated rows included.

Inputs carry the table-order column ``_pos`` (see
:mod:`mercadia.sources.raw`); outputs keep it so later steps can still pick
"first" rows.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.functions.time import parse_time_text, ts_literal
from mercadia.operators.dedup import first_per_key
from mercadia.sources.raw import POS
from mercadia.sources.schemas import TIME_TEXT_COLUMNS


def parse_time_columns(df: DataFrame, table: str) -> DataFrame:
    """Replace the time-text columns of ``table`` with parsed timestamps.

    Columns that are already timestamps (a typed table read back from the
    lake) are left as they are.
    """
    types = dict(df.dtypes)
    cols = [c for c in TIME_TEXT_COLUMNS.get(table, []) if types.get(c) == "string"]
    return df.withColumns({c: parse_time_text(F.col(c)) for c in cols}) if cols else df


def ingest_customers(raw: DataFrame) -> DataFrame:
    """Customers, first row per ``customer_id``, values exactly as given."""
    return first_per_key(raw, ["customer_id"], POS)


def ingest_orders(raw: DataFrame) -> DataFrame:
    """Order headers with their five time-text columns parsed; all rows kept."""
    return parse_time_columns(raw, "order_headers")


def ingest_order_items(raw: DataFrame) -> DataFrame:
    """Order items with ``shipping_limit_date`` parsed; all rows kept."""
    return parse_time_columns(raw, "order_items")


def ingest_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews, first row per ``review_id`` (even across orders), times parsed.

    Scores are kept as given (null, 0 and 6 included) and comment text is
    untouched.
    """
    return parse_time_columns(first_per_key(raw, ["review_id"], POS), "order_reviews")


def ingest_geolocation(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Geolocation rows unchanged plus one batch timestamp ``created_at``.

    No row is removed: the table has no key and its repeats are kept.
    """
    return raw.withColumn("created_at", ts_literal(as_of))


def ingest_table(name: str, raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The typed operational table of source ``name``."""
    if name == "customers":
        return ingest_customers(raw)
    if name == "order_headers":
        return ingest_orders(raw)
    if name == "order_items":
        return ingest_order_items(raw)
    if name == "order_reviews":
        return ingest_order_reviews(raw)
    if name == "geolocation":
        return ingest_geolocation(raw, as_of)
    return raw
