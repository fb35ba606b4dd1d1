"""Reading raw source tables with their table order.

Several rules keep "the first row" of a key, where first means earliest in
table order: files by name, then rows by position inside the file.  Spark
DataFrames are unordered, so the readers attach that order as an explicit
column, ``_pos``, which sorts in table order.  Parquet exposes each row's file
and exact row index through the hidden ``_metadata`` column, so capturing the
order costs no extra pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadia.sources.schemas import RAW_SCHEMAS

POS = "_pos"


def table_path(root: str, name: str) -> str:
    """Location of a raw table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_position() -> Column:
    """Table-order position of a Parquet row: file name, then path, then row index."""
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_table_order(df: DataFrame) -> DataFrame:
    """``df`` (a Parquet scan) plus ``_pos``, which sorts in table order.

    The scan itself knows each row's file and place, so this needs no file
    listing and no join.  Files of one name in different folders are told
    apart by their paths.
    """
    return df.withColumn(POS, parquet_position())


def read_raw(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    With ``with_position`` the frame also carries ``_pos`` (see
    :func:`with_table_order`).  Columns beyond the declared ones are
    ignored; a missing declared column fails the read.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    df = df.select(*[F.col(f.name) for f in schema.fields])
    return with_table_order(df) if with_position else df


def drop_position(df: DataFrame) -> DataFrame:
    """The frame without its ordering column."""
    return df.drop(POS)


# Raw tables whose text fields may hold line breaks inside quotes; reading
# them as CSV needs the (unsplittable) multi-line mode.
MULTILINE_TABLES = {"order_reviews"}


def read_raw_csv(
    spark: SparkSession,
    root: str,
    name: str,
    with_position: bool = False,
    file_name: str | None = None,
) -> DataFrame:
    """Read raw table ``name`` from a headed CSV file under ``root``.

    ``file_name`` defaults to ``<name>.csv``.  Columns are typed by the
    declared schema (zip codes stay text with their leading zeros; an empty
    field is null).  With ``with_position`` the frame carries ``_pos`` in
    table order: file name, split start, then row order within the split.
    """
    from mercadia.sources.files import csv_position, read_csv

    schema = RAW_SCHEMAS[name]
    df = read_csv(spark, f"{root.rstrip('/')}/{file_name or name + '.csv'}", schema,
                  multiline=name in MULTILINE_TABLES)
    cols = [F.col(f.name) for f in schema.fields]
    if with_position:
        cols.append(csv_position().alias(POS))
    return df.select(*cols)


def csv_reader(
    spark: SparkSession, root: str, file_names: dict[str, str] | None = None
) -> Callable[[str, bool], DataFrame]:
    """A reader of raw tables by name (and a flag for ``_pos``) over the CSV files in ``root``.

    ``file_names`` maps table names to files not called ``<name>.csv``.
    """
    names = file_names or {}

    def read(name: str, with_position: bool) -> DataFrame:
        return read_raw_csv(spark, root, name, with_position, names.get(name))

    return read
