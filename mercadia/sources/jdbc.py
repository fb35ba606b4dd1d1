"""Relational databases as sources and sinks, through Spark's JDBC source.

A database table (or a caller's query) is read in parallel slices of a
numeric or date split column: Spark's JDBC source gives the first slice
every value below the second bound *and* the null values, and the last
slice every value from its lower edge upwards, so rows with a null or
out-of-bounds split value are neither lost nor doubled.
"""

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    split_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_slices: int = 1,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table or a query's rows, in ``num_slices`` parallel slices.

    Pass exactly one of ``table`` and ``query``.  Without a split column the
    read is a single slice.  Bounds only shape the slices; they never filter.
    """
    if (table is None) == (query is None):
        raise ValueError("pass exactly one of table and query")
    source = table if table is not None else f"({query}) AS q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column and num_slices > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a split column needs both bounds")
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_slices))
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 1000,
    truncate: bool = False,
    properties: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to a database table in batches of ``batch_size`` rows.

    ``mode='overwrite'`` with ``truncate`` empties the table instead of
    dropping it, so its declared constraints stay.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size).option("truncate", str(truncate).lower())
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
