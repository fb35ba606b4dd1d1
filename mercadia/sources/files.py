"""CSV and Parquet sources and sinks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of exported and received files: headed UTF-8, fields quoted
# where needed, inner quotes doubled, null as an empty unquoted field and
# empty text as a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On write an empty text is printed as a quoted empty field; on read such a
# field is read back as empty text (and an unquoted empty field as null).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# The reader hands an unquoted empty field over as its null marker and a
# quoted empty field as empty text; a marker that cannot occur in text keeps
# the two apart.  A line that does not fit the schema fails the read.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV files under ``path``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read headed CSV files with a declared schema.

    ``multiline`` is needed when quoted fields hold line breaks (free text);
    it makes each file a single task, so use it only for such tables.  A
    byte-order mark at the start of a file is skipped by the reader.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def csv_position() -> Column:
    """Table-order position of a CSV row: (file name, split start, row id).

    CSV has no row index column; within one split rows are read in order,
    and splits of a file are ordered by their start offset.
    """
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Snappy Parquet under ``path``."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)
