"""Load order files as they arrive, each file once, and set bad records aside.

Every table has a folder into which headed CSV files are put.  A run reads the
files that no earlier run has read and then ends.  Which files were read stands
in a checkpoint, and rows count as stored only once their file is noted there,
so a run that stops midway neither loses nor doubles a record.

A record is bad if it has too few or too many fields or a value that does not
fit its column.  It is stored with its text and its file, and the rest of the
file is loaded.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mercadia.plans.ingest import parse_time_columns
from mercadia.sources.files import CSV_READ_OPTIONS
from mercadia.sources.schemas import RAW_SCHEMAS, typed_schema

ORDER_TABLES = ["order_headers", "order_items", "order_payments", "order_reviews"]
_RECORD = "bad_record"


def load_arriving_files(spark: SparkSession, incoming: str, root: str) -> None:
    """Load all new files under ``incoming/<table>`` into the tables stored under ``root``."""
    running = []
    for name in ORDER_TABLES:
        options = {
            **CSV_READ_OPTIONS,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _RECORD,
            "multiLine": "true",
            "recursiveFileLookup": "true",
        }
        schema = StructType([*RAW_SCHEMAS[name].fields]).add(_RECORD, StringType())
        rows = spark.readStream.schema(schema).options(**options).csv(f"{incoming}/{name}")
        typed = parse_time_columns(rows.select("*", F.col("_metadata.file_path").alias("source_file")), name)
        running.append(
            typed.withColumn("rejected", F.col(_RECORD).isNotNull())
            .writeStream.format("parquet")
            .partitionBy("rejected")
            .option("checkpointLocation", f"{root}/_progress/{name}")
            .trigger(availableNow=True)
            .start(f"{root}/{name}")
        )
    for query in running:
        query.awaitTermination()


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Declared, as a table without any record yet has no file to tell its columns.
    schema = StructType([*typed_schema(name).fields]).add(_RECORD, "string").add("source_file", "string").add("rejected", "boolean")
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def loaded_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The typed table of all good records, repeated ids included."""
    return _stored(spark, root, name).where("NOT rejected").select(*RAW_SCHEMAS[name].names)


def rejected_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``source_file, bad_record`` of all records set aside."""
    return _stored(spark, root, name).where("rejected").select("source_file", _RECORD)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Records read, loaded and rejected per table, over all runs."""
    counts = [
        _stored(spark, root, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("records_read"),
            F.count_if(~F.col("rejected")).alias("records_loaded"),
            F.count_if("rejected").alias("records_rejected"),
        )
        for name in ORDER_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
