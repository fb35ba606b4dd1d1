"""Small raw tables built in tests, in table order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercadia.sources.raw import POS
from mercadia.sources.schemas import RAW_SCHEMAS


def raw_frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Raw table ``name`` from ``rows``, carrying their list order as ``_pos``."""
    schema = StructType([*RAW_SCHEMAS[name].fields, StructField("__i", LongType())])
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema)
    pos = F.struct(F.lit(f"{name}.parquet").alias("file"), F.col("__i").alias("row"))
    return df.withColumn(POS, pos).drop("__i")
