"""Sources and sinks: declared schemas, raw readers, CSV, Parquet and JDBC."""

from mercadia.sources.files import read_csv, read_parquet, write_csv, write_parquet
from mercadia.sources.jdbc import read_jdbc, write_jdbc
from mercadia.sources.raw import POS, read_raw, table_path
from mercadia.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES, TIME_TEXT_COLUMNS, typed_schema

__all__ = [
    "read_csv",
    "read_parquet",
    "write_csv",
    "write_parquet",
    "read_jdbc",
    "write_jdbc",
    "POS",
    "read_raw",
    "table_path",
    "RAW_SCHEMAS",
    "SOURCE_TABLES",
    "TIME_TEXT_COLUMNS",
    "typed_schema",
]
