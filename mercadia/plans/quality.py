"""Data-quality checks: constraints, integrity, orphans, nulls and profiles.

Each check returns a DataFrame computed on Spark - counts per rule, per key
or per table - never a printout.  Checks that span several tables build one
small frame per table and stack them with ``unionByName``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from mercadia.operators.relational import count_orphans
from mercadia.operators.shares import share_of_total

# Keys that the operational schema declares unique, per source table.
PRIMARY_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "category_translation": ["product_category_name"],
}
# Columns declared NOT NULL besides the key columns.
NOT_NULL = {"customers": ["customer_unique_id"], "order_headers": ["customer_id"]}
# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
]
# Declared maximum lengths in characters.
MAX_LENGTHS = {
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 2,
    },
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100, "seller_state": 2},
    "order_headers": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 20},
    "order_reviews": {"review_id": 50, "order_id": 50},
    "geolocation": {"geolocation_zip_code_prefix": 10, "geolocation_city": 100, "geolocation_state": 2},
    "category_translation": {"product_category_name": 100},
}

VIOLATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("column_name", StringType()),
        StructField("violations", LongType()),
    ]
)


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_rule_metrics(name: str) -> list[tuple[str, str, Column]]:
    """(rule, column, violation count) of the rules checked row by row.

    Not-null and length rules need no shuffle: they can be counted during
    any pass over the table (e.g. as observed metrics of its write).
    """
    rules = []
    for c in PRIMARY_KEYS.get(name, []) + NOT_NULL.get(name, []):
        rules.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in MAX_LENGTHS.get(name, {}).items():
        rules.append(("max_length", c, F.count_if(F.char_length(F.col(c)) > n)))
    return rules


def _violation_rows(name: str, one: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(col).alias("column_name"),
            F.col(f"v{i}").cast("long").alias("violations"),
        )
        for i, (rule, col) in enumerate(labels)
    ]
    return one.select(F.inline(F.array(*rows)))


def _rules_of_table(name: str, df: DataFrame, with_row_rules: bool = True) -> DataFrame | None:
    """Key (and, optionally, not-null and length) violations of one table in one scan."""
    aggs, labels = [], []
    key = PRIMARY_KEYS.get(name)
    if key:
        aggs.append(F.count(F.lit(1)) - F.count_distinct(*key))
        labels.append(("primary_key", ",".join(key)))
    if with_row_rules:
        for rule, col, metric in row_rule_metrics(name):
            aggs.append(metric)
            labels.append((rule, col))
    if not aggs:
        return None
    one = df.agg(*[a.alias(f"v{i}") for i, a in enumerate(aggs)])
    return _violation_rows(name, one, labels)


def _foreign_key_rows(raw: dict[str, DataFrame]) -> list[DataFrame]:
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child in raw and parent in raw:
            frames.append(
                count_orphans(raw[child], col, raw[parent], pcol, name="violations").select(
                    F.lit(child).alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit(col).alias("column_name"),
                    F.col("violations").cast("long"),
                )
            )
    return frames


def key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and foreign-key violations only (the rules that need a shuffle).

    These read only key columns; the row-by-row rules can be counted during
    another pass (see :func:`row_rule_metrics`).
    """
    frames = [f for name, df in raw.items() if (f := _rules_of_table(name, df, with_row_rules=False)) is not None]
    return _stack(frames + _foreign_key_rows(raw))


def check_constraints(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source schema's key, not-null, foreign-key and length rules.

    One row per rule, zero counts included.  A foreign-key violation is a
    non-null value with no parent row (an anti join against the parent's
    distinct keys).  Nothing is dropped or fixed.
    """
    frames = [f for name, df in raw.items() if (f := _rules_of_table(name, df)) is not None]
    return _stack(frames + _foreign_key_rows(raw))


def referential_integrity(
    fact: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Orphan counts of the order fact's four keys; a null key is not an orphan."""
    checks = [
        ("customer_key", customers, "customer_key"),
        ("product_key", products, "product_key"),
        ("seller_key", sellers, "seller_key"),
        ("purchase_date_key", calendar, "date_key"),
    ]
    frames = [
        count_orphans(fact, col, dim, dcol).select(F.lit(col).alias("key_column"), "orphans", (F.col("orphans") == 0).alias("passed"))
        for col, dim, dcol in checks
    ]
    return _stack(frames)


def orphan_report(fact: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item-fact rows with no customer, product or seller row (null counts)."""
    checks = [
        ("Órdenes sin cliente", "customer_key", customers),
        ("Órdenes sin producto", "product_key", products),
        ("Órdenes sin vendedor", "seller_key", sellers),
    ]
    frames = [
        count_orphans(fact, col, dim, null_is_orphan=True, name="count").select(F.lit(label).alias("issue"), "count")
        for label, col, dim in checks
    ]
    return _stack(frames)


def orphan_customer_count(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer key matches no dimension row (null counts)."""
    return count_orphans(fact, "customer_key", customers, null_is_orphan=True, name="huerfanos")


def null_profile(fact: DataFrame) -> DataFrame:
    """Total rows and null counts of three keys, price and review score."""
    cols = ["customer_key", "product_key", "seller_key", "price", "review_score"]
    return fact.agg(
        F.count(F.lit(1)).alias("total_registros"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in cols],
    )


def score_distribution(fact: DataFrame) -> DataFrame:
    """Rows and share per non-null review score, best first."""
    grouped = fact.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("cantidad")
    )
    return grouped.select(
        "review_score", "cantidad", share_of_total(grouped, "cantidad").alias("porcentaje")
    ).orderBy(F.col("review_score").desc())


def duplicate_keys(dimension: DataFrame, natural_key: str = "customer_id") -> DataFrame:
    """Natural keys holding more than one current row (a broken history)."""
    return (
        dimension.where(F.col("is_current"))
        .groupBy(natural_key)
        .agg(F.count(F.lit(1)).alias("duplicados"))
        .where(F.col("duplicados") > 1)
    )


def undelivered_orders(fact: DataFrame, k: int = 100) -> DataFrame:
    """Up to ``k`` item rows with no delivery day key (a sample, not a ranking)."""
    return fact.where(F.col("delivery_date_key").isNull()).select(
        "order_id", "purchase_date_key", "delivery_date_key"
    ).limit(k)


def created_on(tables: dict[str, DataFrame], day) -> DataFrame:
    """Rows per table whose ``created_at`` falls on ``day``."""
    frames = [
        df.agg(F.count_if(F.to_date("created_at") == F.lit(day)).alias("creados_hoy")).select(
            F.lit(name).alias("tabla"), "creados_hoy"
        )
        for name, df in tables.items()
    ]
    return _stack(frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table as one labelled list (tabla, registros)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias("tabla"), "registros")
        for name, df in tables.items()
    ]
    return _stack(frames)


PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("num_columns", IntegerType()),
        StructField("column_names", StringType()),
        StructField("size_bytes", LongType()),
    ]
)


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count, column names and stored bytes per table, plus TOTAL.

    One pass per table: rows are counted per file and the file sizes (from
    the ``_metadata`` column) summed over those files, so no file listing
    runs on the driver.  A table with no rows in a file does not see that
    file's bytes.
    """
    frames = []
    for name, df in tables.items():
        cols = list(df.columns)
        per_file = df.groupBy(F.col("_metadata.file_path").alias("__file")).agg(
            F.count(F.lit(1)).alias("__rows"), F.max(F.col("_metadata.file_size")).alias("__size")
        )
        frames.append(
            per_file.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("__size"), F.lit(0)).cast("long").alias("size_bytes"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(cols)).cast("int").alias("num_columns"),
                F.lit(", ".join(cols)).alias("column_names"),
                "size_bytes",
            )
        )
    per_table = _stack(frames)
    total = per_table.agg(
        F.lit("TOTAL").alias("table_name"),
        F.sum("rows").cast("long").alias("rows"),
        F.lit(None).cast("int").alias("num_columns"),
        F.lit(None).cast("string").alias("column_names"),
        F.sum("size_bytes").cast("long").alias("size_bytes"),
    )
    return per_table.unionByName(total)


__all__ = [
    "check_constraints",
    "referential_integrity",
    "orphan_report",
    "orphan_customer_count",
    "null_profile",
    "score_distribution",
    "duplicate_keys",
    "undelivered_orders",
    "created_on",
    "row_counts",
    "table_profile",
]
