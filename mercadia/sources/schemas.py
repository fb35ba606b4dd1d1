"""Declared schemas of the raw source tables and the typed operational tables.

Raw tables arrive with time values as text ("time text"), money as
decimal(10,2) and coordinates as decimal(11,8).  Reading with a declared
schema (instead of inferring one) keeps zip codes as text with their leading
zeros and fails fast when a source changes shape.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
I = IntegerType()
MONEY = DecimalType(10, 2)
COORD = DecimalType(11, 8)
TS = TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "order_headers": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", S),
        ("order_approved_at", S),
        ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "etl_runs": _schema(
        ("etl_id", LongType()),
        ("etl_name", S),
        ("start_time", TS),
        ("end_time", TS),
        ("status", S),
        ("records_processed", I),
        ("error_message", S),
    ),
}

# The nine source tables in load order: parents before children.
SOURCE_TABLES = [
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
]

# Time-text columns of each source table; they become timestamp_ntz on ingest.
TIME_TEXT_COLUMNS: dict[str, list[str]] = {
    "order_headers": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}


def typed_schema(table: str) -> StructType:
    """Schema of a source table after ingestion: time text becomes timestamps."""
    times = set(TIME_TEXT_COLUMNS.get(table, []))
    return StructType(
        [StructField(f.name, TS if f.name in times else f.dataType, True) for f in RAW_SCHEMAS[table].fields]
    )
