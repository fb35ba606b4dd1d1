"""The seven cleaned tables.

Each function takes a raw table that carries its table order (``_pos``) and
applies ingestion and cleaning in one plan, so a key is deduplicated once.
Steps run in the documented order: for example reviews keep the first row
per ``review_id`` *before* invalid scores are dropped, so an id whose first
row has score 6 disappears even when a later row is valid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.functions.text import normalize_city, upper_state
from mercadia.operators.dedup import first_per_key
from mercadia.plans.ingest import ingest_customers, ingest_order_reviews, parse_time_columns
from mercadia.sources.raw import POS

# Product measures whose nulls become 0.
PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
# Category given to products without one.
NO_CATEGORY = "sin_categoria"


def clean_customers(raw: DataFrame) -> DataFrame:
    """First row per id; drop rows without id or zip; upper state; strip city."""
    first = ingest_customers(raw)
    return first.where(F.col("customer_id").isNotNull() & F.col("customer_zip_code_prefix").isNotNull()).withColumns(
        {
            "customer_state": upper_state(F.col("customer_state")),
            "customer_city": normalize_city(F.col("customer_city")),
        }
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """First row per id; seven measures null to 0; null category to sin_categoria."""
    first = first_per_key(raw, ["product_id"], POS)
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in PRODUCT_MEASURES}
    fills["product_category_name"] = F.coalesce(F.col("product_category_name"), F.lit(NO_CATEGORY))
    return first.withColumns(fills)


def clean_sellers(raw: DataFrame) -> DataFrame:
    """First row per id; upper state; strip city; null zips are kept."""
    first = first_per_key(raw, ["seller_id"], POS)
    return first.withColumns(
        {
            "seller_state": upper_state(F.col("seller_state")),
            "seller_city": normalize_city(F.col("seller_city")),
        }
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """First row per order; parse five timestamps; lower-case status (no trim)."""
    first = first_per_key(raw, ["order_id"], POS)
    return parse_time_columns(first, "order_headers").withColumn("order_status", F.lower("order_status"))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping limit; keep non-negative price and freight; no dedup."""
    return parse_time_columns(raw, "order_items").where((F.col("price") >= 0) & (F.col("freight_value") >= 0))


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """Lower-case type; keep non-negative value and positive installments."""
    return raw.withColumn("payment_type", F.lower("payment_type")).where(
        (F.col("payment_value") >= 0) & (F.col("payment_installments") > 0)
    )


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    """First row per review id, parse two timestamps, then keep scores 1..5."""
    return ingest_order_reviews(raw).where(F.col("review_score").between(1, 5))


CLEANERS = {
    "customers": ("customers", clean_customers),
    "products": ("products", clean_products),
    "sellers": ("sellers", clean_sellers),
    "orders": ("order_headers", clean_orders),
    "order_items": ("order_items", clean_order_items),
    "order_payments": ("order_payments", clean_order_payments),
    "order_reviews": ("order_reviews", clean_order_reviews),
}
"""Cleaned table name -> (raw source table, cleaning function)."""
