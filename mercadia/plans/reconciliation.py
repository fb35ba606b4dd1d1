"""What became of every sold item between the raw order items and the item fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.plans.star_items import CALENDAR_END, CALENDAR_START

# Outcomes of an item row; the first that applies counts.
OUTCOMES = ["bad_amount", "no_order", "no_purchase_day", "no_customer", "no_product", "no_seller", "loaded"]


def with_outcome(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Every item row with the reason why the item fact lacks it, or ``loaded``.

    ``orders`` are the cleaned orders; the others are the dimensions.
    """

    def known(dimension: DataFrame, key: str, flag: str) -> DataFrame:
        return dimension.select(key, F.lit(True).alias(flag))

    day = F.to_date("order_purchase_timestamp")
    headers = orders.join(known(customers, "customer_id", "__customer"), "customer_id", "left").select(
        "order_id",
        F.lit(True).alias("__order"),
        F.coalesce(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), F.lit(False)).alias("__day"),
        "__customer",
    )
    joined = (
        items.join(headers, "order_id", "left")
        .join(known(products, "product_id", "__product"), "product_id", "left")
        .join(known(sellers, "seller_id", "__seller"), "seller_id", "left")
    )
    outcome = F.when(F.coalesce((F.col("price") < 0) | (F.col("freight_value") < 0), F.lit(True)), "bad_amount")
    for flag, name in zip(["__order", "__day", "__customer", "__product", "__seller"], OUTCOMES[1:], strict=False):
        outcome = outcome.when(~F.coalesce(flag, F.lit(False)), name)
    return joined.select(*items.columns, outcome.otherwise("loaded").alias("outcome"))


def revenue_reconciliation(items: DataFrame) -> DataFrame:
    """Rows, orders and value per outcome, from items with their outcome; outcomes without items have zeros."""
    money = "decimal(20,2)"
    found = items.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("num_orders"),
        F.sum("price").cast(money).alias("total_price"),
        F.sum("freight_value").cast(money).alias("total_freight"),
    )
    every = items.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, OUTCOMES))).alias("place", "outcome"))
    return every.join(found, "outcome", "left").orderBy("place").select(
        "outcome",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("item_rows", "num_orders")],
        *[F.coalesce(name, F.lit(0)).cast(money).alias(name) for name in ("total_price", "total_freight")],
    )
