"""The order-grain star: four dimensions, three rollups and ``fct_orders``.

One fact row per cleaned order.  Items, payments and reviews are reduced to
one row per order *before* they are joined, so nothing multiplies and the
four frames joined on ``order_id`` are all hash-partitioned on it already
(deduplication and rollups are aggregations by ``order_id``): the joins add
no shuffle of their own.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.functions.region import state_to_region
from mercadia.functions.rounding import round_half_up
from mercadia.functions.time import elapsed_days
from mercadia.operators.keys import with_dense_key
from mercadia.operators.relational import broadcast_if_small
from mercadia.sources.raw import POS

# Largest calendar broadcast to the fact: about 270 years of days.
CALENDAR_BROADCAST_MAX_DAYS = 100_000
# Category label of products without an English translation.
NO_TRANSLATION = "without_category"


# ----------------------------------------------------------------- dimensions
def dim_customers(clean_customers: DataFrame) -> DataFrame:
    """Cleaned customers with ``customer_region`` and a dense ``customer_key``."""
    df = clean_customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        state_to_region(F.col("customer_state")).alias("customer_region"),
    )
    return with_dense_key(df, "customer_key")


def size_class(weight_g):
    """Weight class: 0 desconocido, under 500 pequeno, under 2000 mediano, else grande."""
    return (
        F.when(weight_g == 0, "desconocido")
        .when(weight_g < 500, "pequeno")
        .when(weight_g < 2000, "mediano")
        .otherwise("grande")
    )


def dim_products(clean_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleaned products with English category, volume, size class and key.

    The translation matches the cleaned category exactly (case and spaces
    count); it is a lookup of categories, so the planner broadcasts it when
    its measured size is under the broadcast threshold.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    joined = clean_products.join(names, "product_category_name", "left")
    english = F.when(
        F.col("product_category_name") == "sin_categoria", F.lit(NO_TRANSLATION)
    ).otherwise(F.coalesce(F.col("product_category_name_english"), F.lit(NO_TRANSLATION)))
    volume = (
        F.col("product_length_cm").cast("long") * F.col("product_height_cm") * F.col("product_width_cm")
    ).cast("decimal(12,2)")
    df = joined.select(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        english.alias("product_category_name_english"),
        volume.alias("product_volume_cm3"),
        size_class(F.col("product_weight_g")).alias("product_size"),
    )
    return with_dense_key(df, "product_key")


def dim_sellers(clean_sellers: DataFrame) -> DataFrame:
    """Cleaned sellers with ``seller_region`` and a dense ``seller_key``."""
    df = clean_sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        state_to_region(F.col("seller_state")).alias("seller_region"),
    )
    return with_dense_key(df, "seller_key")


def dim_date(clean_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase day, keyed 1..N.

    The bounds come from all cleaned orders with a purchase time (also those
    later dropped from the fact).  The row count is bounded by the days in
    the purchase span, not by the order count.
    """
    bounds = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()).agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("first_day"),
        F.max(F.to_date("order_purchase_timestamp")).alias("last_day"),
    )
    days = bounds.where(F.col("first_day").isNotNull()).select(
        "first_day", F.explode(F.sequence("first_day", "last_day")).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.col("first_day")) + 1).cast("long").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekday(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


# -------------------------------------------------------------------- rollups
def order_item_rollup(clean_items: DataFrame) -> DataFrame:
    """One row per order: item count, price and freight sums, first item's ids.

    The first item is the lowest ``order_item_id`` (then table order among
    repeated rows).  ``_first_item`` keeps that row's position so item-grain
    code can find the same row again.
    """
    first = F.min(F.struct("order_item_id", POS, "product_id", "seller_id")).alias("__f")
    return clean_items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("items_count"),
        F.sum("price").cast("decimal(10,2)").alias("total_items_price"),
        F.sum("freight_value").cast("decimal(10,2)").alias("total_freight"),
        first,
    ).select(
        "order_id",
        "items_count",
        "total_items_price",
        "total_freight",
        F.col("__f.product_id").alias("product_id"),
        F.col("__f.seller_id").alias("seller_id"),
    )


def order_payment_rollup(clean_payments: DataFrame) -> DataFrame:
    """One row per order: total paid, most installments, first payment's type."""
    first = F.min(F.struct("payment_sequential", POS, "payment_type")).alias("__f")
    return clean_payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(10,2)").alias("total_payment"),
        F.max("payment_installments").alias("max_installments"),
        first,
    ).select("order_id", "total_payment", "max_installments", F.col("__f.payment_type").alias("payment_type"))


def review_sums(clean_reviews: DataFrame) -> DataFrame:
    """Per order: the sum and count of review scores (the exact mean's parts)."""
    return clean_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_count")
    )


def order_review_rollup(clean_reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean score rounded half up to two decimals."""
    return review_sums(clean_reviews).select(
        "order_id",
        round_half_up(F.col("score_sum"), F.col("score_count"), 2).cast("decimal(3,2)").alias("review_score"),
    )


def delivery_metrics(clean_orders: DataFrame) -> DataFrame:
    """Cleaned orders plus delivery days, estimate days, delay flag and delay.

    Day counts are whole 24-hour periods rounded down.  An undelivered order
    is not delayed; one delivered under 24 hours late is delayed by 0 days.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return clean_orders.withColumns(
        {
            "delivery_time_days": elapsed_days(purchase, delivered),
            "estimated_delivery_time_days": elapsed_days(purchase, estimate),
            "is_delayed": F.coalesce(delivered > estimate, F.lit(False)),
            "delay_days": F.coalesce(F.greatest(elapsed_days(estimate, delivered), F.lit(0)), F.lit(0)),
        }
    )


# ----------------------------------------------------------------------- fact
FCT_ORDERS_COLUMNS = [
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    "seller_key",
    "purchase_date_key",
    "order_status",
    "items_count",
    "total_items_price",
    "total_freight",
    "total_payment",
    "order_total_value",
    "max_installments",
    "payment_type",
    "review_score",
    "delivery_time_days",
    "estimated_delivery_time_days",
    "is_delayed",
    "delay_days",
]


def fct_orders(
    clean_orders: DataFrame,
    clean_items: DataFrame,
    clean_payments: DataFrame,
    clean_reviews: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """One row per cleaned order with measures, delivery metrics and keys.

    Missing rollups become 0 items, 0.00 money, 1 installment, review 0.00
    (so it lowers means) and a null payment type.  Orders whose customer or
    purchase day has no dimension row are dropped.  Product and seller keys
    are those of the first item, null when unmatched.  The calendar's size
    follows the purchase span, which the data decides, so it is broadcast
    only after a bounded count shows it is small.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    base = (
        delivery_metrics(clean_orders)
        .join(order_item_rollup(clean_items), "order_id", "left")
        .join(order_payment_rollup(clean_payments), "order_id", "left")
        .join(order_review_rollup(clean_reviews), "order_id", "left")
        .withColumns(
            {
                "items_count": F.coalesce("items_count", F.lit(0)),
                "total_items_price": F.coalesce("total_items_price", zero),
                "total_freight": F.coalesce("total_freight", zero),
                "total_payment": F.coalesce("total_payment", zero),
                "max_installments": F.coalesce("max_installments", F.lit(1)),
                "review_score": F.coalesce("review_score", F.lit(0).cast("decimal(3,2)")),
            }
        )
        .withColumn(
            "order_total_value", (F.col("total_items_price") + F.col("total_freight")).cast("decimal(10,2)")
        )
        .withColumn("__day", F.to_date("order_purchase_timestamp"))
    )
    days = broadcast_if_small(
        calendar.select(F.col("full_date").alias("__day"), F.col("date_key").alias("purchase_date_key")),
        CALENDAR_BROADCAST_MAX_DAYS,
    )
    fact = (
        base.join(customers.select("customer_id", "customer_key"), "customer_id", "inner")
        .join(days, "__day", "inner")
        .join(products.select("product_id", "product_key"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_key"), "seller_id", "left")
        .select(*[c for c in FCT_ORDERS_COLUMNS if c != "order_key"])
    )
    return with_dense_key(fact, "order_key")


@dataclass(eq=False, repr=False)
class OrderStar:
    """The order-grain star: four dimensions and the fact."""

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    dim_date: DataFrame
    fct_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Stored name -> frame, in load order (dimensions before the fact)."""
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_sellers": self.dim_sellers,
            "dim_date": self.dim_date,
            "fct_orders": self.fct_orders,
        }


class BuiltOrderStar(OrderStar):
    """The star over cleaned tables; each table is built when it is first asked for, from the same frames.

    ``keep`` is applied to every built table, e.g. to persist it.
    """

    def __init__(self, clean: dict[str, DataFrame], translation: DataFrame, keep: Callable[[DataFrame], DataFrame]):
        self._clean, self._translation, self._keep = clean, translation, keep

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._keep(dim_customers(self._clean["customers"]))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._keep(dim_products(self._clean["products"], self._translation))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._keep(dim_sellers(self._clean["sellers"]))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(dim_date(self._clean["orders"]))

    @cached_property
    def fct_orders(self) -> DataFrame:
        cleaned = [self._clean[name] for name in ("orders", "order_items", "order_payments", "order_reviews")]
        return self._keep(fct_orders(*cleaned, self.dim_customers, self.dim_products, self.dim_sellers, self.dim_date))


def build_order_star(
    clean: dict[str, DataFrame], translation: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> OrderStar:
    """The four dimensions and the fact that uses their keys, each built on first use."""
    return BuiltOrderStar(clean, translation, keep)
