"""The item-grain star: calendar, versioned dimensions, geolocation, item
fact and two summaries, plus the SCD type 2 merge of customers.

One fact row per cleaned order item whose order, customer, product, seller
and purchase day resolve.  Order-level inputs (order header, delivery
metrics, payment total, review mean and the order's first surviving item)
are first joined into one row per order - all of them are aggregated or
deduplicated by ``order_id``, so those joins need no shuffle - and items
then meet that frame in a single join on ``order_id``.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadia.functions.region import state_to_region
from mercadia.functions.rounding import round_half_up
from mercadia.functions.text import normalize_city, upper_state
from mercadia.functions.time import ts_literal, yyyymmdd
from mercadia.operators.keys import with_dense_key
from mercadia.operators.relational import broadcast_if_small, insert_if_absent
from mercadia.plans.star_orders import (
    CALENDAR_BROADCAST_MAX_DAYS,
    OrderStar,
    delivery_metrics,
    order_payment_rollup,
    review_sums,
)
from mercadia.sources.raw import POS

# Default span of the item-grain calendar.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)
# valid_to of current dimension rows.
OPEN_END = dt.datetime(9999, 12, 31)
# Season of each month (southern hemisphere).
SEASONS = {
    "Verano": [12, 1, 2],
    "Otoño": [3, 4, 5],
    "Invierno": [6, 7, 8],
    "Primavera": [9, 10, 11],
}


def season_of(month) -> F.Column:
    """Southern-hemisphere season of a month number."""
    expr = None
    for name, months in SEASONS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def calendar_days(days: DataFrame) -> DataFrame:
    """A calendar row for every ``full_date`` of ``days``.

    Keys are ``yyyyMMdd`` integers, weeks are ISO weeks, weekdays count from
    Sunday = 0.
    """
    d = F.col("full_date")
    return days.select(
        yyyymmdd(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        season_of(F.month(d)).alias("season"),
    )


def calendar_range(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    existing: DataFrame | None = None,
) -> DataFrame:
    """A calendar row per day from ``start`` to ``end`` inclusive.

    With ``existing`` the days it already holds are kept and only missing
    keys are added.  An empty range (start after end) adds
    nothing.  The row count is the number of days in the span.
    """
    days = (
        spark.range(1)
        .where(F.lit(start) <= F.lit(end))
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    )
    cal = calendar_days(days)
    return insert_if_absent(existing, cal, ["date_key"]) if existing is not None else cal


# ------------------------------------------------------- versioned dimensions
def _history(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return df.withColumns(
        {
            "valid_from": ts_literal(as_of),
            "valid_to": ts_literal(OPEN_END),
            "is_current": F.lit(True),
        }
    )


def dim_customers_versioned(dim_customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The customer dimension with valid_from = as_of, open valid_to, current."""
    return _history(dim_customers, as_of)


PRODUCT_VERSIONED_COLUMNS = [
    "product_key",
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_category_name_english",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_volume_cm3",
    "product_weight_category",
]


def dim_products_versioned(dim_products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The product dimension with integer volume, renamed size class and history."""
    df = dim_products.withColumn("product_volume_cm3", F.col("product_volume_cm3").cast("int")).withColumnRenamed(
        "product_size", "product_weight_category"
    )
    return _history(df.select(*PRODUCT_VERSIONED_COLUMNS), as_of)


def dim_sellers_versioned(dim_sellers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The seller dimension with valid_from = as_of, open valid_to, current."""
    return _history(dim_sellers, as_of)


GEO_COLUMNS = [
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
]


def dim_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Distinct normalised coordinate rows with region and a dense key.

    ``distinct`` is planned as an aggregation with a partial step, so the
    repeated rows of a busy zip code are merged before the shuffle.
    """
    norm = raw_geolocation.select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        normalize_city(F.col("geolocation_city")).alias("geolocation_city"),
        upper_state(F.col("geolocation_state")).alias("geolocation_state"),
    ).distinct()
    with_region = norm.withColumn("geolocation_region", state_to_region(F.col("geolocation_state")))
    return with_dense_key(with_region, "geolocation_key")


def current(dim: DataFrame) -> DataFrame:
    """Current rows of a versioned dimension."""
    return dim.where(F.col("is_current"))


# ------------------------------------------------------------------------ fact
FCT_ORDER_ITEMS_COLUMNS = [
    "order_fact_key",
    "customer_key",
    "product_key",
    "seller_key",
    "purchase_date_key",
    "approval_date_key",
    "carrier_date_key",
    "delivery_date_key",
    "order_id",
    "order_item_id",
    "price",
    "freight_value",
    "payment_value",
    "total_order_value",
    "delivery_time_days",
    "estimated_delivery_time_days",
    "delivery_delay_days",
    "review_score",
    "is_delayed",
    "is_cancelled",
]


def fct_order_items_wide(
    clean: dict[str, DataFrame],
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The item fact with its natural ids (customer, product, seller) kept.

    ``payment_value`` carries the order's payment total on one row holding
    the order's lowest surviving ``order_item_id`` (the first such row in
    table order among repeats) and 0.00 on its other rows; null on every row
    when the order has no payment.  ``review_score`` is the order's mean
    score rounded half up to an integer.
    """
    prod = current(products).select("product_id", "product_key")
    sell = current(sellers).select("seller_id", "seller_key")
    cust = current(customers).select("customer_id", "customer_key")
    keyed = (
        clean["order_items"]
        .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", POS)
        .join(prod, "product_id", "inner")
        .join(sell, "seller_id", "inner")
    )
    # Items whose product and seller resolve; the first of them per order
    # receives the payment.  Partial aggregation keeps a huge order cheap.
    first_item = keyed.groupBy("order_id").agg(F.min(F.struct("order_item_id", POS)).alias("__f")).select(
        "order_id", F.col(f"__f.{POS}").alias("__first_pos")
    )
    orders = (
        delivery_metrics(clean["orders"])
        .select(
            "order_id",
            "customer_id",
            F.to_date("order_purchase_timestamp").alias("__day"),
            yyyymmdd(F.col("order_approved_at")).alias("approval_date_key"),
            yyyymmdd(F.col("order_delivered_carrier_date")).alias("carrier_date_key"),
            yyyymmdd(F.col("order_delivered_customer_date")).alias("delivery_date_key"),
            "delivery_time_days",
            "estimated_delivery_time_days",
            F.when(F.col("delivery_time_days").isNotNull(), F.col("delay_days")).alias("delivery_delay_days"),
            "is_delayed",
            F.coalesce(F.col("order_status") == "canceled", F.lit(False)).alias("is_cancelled"),
        )
        .join(first_item, "order_id", "left")
        .join(order_payment_rollup(clean["order_payments"]).select("order_id", "total_payment"), "order_id", "left")
        .join(review_sums(clean["order_reviews"]), "order_id", "left")
    )
    days = broadcast_if_small(
        calendar.select(F.col("date_key").alias("purchase_date_key"), F.col("full_date").alias("__day")),
        CALENDAR_BROADCAST_MAX_DAYS,
    )
    zero = F.lit(0).cast("decimal(10,2)")
    payment = (
        F.when(F.col("total_payment").isNull(), F.lit(None).cast("decimal(10,2)"))
        .when(F.col(POS) == F.col("__first_pos"), F.col("total_payment"))
        .otherwise(zero)
    )
    # Measures are worked out before the customers are joined, so that only results move.
    measured = keyed.join(orders, "order_id", "inner").withColumns(
        {
            "payment_value": payment.cast("decimal(10,2)"),
            "total_order_value": (F.col("price") + F.col("freight_value")).cast("decimal(10,2)"),
            "review_score": round_half_up(F.col("score_sum"), F.col("score_count"), 0).cast("int"),
        }
    )
    return (
        measured.join(days, "__day", "inner")
        .join(cust, "customer_id", "inner")
        .select(*FCT_ORDER_ITEMS_COLUMNS[1:], "customer_id", "product_id", "seller_id", POS)
    )


def fct_order_items(wide: DataFrame) -> DataFrame:
    """The item fact with a dense ``order_fact_key`` and its declared columns."""
    return with_dense_key(wide.select(*FCT_ORDER_ITEMS_COLUMNS[1:]), "order_fact_key")


def fct_sales_monthly(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and purchase month: items, revenue, freight, mean price, orders.

    Items are aggregated by ``product_key`` first; the product id is joined
    to the (much smaller) aggregated rows afterwards.
    """
    year = (F.col("purchase_date_key") / 10000).cast("int")
    month = ((F.col("purchase_date_key") / 100).cast("int") % 100).cast("int")
    summary = (
        fact.withColumns({"year": year, "month": month})
        .groupBy("product_key", "year", "month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("total_quantity"),
            F.sum("price").cast("decimal(12,2)").alias("total_revenue"),
            F.sum("freight_value").cast("decimal(12,2)").alias("total_freight"),
            round_half_up(F.sum("price"), F.count("price"), 2).cast("decimal(10,2)").alias("avg_price"),
            F.count_distinct("order_id").cast("int").alias("num_orders"),
        )
        .join(current(products).select("product_key", "product_id"), "product_key")
        .select("product_key", "product_id", "year", "month", "total_quantity", "total_revenue", "total_freight",
                "avg_price", "num_orders")
    )
    return with_dense_key(summary, "sales_monthly_key")


def _key_to_date(col: str) -> F.Column:
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def fct_customer_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime summary per customer record of the item fact.

    Aggregated by ``customer_key``; the customer id is joined afterwards.
    """
    summary = (
        fact.groupBy("customer_key")
        .agg(
            F.count_distinct("order_id").cast("int").alias("total_orders"),
            F.sum("total_order_value").cast("decimal(12,2)").alias("total_spent"),
            F.min("purchase_date_key").alias("__first"),
            F.max("purchase_date_key").alias("__last"),
            F.sum("review_score").alias("__rs"),
            F.count("review_score").alias("__rn"),
        )
        .join(current(customers).select("customer_key", "customer_id"), "customer_key")
        .select(
            "customer_key",
            "customer_id",
            "total_orders",
            "total_spent",
            round_half_up(F.col("total_spent"), F.col("total_orders"), 2).cast("decimal(10,2)").alias(
                "avg_order_value"
            ),
            _key_to_date("__first").alias("first_purchase_date"),
            _key_to_date("__last").alias("last_purchase_date"),
            F.datediff(_key_to_date("__last"), _key_to_date("__first")).alias("customer_lifetime_days"),
            round_half_up(F.col("__rs"), F.col("__rn"), 2).cast("decimal(3,2)").alias("avg_review_score"),
            (F.col("total_orders") > 1).alias("is_repeat_customer"),
        )
    )
    return with_dense_key(summary, "customer_summary_key")


# ------------------------------------------------------------ SCD type 2 merge
SCD_TRACKED = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "customer_region"]


def scd2_merge(
    dimension: DataFrame,
    snapshot: DataFrame,
    as_of: dt.datetime,
    natural_key: str = "customer_id",
    surrogate_key: str = "customer_key",
    tracked: list[str] = SCD_TRACKED,
    stamp: F.Column | None = None,
) -> DataFrame:
    """Merge ``snapshot`` (one row per natural key) into a versioned dimension.

    A current row whose snapshot row differs in any tracked column (null
    equals null) is closed (valid_to = as_of, not current) and a new current
    version is added; unseen keys get a new current row; unchanged and
    absent keys keep their rows.  New rows get distinct surrogate keys above
    the old maximum.  Only current rows are compared, so a history of any
    length is carried through unchanged.  A stored dimension's
    ``created_at`` and ``updated_at`` are set to ``stamp`` (default as_of) on
    new and on changed rows.
    """
    ts = ts_literal(as_of)
    stamp = ts if stamp is None else stamp
    stamped = [c for c in ("created_at", "updated_at") if c in dimension.columns]
    cur = dimension.where(F.col("is_current"))
    old = dimension.where(~F.col("is_current"))
    # A marker column tells a matched snapshot row from a missing one, since
    # the tracked columns themselves may all be null.
    snap = snapshot.select(natural_key, *[F.col(c).alias(f"__new_{c}") for c in tracked]).withColumn(
        "__in_snap", F.lit(True)
    )
    joined = cur.join(snap, natural_key, "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    changed = F.coalesce(F.col("__in_snap"), F.lit(False)) & ~same
    kept_cur = joined.select(
        *[F.col(c) for c in dimension.columns if c not in ("valid_to", "is_current", "updated_at")],
        *[F.when(changed, stamp).otherwise(F.col(c)).alias(c) for c in stamped if c == "updated_at"],
        F.when(changed, ts).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    new_versions = joined.where(changed).select(natural_key, *[F.col(f"__new_{c}").alias(c) for c in tracked])
    unseen = snapshot.select(natural_key, *tracked).join(cur.select(natural_key), natural_key, "left_anti")
    additions = new_versions.unionByName(unseen)
    # The largest existing key is one number; new keys continue after it.
    top = dimension.agg(F.max(surrogate_key)).first()[0] or 0
    added = with_dense_key(additions, "__k").select(
        (F.lit(top) + F.col("__k")).cast("long").alias(surrogate_key),
        natural_key,
        *tracked,
        ts.alias("valid_from"),
        ts_literal(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        *[stamp.alias(c) for c in stamped],
    )
    cols = dimension.columns
    return old.select(*cols).unionByName(kept_cur.select(*cols)).unionByName(added.select(*cols))


@dataclass(eq=False, repr=False)
class ItemStar:
    """The item-grain warehouse tables."""

    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    dim_geolocation: DataFrame | None
    fct_order_items: DataFrame
    fct_sales_monthly: DataFrame
    fct_customer_summary: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Stored name -> frame, dimensions before facts."""
        tables = {
            "dim_date": self.dim_date,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_sellers": self.dim_sellers,
            "dim_geolocation": self.dim_geolocation,
            "fct_order_items": self.fct_order_items,
            "fct_sales_monthly": self.fct_sales_monthly,
            "fct_customer_summary": self.fct_customer_summary,
        }
        return {k: v for k, v in tables.items() if v is not None}


class BuiltItemStar(ItemStar):
    """The item-grain tables over an order-grain star; each is built when it is first asked for.

    ``keep`` is applied to the facts, summaries and geolocation, e.g. to persist them.
    """

    def __init__(
        self,
        spark: SparkSession,
        order_star: OrderStar,
        clean: dict[str, DataFrame],
        raw_geolocation: DataFrame | None,
        as_of: dt.datetime,
        keep: Callable[[DataFrame], DataFrame],
    ):
        self._spark, self._orders, self._clean = spark, order_star, clean
        self._raw_geolocation, self._as_of, self._keep = raw_geolocation, as_of, keep

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar_range(self._spark)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers_versioned(self._orders.dim_customers, self._as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products_versioned(self._orders.dim_products, self._as_of)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers_versioned(self._orders.dim_sellers, self._as_of)

    @cached_property
    def dim_geolocation(self) -> DataFrame | None:
        return None if self._raw_geolocation is None else self._keep(dim_geolocation(self._raw_geolocation))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        wide = fct_order_items_wide(self._clean, self.dim_customers, self.dim_products, self.dim_sellers, self.dim_date)
        return self._keep(fct_order_items(wide))

    @cached_property
    def fct_sales_monthly(self) -> DataFrame:
        return self._keep(fct_sales_monthly(self.fct_order_items, self.dim_products))

    @cached_property
    def fct_customer_summary(self) -> DataFrame:
        return self._keep(fct_customer_summary(self.fct_order_items, self.dim_customers))


def build_item_star(
    spark: SparkSession,
    order_star: OrderStar,
    clean: dict[str, DataFrame],
    raw_geolocation: DataFrame | None,
    as_of: dt.datetime,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ItemStar:
    """The item-grain tables with one ``as_of``, each built on first use.

    The versioned dimensions extend the order-grain dimensions of
    ``order_star`` (same rows and keys); the fact and both summaries use
    those same keys.  Without ``raw_geolocation`` the geolocation dimension
    is left out (it is independent of the other tables).
    """
    return BuiltItemStar(spark, order_star, clean, raw_geolocation, as_of, keep)
