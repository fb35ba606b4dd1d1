"""Views and business analyses over the item-grain star.

Every report reads ``fct_order_items`` (one row per item, canceled orders
kept, a missing review null) joined by key to current dimension rows and the
calendar.  "Orders" are distinct ``order_id`` values; sums, means, delayed
counts and percentages are over item rows.  Unrounded means are exact
doubles; ``r2`` values are rounded half away from zero from the exact ratio.

Distinct counts are planned by Spark as an aggregation on (group, value)
first, so a seller or product that owns a large share of the items is
spread over many tasks before its final count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadia.functions.rounding import exact_mean, mean_r2, pct_r2, ratio_r2
from mercadia.operators.relational import broadcast_if_small
from mercadia.operators.shares import share_of_total
from mercadia.plans.star_orders import CALENDAR_BROADCAST_MAX_DAYS
from mercadia.plans.marts import segment_order
from mercadia.plans.star_items import ItemStar, current

MONEY_SUM = "decimal(20,2)"


def _orders() -> Column:
    return F.count_distinct("order_id")


def _revenue(col: str = "total_order_value") -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _delayed() -> Column:
    return F.count_if(F.col("is_delayed"))


def _with_customers(s: ItemStar, cols: list[str]) -> DataFrame:
    return s.fct_order_items.join(current(s.dim_customers).select("customer_key", *cols), "customer_key")


def _with_products(s: ItemStar, cols: list[str]) -> DataFrame:
    return s.fct_order_items.join(current(s.dim_products).select("product_key", *cols), "product_key")


def _with_sellers(s: ItemStar, cols: list[str]) -> DataFrame:
    return s.fct_order_items.join(current(s.dim_sellers).select("seller_key", *cols), "seller_key")


def _with_calendar(fact: DataFrame, s: ItemStar, cols: list[str]) -> DataFrame:
    days = broadcast_if_small(
        s.dim_date.select(F.col("date_key").alias("purchase_date_key"), *cols), CALENDAR_BROADCAST_MAX_DAYS
    )
    return fact.join(days, "purchase_date_key")


# ------------------------------------------------------------------- views
def v_sales_by_state(s: ItemStar) -> DataFrame:
    """Per customer state and region: orders, revenue, mean item value, delivery days."""
    return (
        _with_customers(s, ["customer_state", "customer_region"])
        .groupBy("customer_state", "customer_region")
        .agg(
            _orders().alias("total_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
            exact_mean("delivery_time_days").alias("avg_delivery_time"),
        )
        .orderBy(F.col("total_revenue").desc(), "customer_state", "customer_region")
    )


def v_top_products_by_category(s: ItemStar) -> DataFrame:
    """Per English category: orders, revenue and mean rating, all categories."""
    return (
        _with_products(s, ["product_category_name_english"])
        .groupBy("product_category_name_english")
        .agg(
            _orders().alias("orders_count"),
            _revenue().alias("total_revenue"),
            exact_mean("review_score").alias("avg_rating"),
        )
        .orderBy(F.col("total_revenue").desc(), "product_category_name_english")
    )


def v_sales_trend(s: ItemStar) -> DataFrame:
    """Per purchase month with quarter: orders, revenue, product and freight value."""
    return (
        _with_calendar(s.fct_order_items, s, ["year", "quarter", "month", "month_name"])
        .groupBy("year", "quarter", "month", "month_name")
        .agg(
            _orders().alias("total_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
            _revenue("price").alias("total_product_value"),
            _revenue("freight_value").alias("total_freight_value"),
        )
        .orderBy("year", "month")
    )


def v_seller_performance(s: ItemStar) -> DataFrame:
    """Per seller: orders, revenue, rating, delivery days and delayed items."""
    return (
        _with_sellers(s, ["seller_id", "seller_state", "seller_region"])
        .groupBy("seller_id", "seller_state", "seller_region")
        .agg(
            _orders().alias("total_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("review_score").alias("avg_rating"),
            exact_mean("delivery_time_days").alias("avg_delivery_time"),
            _delayed().alias("delayed_orders"),
        )
        .orderBy(F.col("total_revenue").desc(), "seller_id")
    )


def mv_monthly_sales(s: ItemStar) -> DataFrame:
    """Per purchase month: orders, revenue and mean item value."""
    return (
        _with_calendar(s.fct_order_items, s, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(
            _orders().alias("total_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
        )
        .orderBy("year", "month")
    )


# ---------------------------------------------------------------- analyses
def category_sales_by_month(s: ItemStar) -> DataFrame:
    """Product revenue (freight excluded) per English category and month."""
    fact = _with_products(s, ["product_category_name_english"])
    return (
        _with_calendar(fact, s, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name", "product_category_name_english")
        .agg(
            _orders().alias("num_orders"),
            _revenue("price").alias("total_revenue"),
            exact_mean("price").alias("avg_price"),
            exact_mean("review_score").alias("avg_rating"),
        )
        .orderBy("year", "month", F.col("total_revenue").desc(), "product_category_name_english")
    )


def top_categories(s: ItemStar, k: int = 10) -> DataFrame:
    """The ``k`` English categories with the most item revenue."""
    return (
        _with_products(s, ["product_category_name_english"])
        .groupBy("product_category_name_english")
        .agg(
            _orders().alias("num_orders"),
            F.count(F.lit(1)).alias("num_items"),
            _revenue().alias("total_revenue"),
            exact_mean("price").alias("avg_price"),
            exact_mean("review_score").alias("avg_rating"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("product_category_name_english").asc())
        .limit(k)
    )


def customer_value_by_state(s: ItemStar) -> DataFrame:
    """Per state: persons, orders, revenue, mean item value, revenue per person."""
    return (
        _with_customers(s, ["customer_unique_id", "customer_state", "customer_region"])
        .groupBy("customer_state", "customer_region")
        .agg(
            F.count_distinct("customer_unique_id").alias("num_unique_customers"),
            _orders().alias("num_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
        )
        .withColumn(
            "revenue_per_customer",
            F.try_divide(F.col("total_revenue").cast("double"), F.col("num_unique_customers").cast("double")),
        )
        .orderBy(F.col("total_revenue").desc(), "customer_state", "customer_region")
    )


def top_customers(s: ItemStar, k: int = 20) -> DataFrame:
    """The ``k`` persons (per city and state) with the highest spend."""
    fact = _with_customers(s, ["customer_unique_id", "customer_city", "customer_state", "customer_region"])
    day = F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd")
    grouped = (
        fact.withColumn("__day", day)
        .groupBy("customer_unique_id", "customer_city", "customer_state", "customer_region")
        .agg(
            _orders().alias("num_orders"),
            F.sum("total_order_value").alias("__spent"),
            mean_r2("total_order_value").alias("avg_order_value"),
            mean_r2("review_score").alias("avg_rating"),
            F.min("__day").alias("first_purchase"),
            F.max("__day").alias("last_purchase"),
        )
    )
    return (
        grouped.orderBy(
            F.col("__spent").desc(),
            F.col("customer_unique_id").asc(),
            F.col("customer_city").asc_nulls_first(),
            F.col("customer_state").asc_nulls_first(),
        )
        .limit(k)
        .select(
            "customer_unique_id",
            "customer_city",
            "customer_state",
            "customer_region",
            "num_orders",
            F.col("__spent").cast(MONEY_SUM).alias("total_spent"),
            "avg_order_value",
            "avg_rating",
            "first_purchase",
            "last_purchase",
            F.datediff("last_purchase", "first_purchase").alias("customer_lifetime_days"),
        )
    )


def delivery_by_customer_region(s: ItemStar) -> DataFrame:
    """Delivery speed per customer region and state (delivered items only)."""
    return (
        _with_customers(s, ["customer_region", "customer_state"])
        .where(F.col("delivery_time_days").isNotNull())
        .groupBy("customer_region", "customer_state")
        .agg(
            _orders().alias("num_orders"),
            mean_r2("delivery_time_days").alias("avg_delivery_days"),
            mean_r2("estimated_delivery_time_days").alias("avg_estimated_days"),
            mean_r2("delivery_delay_days").alias("avg_delay_days"),
            _delayed().alias("delayed_orders"),
            pct_r2(_delayed(), F.count(F.lit(1))).alias("pct_delayed"),
        )
        .orderBy(F.col("avg_delivery_days").asc(), "customer_region", "customer_state")
    )


def delivery_by_seller_state(s: ItemStar) -> DataFrame:
    """Delivery speed, lateness and rating per seller state (delivered items)."""
    return (
        _with_sellers(s, ["seller_state", "seller_region"])
        .where(F.col("delivery_time_days").isNotNull())
        .groupBy("seller_state", "seller_region")
        .agg(
            _orders().alias("num_orders"),
            mean_r2("delivery_time_days").alias("avg_delivery_days"),
            _delayed().alias("delayed_orders"),
            pct_r2(_delayed(), F.count(F.lit(1))).alias("pct_delayed"),
            mean_r2("review_score").alias("avg_rating"),
        )
        .orderBy(F.col("num_orders").desc(), "seller_state", "seller_region")
    )


def sales_by_year_month(s: ItemStar) -> DataFrame:
    """Per purchase month: orders, revenue, mean item value, product and freight revenue."""
    return (
        _with_calendar(s.fct_order_items, s, ["year", "month", "month_name"])
        .groupBy("year", "month", "month_name")
        .agg(
            _orders().alias("num_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
            _revenue("price").alias("product_revenue"),
            _revenue("freight_value").alias("freight_revenue"),
        )
        .orderBy("year", "month")
    )


def sales_by_weekday(s: ItemStar) -> DataFrame:
    """Per weekday of purchase, Sunday (0) first."""
    return (
        _with_calendar(s.fct_order_items, s, ["day_name", "day_of_week"])
        .groupBy("day_name", "day_of_week")
        .agg(
            _orders().alias("num_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
        )
        .orderBy("day_of_week")
    )


def sales_by_season(s: ItemStar) -> DataFrame:
    """Per southern-hemisphere season of purchase, by revenue."""
    return (
        _with_calendar(s.fct_order_items, s, ["season"])
        .groupBy("season")
        .agg(
            _orders().alias("num_orders"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc(), "season")
    )


def category_analysis(s: ItemStar) -> DataFrame:
    """Per English category: orders, items, revenue, mean price, freight, rating, days."""
    return (
        _with_products(s, ["product_category_name_english"])
        .groupBy("product_category_name_english")
        .agg(
            _orders().alias("num_orders"),
            F.count(F.lit(1)).alias("num_items_sold"),
            _revenue().alias("total_revenue"),
            exact_mean("price").alias("avg_price"),
            exact_mean("freight_value").alias("avg_freight"),
            exact_mean("review_score").alias("avg_rating"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
        )
        .orderBy(F.col("total_revenue").desc(), "product_category_name_english")
    )


# Purchase-count segments of persons, in report order.
PURCHASE_SEGMENTS = ["Una compra", "Dos compras", "3-5 compras", "Más de 5 compras"]


def repeat_customer_segments(s: ItemStar) -> DataFrame:
    """Persons grouped by number of orders: count, mean and total spend, share."""
    per_person = (
        _with_customers(s, ["customer_unique_id"])
        .groupBy("customer_unique_id")
        .agg(_orders().alias("num_orders"), F.sum("total_order_value").alias("total_spent"))
    )
    n = F.col("num_orders")
    segment = (
        F.when(n == 1, PURCHASE_SEGMENTS[0])
        .when(n == 2, PURCHASE_SEGMENTS[1])
        .when(n <= 5, PURCHASE_SEGMENTS[2])
        .otherwise(PURCHASE_SEGMENTS[3])
    )
    grouped = (
        per_person.withColumn("customer_segment", segment)
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("num_customers"),
            mean_r2("total_spent").alias("avg_lifetime_value"),
            F.sum("total_spent").cast(MONEY_SUM).alias("total_revenue"),
        )
    )
    return grouped.select(
        "customer_segment",
        "num_customers",
        "avg_lifetime_value",
        "total_revenue",
        share_of_total(grouped, "num_customers").alias("pct_customers"),
    ).orderBy(segment_order(F.col("customer_segment"), PURCHASE_SEGMENTS))


def rating_analysis(s: ItemStar) -> DataFrame:
    """Per review score: orders, mean item value, delivery days, lateness."""
    return (
        s.fct_order_items.where(F.col("review_score").isNotNull())
        .groupBy(F.col("review_score").alias("rating"))
        .agg(
            _orders().alias("num_orders"),
            mean_r2("total_order_value").alias("avg_order_value"),
            mean_r2("delivery_time_days").alias("avg_delivery_days"),
            _delayed().alias("delayed_orders"),
            pct_r2(_delayed(), F.count(F.lit(1))).alias("pct_delayed"),
        )
        .orderBy(F.col("rating").desc())
    )


def delay_vs_rating(s: ItemStar) -> DataFrame:
    """Mean rating and delay of late against on-time delivered, reviewed items."""
    return (
        s.fct_order_items.where(F.col("review_score").isNotNull() & F.col("delivery_time_days").isNotNull())
        .groupBy(F.when(F.col("is_delayed"), "Con Retraso").otherwise("Sin Retraso").alias("delivery_status"))
        .agg(
            _orders().alias("num_orders"),
            mean_r2("review_score").alias("avg_rating"),
            mean_r2("delivery_delay_days").alias("avg_delay_days"),
        )
        .orderBy("delivery_status")
    )


def top_sellers(s: ItemStar, k: int = 50, min_orders: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue among those with ``min_orders``."""
    return (
        _with_sellers(s, ["seller_id", "seller_state", "seller_region"])
        .groupBy("seller_id", "seller_state", "seller_region")
        .agg(
            _orders().alias("num_orders"),
            F.count_distinct("product_key").alias("num_products"),
            _revenue().alias("total_revenue"),
            exact_mean("total_order_value").alias("avg_order_value"),
            exact_mean("review_score").alias("avg_rating"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
            _delayed().alias("delayed_orders"),
            pct_r2(_delayed(), F.count(F.lit(1))).alias("pct_delayed"),
        )
        .where(F.col("num_orders") >= min_orders)
        .orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
        .limit(k)
    )


def cohort_revenue(s: ItemStar, true_first_month: bool = False) -> DataFrame:
    """Revenue per purchase cohort of persons.

    By default a person's cohort year and month are the separate minima of
    purchase year and month over all their rows (December 2017 and January
    2018 give 2017, 1).  With ``true_first_month`` the cohort is the month
    of the first purchase instead.  Summing revenue in the per-person step
    avoids joining the cohorts back to the item rows.
    """
    fact = _with_calendar(_with_customers(s, ["customer_unique_id"]), s, ["year", "month", "full_date"])
    if true_first_month:
        first = F.min("full_date")
        cohort = [F.year(first).alias("cohort_year"), F.month(first).alias("cohort_month")]
    else:
        cohort = [F.min("year").alias("cohort_year"), F.min("month").alias("cohort_month")]
    per_person = fact.groupBy("customer_unique_id").agg(*cohort, F.sum("total_order_value").alias("spent"))
    return (
        per_person.groupBy("cohort_year", "cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum("spent").alias("__rev"),
        )
        .select(
            "cohort_year",
            "cohort_month",
            "cohort_size",
            F.col("__rev").cast(MONEY_SUM).alias("total_revenue"),
            ratio_r2(F.col("__rev"), F.col("cohort_size")).alias("revenue_per_customer"),
        )
        .orderBy("cohort_year", "cohort_month")
    )


def cohort_retention(s: ItemStar) -> DataFrame:
    """How many of each month's new customers buy again, and what they have spent so far.

    A person's cohort is the month of their first purchase.  Every cohort has
    one row per month from its own to the latest purchase month of all, those
    without purchases included.  Months are counted as one number, and item
    rows are summed per person and month before anything else.
    """
    key = F.col("purchase_date_key")
    month = (F.floor(key / 10000) * 12 + F.floor(key / 100) % 100 - 1).cast("int")
    by_person = (
        _with_customers(s, ["customer_unique_id"])
        .groupBy("customer_unique_id", month.alias("month"))
        .agg(F.sum("total_order_value").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    # From here on a row is a cohort's month, so the windows are small.
    by_cohort = by_person.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("revenue")
    )
    cohort = Window.partitionBy("cohort").orderBy("month")
    until_next = by_cohort.withColumn("latest", F.max("month").over(Window.partitionBy())).select(
        "*",
        F.first("active").over(cohort).alias("cohort_size"),
        F.sum("revenue").over(cohort).alias("so_far"),
        (F.coalesce(F.lead("month").over(cohort) - 1, "latest")).alias("last"),
    )
    bought = F.col("each") == F.col("month")
    active = F.when(bought, F.col("active")).otherwise(F.lit(0))
    return (
        until_next.withColumn("each", F.explode(F.sequence("month", "last")))
        .select(
            F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
            (F.col("each") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            active.alias("active_customers"),
            (active / F.col("cohort_size")).alias("retention_rate"),
            F.when(bought, F.col("revenue")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            (F.col("so_far").cast("double") / F.col("cohort_size")).alias("lifetime_value"),
        )
        .orderBy("cohort_month", "months_since")
    )


def business_kpis(s: ItemStar) -> DataFrame:
    """One row of KPIs: volumes, revenue, means, late and canceled counts and rates."""
    fact = (
        s.fct_order_items.join(current(s.dim_customers).select("customer_key", "customer_unique_id"), "customer_key")
        .join(current(s.dim_products).select("product_key"), "product_key")
        .join(current(s.dim_sellers).select("seller_key"), "seller_key")
    )
    rows = F.count(F.lit(1))
    cancelled = F.count_if(F.col("is_cancelled"))
    return fact.agg(
        _orders().alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_unique_customers"),
        F.count_distinct("product_key").alias("total_products_sold"),
        F.count_distinct("seller_key").alias("total_sellers"),
        F.sum("total_order_value").cast(MONEY_SUM).alias("total_revenue"),
        mean_r2("total_order_value").alias("avg_order_value"),
        mean_r2("price").alias("avg_product_price"),
        mean_r2("freight_value").alias("avg_freight"),
        mean_r2("review_score").alias("avg_rating"),
        mean_r2("delivery_time_days").alias("avg_delivery_days"),
        _delayed().alias("delayed_orders"),
        pct_r2(_delayed(), rows).alias("pct_delayed"),
        cancelled.alias("cancelled_orders"),
        pct_r2(cancelled, rows).alias("pct_cancelled"),
    )
