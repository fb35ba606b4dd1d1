"""The nine order-grain marts.

All read ``fct_orders`` (one row per order, a missing review scored 0) and,
except the delivery mart, only *valid* orders: a lower-cased status that is
not null, ``canceled`` or ``unavailable``.  ``order_id`` is unique in the
fact, so "distinct orders" is a plain count there; distinct customers need a
real distinct count, which Spark plans as a two-level aggregation that stays
balanced even when one customer owns many orders.

Means are exact (``sum / count`` over non-null values, returned as double);
percentages are rounded half away from zero from the exact ratio.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadia.functions.formatting import fixed_text, money_text
from mercadia.functions.rounding import exact_mean, pct_r2, round_half_up
from mercadia.operators.relational import broadcast_if_small
from mercadia.operators.shares import share_of_total
from mercadia.plans.star_orders import CALENDAR_BROADCAST_MAX_DAYS

MONEY_SUM = "decimal(20,2)"
# Statuses that keep an order out of the sales marts.
EXCLUDED_STATUSES = ["canceled", "unavailable"]


def valid_orders(fact: DataFrame) -> DataFrame:
    """Orders whose lower-cased status is set and not canceled or unavailable."""
    status = F.lower(F.col("order_status"))
    return fact.where(status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES))


def _sum_money(col: str) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _delayed() -> Column:
    return F.count_if(F.col("is_delayed")).alias("delayed_orders")


def _delayed_pct() -> Column:
    return pct_r2(F.count_if(F.col("is_delayed")), F.count(F.lit(1))).alias("delayed_percentage")


def mv_sales_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valid orders per purchase month: counts, revenue, review and lateness."""
    days = broadcast_if_small(
        calendar.select(F.col("date_key").alias("purchase_date_key"), "year", "month", "month_name"),
        CALENDAR_BROADCAST_MAX_DAYS,
    )
    return (
        valid_orders(fact)
        .join(days, "purchase_date_key")
        .groupBy("year", "month", "month_name")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count_distinct("customer_key").alias("unique_customers"),
            F.sum("items_count").cast("long").alias("total_items_sold"),
            _sum_money("total_items_price").alias("total_items_revenue"),
            _sum_money("total_freight").alias("total_freight_revenue"),
            _sum_money("order_total_value").alias("total_revenue"),
            exact_mean("order_total_value").alias("avg_order_value"),
            exact_mean("review_score").alias("avg_review_score"),
            _delayed(),
            _delayed_pct(),
        )
        .orderBy("year", "month")
    )


def mv_sales_by_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders per customer region: revenue, delivery, review, lateness."""
    return (
        valid_orders(fact)
        .join(customers.select("customer_key", "customer_region"), "customer_key")
        .groupBy("customer_region")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count_distinct("customer_key").alias("unique_customers"),
            _sum_money("order_total_value").alias("total_revenue"),
            exact_mean("order_total_value").alias("avg_order_value"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
            exact_mean("review_score").alias("avg_review_score"),
            _delayed(),
            _delayed_pct(),
        )
        .orderBy(F.col("total_revenue").desc(), "customer_region")
    )


def mv_top_products(fact: DataFrame, products: DataFrame, k: int = 1000) -> DataFrame:
    """Top ``k`` products by item revenue, each order credited to its first product."""
    return (
        valid_orders(fact)
        .join(
            products.select(
                "product_key",
                "product_id",
                F.col("product_category_name_english").alias("category"),
                F.col("product_size").alias("size_category"),
            ),
            "product_key",
        )
        .groupBy("product_id", "category", "size_category")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("items_count").cast("long").alias("total_units_sold"),
            _sum_money("total_items_price").alias("total_revenue"),
            exact_mean("review_score").alias("avg_review_score"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )


def mv_seller_performance(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Valid orders per seller of the first item: revenue, delivery, review, lateness."""
    return (
        valid_orders(fact)
        .join(sellers.select("seller_key", "seller_id", "seller_city", "seller_state", "seller_region"), "seller_key")
        .groupBy("seller_id", "seller_city", "seller_state", "seller_region")
        .agg(
            F.count("order_id").alias("total_orders"),
            _sum_money("order_total_value").alias("total_revenue"),
            exact_mean("order_total_value").alias("avg_order_value"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
            exact_mean("review_score").alias("avg_review_score"),
            _delayed(),
            _delayed_pct(),
        )
        .orderBy(F.col("total_revenue").desc(), "seller_id")
    )


def mv_delivery_analysis(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Delivered orders (status exactly 'delivered') per purchase quarter."""
    days = broadcast_if_small(
        calendar.select(F.col("date_key").alias("purchase_date_key"), "year", "quarter", "quarter_name"),
        CALENDAR_BROADCAST_MAX_DAYS,
    )
    return (
        fact.where(F.col("order_status") == "delivered")
        .join(days, "purchase_date_key")
        .groupBy("year", "quarter", "quarter_name")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            exact_mean("delivery_time_days").alias("avg_actual_delivery_days"),
            exact_mean("estimated_delivery_time_days").alias("avg_estimated_delivery_days"),
            exact_mean("delay_days").alias("avg_delay_days"),
            _delayed(),
            _delayed_pct(),
            F.count_if(F.col("delivery_time_days") <= 7).alias("delivered_within_week"),
            F.count_if(F.col("delivery_time_days") > 30).alias("delivered_after_month"),
        )
        .orderBy("year", "quarter")
    )


def mv_payment_analysis(fact: DataFrame) -> DataFrame:
    """Valid orders per first payment type (null is a group) with share of orders."""
    grouped = (
        valid_orders(fact)
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count(F.lit(1)).alias("__rows"),
            _sum_money("order_total_value").alias("total_revenue"),
            exact_mean("order_total_value").alias("avg_order_value"),
            exact_mean("max_installments").alias("avg_installments"),
            exact_mean("review_score").alias("avg_review_score"),
        )
    )
    return grouped.select(
        "payment_type",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "avg_installments",
        "avg_review_score",
        share_of_total(grouped, "__rows").alias("percentage_of_orders"),
    ).orderBy(F.col("total_orders").desc(), F.col("payment_type").asc_nulls_first())


def mv_product_categories(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Valid orders per English category of their first product."""
    return (
        valid_orders(fact)
        .join(
            products.select(
                "product_key",
                "product_id",
                F.col("product_category_name_english").alias("category"),
                "product_weight_g",
                "product_volume_cm3",
            ),
            "product_key",
        )
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("unique_products"),
            F.count("order_id").alias("total_orders"),
            F.sum("items_count").cast("long").alias("total_units_sold"),
            _sum_money("total_items_price").alias("total_revenue"),
            exact_mean("total_items_price").alias("avg_revenue_per_order"),
            exact_mean("review_score").alias("avg_review_score"),
            exact_mean("product_weight_g").alias("avg_product_weight"),
            exact_mean("product_volume_cm3").alias("avg_product_volume"),
        )
        .orderBy(F.col("total_revenue").desc(), "category")
    )


# Order-count segments of the recurrence mart, in report order.
RECURRENCE_SEGMENTS = ["1 orden", "2 ordenes", "3-5 ordenes", "6+ ordenes"]


def _recurrence_segment(n: Column) -> Column:
    return (
        F.when(n == 1, RECURRENCE_SEGMENTS[0])
        .when(n == 2, RECURRENCE_SEGMENTS[1])
        .when(n <= 5, RECURRENCE_SEGMENTS[2])
        .otherwise(RECURRENCE_SEGMENTS[3])
    )


def segment_order(segment: Column, labels: list[str]) -> Column:
    """Sort position of a segment label in ``labels`` (report order)."""
    expr = F.lit(len(labels))
    for i, label in reversed(list(enumerate(labels))):
        expr = F.when(segment == label, F.lit(i)).otherwise(expr)
    return expr


def mv_customer_recurrence(fact: DataFrame) -> DataFrame:
    """Valid orders per customer record, then customers per order-count segment.

    The second level averages the per-customer means.  Those are carried
    as decimals with twelve places (rounded exactly), so their sum is exact
    and the mean of means is off by less than 1e-12.
    """
    per_customer = (
        valid_orders(fact)
        .groupBy("customer_key")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("order_total_value").alias("total_spent"),
            round_half_up(F.sum("order_total_value"), F.count("order_total_value"), 12).alias("mean_value"),
            round_half_up(F.sum("review_score"), F.count("review_score"), 12).alias("mean_review"),
        )
    )
    return recurrence_segments(per_customer)


def recurrence_segments(per_customer: DataFrame) -> DataFrame:
    """Customers per order-count segment, from ``order_count, total_spent, mean_value, mean_review`` of each."""
    return (
        per_customer.withColumn("customer_segment", _recurrence_segment(F.col("order_count")))
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            _sum_money("total_spent").alias("total_revenue"),
            exact_mean("total_spent").alias("avg_customer_value"),
            exact_mean("mean_value").alias("avg_order_value"),
            exact_mean("mean_review").alias("avg_review_score"),
        )
        .orderBy(segment_order(F.col("customer_segment"), RECURRENCE_SEGMENTS))
    )


def mv_executive_dashboard(fact: DataFrame) -> DataFrame:
    """Six headline KPIs as (metric_name, metric_value, metric_type) text rows.

    One scan of the fact computes every figure with conditional aggregates.
    Numbers are rounded half away from zero and printed in full (never masked).
    """
    status = F.lower(F.col("order_status"))
    valid = status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES)
    delivered = F.col("order_status") == "delivered"
    value = F.when(valid, F.col("order_total_value"))
    review = F.when(valid, F.col("review_score"))
    one = fact.agg(
        F.count(F.when(valid, F.col("order_id"))).alias("orders"),
        F.sum(value).alias("revenue"),
        F.count(value).alias("value_n"),
        F.count_distinct(F.when(valid, F.col("customer_key"))).alias("customers"),
        F.sum(review).alias("review_sum"),
        F.count(review).alias("review_n"),
        F.count_if(delivered).alias("delivered_n"),
        F.count_if(delivered & F.col("is_delayed")).alias("late_n"),
    )
    return dashboard_rows(one)


def dashboard_rows(one: DataFrame) -> DataFrame:
    """The dashboard's text rows from one row of counts and sums."""
    rows = one.select(
        F.col("orders").cast("string").alias("total_orders"),
        money_text(round_half_up(F.coalesce(F.col("revenue"), F.lit(0)), F.lit(1), 2)).alias("total_revenue"),
        F.concat(F.lit("R$ "), fixed_text(round_half_up(F.col("revenue"), F.col("value_n"), 2), 2)).alias(
            "avg_value"
        ),
        F.col("customers").cast("string").alias("customers"),
        fixed_text(round_half_up(F.col("review_sum"), F.col("review_n"), 2), 2).alias("avg_review"),
        F.concat(
            fixed_text(
                round_half_up(
                    F.col("delivered_n") * F.lit(100) - F.col("late_n") * F.lit(100), F.col("delivered_n"), 1
                ),
                1,
            ),
            F.lit("%"),
        ).alias("on_time"),
    )
    metrics = [
        ("Total Orders", "total_orders", "count"),
        ("Total Revenue", "total_revenue", "currency"),
        ("Average Order Value", "avg_value", "currency"),
        ("Unique Customers", "customers", "count"),
        ("Average Review Score", "avg_review", "rating"),
        ("On-Time Delivery Rate", "on_time", "percentage"),
    ]
    entries = [
        F.struct(
            F.lit(name).alias("metric_name"), F.col(col).alias("metric_value"), F.lit(kind).alias("metric_type")
        )
        for name, col, kind in metrics
    ]
    return rows.select(F.inline(F.array(*entries)))


MARTS = {
    "mv_customer_recurrence": lambda s: mv_customer_recurrence(s.fct_orders),
    "mv_delivery_analysis": lambda s: mv_delivery_analysis(s.fct_orders, s.dim_date),
    "mv_executive_dashboard": lambda s: mv_executive_dashboard(s.fct_orders),
    "mv_payment_analysis": lambda s: mv_payment_analysis(s.fct_orders),
    "mv_product_categories": lambda s: mv_product_categories(s.fct_orders, s.dim_products),
    "mv_sales_by_month": lambda s: mv_sales_by_month(s.fct_orders, s.dim_date),
    "mv_sales_by_region": lambda s: mv_sales_by_region(s.fct_orders, s.dim_customers),
    "mv_seller_performance": lambda s: mv_seller_performance(s.fct_orders, s.dim_sellers),
    "mv_top_products": lambda s: mv_top_products(s.fct_orders, s.dim_products),
}
"""Mart name -> function of an :class:`~mercadia.plans.star_orders.OrderStar`, in name order."""
