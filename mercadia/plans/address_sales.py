"""Sales by the state in which customers lived when they bought."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.operators.temporal import join_as_of


def sales_by_address_at_purchase(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Items and revenue per state at the time of purchase, next to the same by current state.

    ``items`` is the item fact, ``orders`` the cleaned orders and ``customers``
    the versioned customer dimension.  A report by current addresses moves
    old sales along when a customer moves; this one leaves them where they were
    made.
    """
    bought = items.select("order_id", "total_order_value").join(
        orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id"
    )
    now = customers.where("is_current").select("customer_id", F.col("customer_state").alias("state_now"))
    placed = join_as_of(
        bought, customers, "customer_id", "order_purchase_timestamp", {"customer_state": "state_then"}
    ).join(now, "customer_id", "left")
    none = F.lit(0).cast("decimal(10,2)")

    def entry(state: str, then: bool) -> F.Column:
        value = F.col("total_order_value")
        return F.struct(
            F.col(state).alias("customer_state"),
            F.lit(int(then)).alias("items_then"),
            (value if then else none).alias("revenue_then"),
            F.lit(int(not then)).alias("items_now"),
            (none if then else value).alias("revenue_now"),
        )

    return (
        placed.select(F.inline(F.array(entry("state_then", True), entry("state_now", False))))
        .groupBy("customer_state")
        .agg(
            F.sum("items_then").alias("items_at_purchase"),
            F.sum("revenue_then").cast("decimal(20,2)").alias("revenue_at_purchase"),
            F.sum("items_now").alias("items_now"),
            F.sum("revenue_now").cast("decimal(20,2)").alias("revenue_now"),
        )
    )
