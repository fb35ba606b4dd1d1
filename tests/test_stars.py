"""Stars build only the tables that are asked for."""

import datetime as dt

from pyspark.sql import functions as F

from mercadia.plans import star_items
from mercadia.plans.star_items import build_item_star
from mercadia.plans.star_orders import build_order_star


def test_a_dimension_needs_no_other_table(spark):
    # Only the customers are given, so building any other table would fail.
    customers = spark.createDataFrame(
        [("c1", "p1", "01001", "sao paulo", "SP"), ("c2", "p1", "20000", "rio de janeiro", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    orders = build_order_star({"customers": customers}, None)
    items = build_item_star(spark, orders, {}, None, dt.datetime(2018, 11, 1))
    rows = items.dim_customers.select("customer_key", "customer_id", "is_current").collect()
    assert {r.customer_id for r in rows} == {"c1", "c2"}
    assert {r.customer_key for r in rows} == {1, 2}
    assert all(r.is_current for r in rows)


def test_item_keys_are_given_to_the_columns_of_the_fact_alone(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(star_items, "with_dense_key", lambda df, name: moved.extend(df.columns) or df.withColumn(name, F.lit(1)))
    columns = [*star_items.FCT_ORDER_ITEMS_COLUMNS[1:], "customer_id", "product_id", "seller_id", "_pos"]
    star_items.fct_order_items(spark.range(1).select(*[F.lit(0).alias(c) for c in columns]))
    assert moved == star_items.FCT_ORDER_ITEMS_COLUMNS[1:]
