"""Both facts against DuckDB, with surrogate keys mapped back to natural values."""

import os

import pytest
from pyspark.sql import functions as F

from mercadia.plans import jobs
from mercadia.plans.reference import reference_sql_natural_facts

from compare import assert_same_rows
from conftest import duck_for


@pytest.fixture(params=["sf0.01", "odd"])
def raw_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_fct_orders_natural(spark, raw_dir):
    fact = jobs.fct_orders(spark, raw_dir)
    keys = fact.select("order_key").collect()
    assert sorted(r[0] for r in keys) == list(range(1, len(keys) + 1))
    natural = (
        fact.join(jobs.dim_customers(spark, raw_dir).select("customer_key", "customer_id"), "customer_key", "left")
        .join(jobs.dim_products(spark, raw_dir).select("product_key", "product_id"), "product_key", "left")
        .join(jobs.dim_sellers(spark, raw_dir).select("seller_key", "seller_id"), "seller_key", "left")
        .join(jobs.dim_date(spark, raw_dir).select(F.col("date_key").alias("purchase_date_key"),
                                                    F.col("full_date").alias("purchase_date")), "purchase_date_key",
              "left")
        .select("order_id", "customer_id", "product_id", "seller_id", "purchase_date", "order_status", "items_count",
                "total_items_price", "total_freight", "total_payment", "order_total_value", "max_installments",
                "payment_type", "review_score", "delivery_time_days", "estimated_delivery_time_days", "is_delayed",
                "delay_days")
    )
    expected = duck_for(raw_dir).execute(reference_sql_natural_facts()["fct_orders"]).fetchall()
    assert_same_rows(natural.collect(), expected, label="fct_orders")


def test_fct_order_items_natural(spark, raw_dir):
    fact = jobs.fct_order_items(spark, raw_dir)
    natural = (
        fact.join(jobs.dim_customers_versioned(spark, raw_dir).select("customer_key", "customer_id"), "customer_key",
                  "left")
        .join(jobs.dim_products_versioned(spark, raw_dir).select("product_key", "product_id"), "product_key", "left")
        .join(jobs.dim_sellers_versioned(spark, raw_dir).select("seller_key", "seller_id"), "seller_key", "left")
        .select("customer_id", "product_id", "seller_id", "purchase_date_key", "approval_date_key", "carrier_date_key",
                "delivery_date_key", "order_id", "order_item_id", "price", "freight_value", "payment_value",
                "total_order_value", "delivery_time_days", "estimated_delivery_time_days", "delivery_delay_days",
                "review_score", "is_delayed", "is_cancelled")
    )
    expected = duck_for(raw_dir).execute(reference_sql_natural_facts()["fct_order_items"]).fetchall()
    assert_same_rows(natural.collect(), expected, label="fct_order_items")
