"""Results stay exact when one key holds a third of the rows.

The input is the small test tables with made-up skew added: one customer
owns a third of the orders, one seller a third of the items, and one order
a third of the items.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercadia.plans import jobs
from mercadia.plans.reference import reference_sql, reference_sql_natural_facts

from compare import assert_same_rows
from conftest import RAW_TABLES, duck_for


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    if not os.path.isdir(src):
        pytest.skip("no sf0.001 tables")
    out = str(tmp_path_factory.mktemp("skewed"))
    arrow = {name: pq.read_table(f"{src}/{name}.parquet") for name in RAW_TABLES}
    tables = {name: table.to_pandas() for name, table in arrow.items()}
    orders, items = tables["order_headers"], tables["order_items"]
    hot_customer = tables["customers"]["customer_id"].iloc[0]
    orders.loc[orders.index % 3 == 0, "customer_id"] = hot_customer
    hot_seller = tables["sellers"]["seller_id"].iloc[0]
    items.loc[items.index % 3 == 1, "seller_id"] = hot_seller
    hot_order = orders["order_id"].iloc[1]
    moved = items.index % 3 == 2
    items.loc[moved, "order_id"] = hot_order
    items.loc[moved, "order_item_id"] = range(100, 100 + int(moved.sum()))
    for name, frame in tables.items():
        table = pa.Table.from_pandas(frame, schema=arrow[name].schema, preserve_index=False)
        pq.write_table(table, f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(
    "name",
    ["mv_seller_performance", "mv_customer_recurrence", "top_sellers", "business_kpis", "repeat_customer_segments",
     "v_seller_performance", "check_constraints", "order_item_rollup"],
)
def test_reports_under_skew(spark, skewed_dir, name):
    con = duck_for(skewed_dir)
    expected = con.execute(reference_sql()[name]).fetchall()
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir).collect(), expected, label=name)


def test_item_fact_under_skew(spark, skewed_dir):
    fact = jobs.fct_order_items(spark, skewed_dir)
    natural = (
        fact.join(jobs.dim_customers_versioned(spark, skewed_dir).select("customer_key", "customer_id"),
                  "customer_key", "left")
        .join(jobs.dim_products_versioned(spark, skewed_dir).select("product_key", "product_id"), "product_key",
              "left")
        .join(jobs.dim_sellers_versioned(spark, skewed_dir).select("seller_key", "seller_id"), "seller_key", "left")
        .select("customer_id", "product_id", "seller_id", "purchase_date_key", "approval_date_key",
                "carrier_date_key", "delivery_date_key", "order_id", "order_item_id", "price", "freight_value",
                "payment_value", "total_order_value", "delivery_time_days", "estimated_delivery_time_days",
                "delivery_delay_days", "review_score", "is_delayed", "is_cancelled")
    )
    expected = duck_for(skewed_dir).execute(reference_sql_natural_facts()["fct_order_items"]).fetchall()
    assert_same_rows(natural.collect(), expected, label="fct_order_items")
    assert fact.agg(F.count_distinct("order_fact_key")).first()[0] == fact.count()
