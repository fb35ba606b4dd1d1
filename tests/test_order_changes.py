"""Stored facts and marts brought up to date from changed orders, and joins to past versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercadia.functions.time import ts_literal
from mercadia.operators.temporal import join_as_of
from mercadia.plans import marts
from mercadia.plans.address_sales import sales_by_address_at_purchase
from mercadia.plans.context import Warehouse
from mercadia.plans.star_items import fct_order_items

FIRST, SECOND, THIRD = (dt.datetime(2019, 1, day) for day in (1, 2, 3))
DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_date")


@pytest.fixture(scope="module")
def whole(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def earlier(whole):
    """Order tables made up for the tests: orders of 2018-05 on are missing, those of 2017-08 were not canceled or delivered yet."""
    bought = F.col("order_purchase_timestamp")
    open_then = F.coalesce(F.date_format(bought, "yyyy-MM") == "2017-08", F.lit(False))
    orders = whole.clean["orders"].where(F.coalesce(bought < ts_literal(dt.datetime(2018, 5, 1)), F.lit(True))).withColumns(
        {
            "order_status": F.when(open_then, "shipped").otherwise(F.col("order_status")),
            "order_delivered_customer_date": F.when(~open_then, F.col("order_delivered_customer_date")),
        }
    )
    return whole.clean | {"orders": orders}


def assert_same(found, expected):
    columns = expected.columns
    assert found.select(columns).exceptAll(expected).isEmpty() and expected.exceptAll(found.select(columns)).isEmpty()


def test_events_meet_the_version_valid_at_their_time(spark):
    day = [dt.datetime(2018, 1, d) for d in range(1, 9)]
    versions = spark.createDataFrame(
        [("a", "SP", day[1], day[3], False), ("a", "RJ", day[3], day[7], True), ("b", None, day[1], day[7], True)],
        "customer_id string, customer_state string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )
    events = [("a", day[0]), ("a", day[1]), ("a", day[3]), ("a", day[7]), ("a", None), ("b", day[2]), ("c", day[2])]
    frame = spark.createDataFrame([(str(i), *e) for i, e in enumerate(events)], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    found = join_as_of(frame, versions, "customer_id", "order_purchase_timestamp", {"customer_state": "state"})
    assert [r["state"] for r in found.orderBy("order_id").collect()] == [None, "SP", "RJ", None, None, None, None]
    sales = sales_by_address_at_purchase(frame.selectExpr("order_id", "1.50BD AS total_order_value"), frame, versions)
    rows = {r["customer_state"]: tuple(map(float, r[1:])) for r in sales.collect()}
    assert rows == {"SP": (1, 1.5, 0, 0), "RJ": (1, 1.5, 5, 7.5), None: (5, 7.5, 2, 3)}
