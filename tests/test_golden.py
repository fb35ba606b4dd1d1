"""A small case worked out by hand from the cleaning and fact rules.

Every id, name and amount below is made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from mercadia.plans import cleaning, item_reports, marts
from mercadia.plans.star_items import build_item_star
from mercadia.plans.star_orders import build_order_star

from rows import raw_frame


def ts(text):
    return text


@pytest.fixture(scope="module")
def golden(spark):
    raw = {
        "customers": [
            ("c1", "u1", "01037", " Sao Paulo ", "sp"),
            ("c1", "u9", "99999", "dup", "RJ"),
            ("c2", "u1", "20000", "Rio", "XX"),
            ("c3", "u3", None, "Natal", "RN"),
        ],
        "products": [
            ("p1", "cat_1", 10, 10, 1, 499, 10, 10, 10),
            ("p2", "cat_2", 10, 10, 1, 500, 1, 2, 3),
            ("p3", None, None, None, None, None, 5, 5, 5),
            ("p4", "cat_1", 10, 10, 1, 2000, 1, 1, 1),
        ],
        "category_translation": [("cat_1", "en_1")],
        "sellers": [("s1", "80000", "Curitiba", "PR"), ("s2", None, "\tSalvador ", "ba")],
        "order_items": [
            ("o1", 1, "p1", "s1", "2018-01-05 00:00:00", D("10.00"), D("1.50")),
            ("o1", 2, "p2", "s2", "2018-01-05 00:00:00", D("20.00"), D("2.50")),
            ("o2", 1, "p1", "s1", "2018-01-05 00:00:00", D("-5.00"), D("1.00")),
            ("o2", 2, "p3", "s2", "2018-01-05 00:00:00", D("30.00"), D("0.00")),
            ("o4", 1, "p2", "s1", "2018-01-05 00:00:00", D("100.00"), D("10.00")),
        ],
        "order_payments": [
            ("o1", 1, "VOUCHER", 1, D("4.00")),
            ("o1", 2, "credit_card", 3, D("30.00")),
            ("o2", 1, "boleto", 0, D("30.00")),
            ("o4", 1, "credit_card", 10, D("110.00")),
        ],
        "order_reviews": [
            ("r1", "o1", 5, None, None, "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
            ("r2", "o1", 4, None, None, "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
            ("r1", "o2", 1, None, None, "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
            ("r3", "o4", 6, None, None, "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
            ("r4", "o3", 1, None, None, "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
        ],
        "order_headers": [
            ("o1", "c1", "DELIVERED", "2018-01-01 23:00:00", None, None, "2018-01-02 01:00:00", "2018-01-10 00:00:00"),
            ("o2", "c1", "delivered", "2018-01-03 10:00:00", None, None, "2018-01-10 05:00:00", "2018-01-10 00:00:00"),
            ("o3", "c2", "canceled", "2018-01-07 12:00:00", None, None, None, "2018-01-07 00:00:00"),
            ("o4", "c2", "delivered", "2017-12-31 08:00:00", None, None, "2018-02-05 09:00:00", "2018-01-20 00:00:00"),
            ("o5", "c3", "shipped", "2018-01-09 00:00:00", None, None, None, "2018-01-20 00:00:00"),
            ("o6", "c1", "shipped", "not a date", None, None, None, "2018-01-20 00:00:00"),
        ],
        "geolocation": [("01037", D("-23.5"), D("-46.6"), " Sao Paulo", "sp")],
    }
    frames = {name: raw_frame(spark, name, rows) for name, rows in raw.items()}
    clean = {name: fn(frames[src]) for name, (src, fn) in cleaning.CLEANERS.items()}
    star = build_order_star(clean, frames["category_translation"])
    items = build_item_star(spark, star, clean, frames["geolocation"], dt.datetime(2018, 11, 1))
    return clean, star, items


def test_clean_customers(golden):
    clean, _, _ = golden
    rows = {r.customer_id: r for r in clean["customers"].collect()}
    assert set(rows) == {"c1", "c2"}
    assert (rows["c1"].customer_city, rows["c1"].customer_state, rows["c1"].customer_unique_id) == (
        "sao paulo", "SP", "u1")


def test_clean_sellers_strip_unicode_space(golden):
    clean, _, _ = golden
    rows = {r.seller_id: r for r in clean["sellers"].collect()}
    assert rows["s2"].seller_city == "salvador"
    assert rows["s2"].seller_state == "BA"
    assert rows["s2"].seller_zip_code_prefix is None


def test_dimensions(golden):
    _, star, _ = golden
    cust = {r.customer_id: r.customer_region for r in star.dim_customers.collect()}
    assert cust == {"c1": "Sudeste", "c2": "Desconocido"}
    prods = {r.product_id: (r.product_size, r.product_category_name_english) for r in star.dim_products.collect()}
    assert prods == {
        "p1": ("pequeno", "en_1"),
        "p2": ("mediano", "without_category"),
        "p3": ("desconocido", "without_category"),
        "p4": ("grande", "en_1"),
    }
    sellers = {r.seller_id: r.seller_region for r in star.dim_sellers.collect()}
    assert sellers == {"s1": "Sur", "s2": "Nordeste"}
    days = star.dim_date.orderBy("date_key").collect()
    assert len(days) == 10
    assert days[0].full_date == dt.date(2017, 12, 31) and days[0].day_of_week == 6 and days[0].week_of_year == 52
    assert [d.date_key for d in days] == list(range(1, 11))


def test_fct_orders(golden):
    _, star, _ = golden
    keys = {
        "p": {r.product_key: r.product_id for r in star.dim_products.collect()},
        "s": {r.seller_key: r.seller_id for r in star.dim_sellers.collect()},
    }
    got = {
        r.order_id: (
            keys["p"].get(r.product_key), keys["s"].get(r.seller_key), r.purchase_date_key, r.items_count,
            r.total_items_price, r.total_freight, r.total_payment, r.order_total_value, r.max_installments,
            r.payment_type, r.review_score, r.delivery_time_days, r.estimated_delivery_time_days, r.is_delayed,
            r.delay_days,
        )
        for r in star.fct_orders.collect()
    }
    assert got == {
        "o1": ("p1", "s1", 2, 2, D("30.00"), D("4.00"), D("34.00"), D("34.00"), 3, "voucher", D("4.50"), 0, 8,
               False, 0),
        "o2": ("p3", "s2", 4, 1, D("30.00"), D("0.00"), D("0.00"), D("30.00"), 1, None, D("0.00"), 6, 6, True, 0),
        "o3": (None, None, 8, 0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), 1, None, D("1.00"), None, -1, False,
               0),
        "o4": ("p2", "s1", 1, 1, D("100.00"), D("10.00"), D("110.00"), D("110.00"), 10, "credit_card", D("0.00"),
               36, 19, True, 16),
    }
    assert sorted(r.order_key for r in star.fct_orders.collect()) == [1, 2, 3, 4]


def test_sales_by_month(golden):
    _, star, _ = golden
    rows = marts.mv_sales_by_month(star.fct_orders, star.dim_date).collect()
    assert [(r.year, r.month, r.total_orders, r.total_revenue, r.avg_review_score, r.delayed_percentage)
            for r in rows] == [(2017, 12, 1, D("110.00"), 0.0, 100.0), (2018, 1, 2, D("64.00"), 2.25, 50.0)]


def test_executive_dashboard(golden):
    _, star, _ = golden
    rows = {r.metric_name: r.metric_value for r in marts.mv_executive_dashboard(star.fct_orders).collect()}
    assert rows == {
        "Total Orders": "3",
        "Total Revenue": "R$ 174.00",
        "Average Order Value": "R$ 58.00",
        "Unique Customers": "2",
        "Average Review Score": "1.50",
        "On-Time Delivery Rate": "33.3%",
    }


def test_item_fact(golden):
    _, _, items = golden
    got = sorted(
        (r.order_id, r.order_item_id, r.payment_value, r.total_order_value, r.review_score, r.delivery_delay_days,
         r.is_cancelled)
        for r in items.fct_order_items.collect()
    )
    assert got == [
        ("o1", 1, D("34.00"), D("11.50"), 5, 0, False),
        ("o1", 2, D("0.00"), D("22.50"), 5, 0, False),
        ("o2", 2, None, D("30.00"), None, 0, False),
        ("o4", 1, D("110.00"), D("110.00"), None, 16, False),
    ]


def test_cohort(golden):
    _, _, items = golden
    rows = item_reports.cohort_revenue(items).collect()
    assert [(r.cohort_year, r.cohort_month, r.cohort_size, r.total_revenue) for r in rows] == [
        (2017, 1, 1, D("174.00"))
    ]
    true = item_reports.cohort_revenue(items, true_first_month=True).collect()
    assert [(r.cohort_year, r.cohort_month) for r in true] == [(2017, 12)]
