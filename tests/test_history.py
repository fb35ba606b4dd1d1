"""SCD type 2 merge, the run log and the CSV round trip."""

import datetime as dt

from pyspark.sql import functions as F

from mercadia.plans.quality import duplicate_keys
from mercadia.plans.star_items import OPEN_END, calendar_range, scd2_merge
from mercadia.sources.files import read_csv, write_csv
from mercadia.sources.schemas import typed_schema

DIM_SCHEMA = (
    "customer_key long, customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string, customer_region string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)
T0, T1 = dt.datetime(2018, 11, 1), dt.datetime(2018, 12, 1)


def test_scd2_merge(spark):
    # Made-up customers.
    old = spark.createDataFrame(
        [
            (1, "a", "u1", "01000", "x", "SP", "Sudeste", T0, OPEN_END, True),
            (2, "b", "u2", None, "y", "RJ", "Sudeste", T0, OPEN_END, True),
            (3, "c", "u3", "03000", "z", "BA", "Nordeste", T0, OPEN_END, True),
        ],
        DIM_SCHEMA,
    )
    snap = spark.createDataFrame(
        [
            ("a", "u1", "01000", "x", "SP", "Sudeste"),
            ("b", "u2", None, "w", "RJ", "Sudeste"),
            ("d", "u4", "04000", "v", "PR", "Sur"),
        ],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, customer_region string",
    )
    merged = scd2_merge(old, snap, T1)
    rows = sorted((r.customer_id, r.customer_city, r.valid_from, r.valid_to, r.is_current, r.customer_key)
                  for r in merged.collect())
    assert rows == [
        ("a", "x", T0, OPEN_END, True, 1),
        ("b", "w", T1, OPEN_END, True, rows[1][5]),
        ("b", "y", T0, T1, False, 2),
        ("c", "z", T0, OPEN_END, True, 3),
        ("d", "v", T1, OPEN_END, True, rows[4][5]),
    ]
    assert {rows[1][5], rows[4][5]} == {4, 5}
    assert duplicate_keys(merged).count() == 0


def test_calendar_range(spark):
    cal = calendar_range(spark, dt.date(2018, 12, 30), dt.date(2019, 1, 2)).orderBy("date_key").collect()
    assert [c.date_key for c in cal] == [20181230, 20181231, 20190101, 20190102]
    assert (cal[0].day_of_week, cal[0].day_name, cal[0].season, cal[0].is_weekend) == (0, "Sunday", "Verano", True)
    assert cal[1].week == 1
    assert calendar_range(spark, dt.date(2019, 1, 2), dt.date(2019, 1, 1)).count() == 0
    more = calendar_range(spark, dt.date(2019, 1, 1), dt.date(2019, 1, 3),
                          existing=calendar_range(spark, dt.date(2018, 12, 30), dt.date(2019, 1, 2)))
    assert more.count() == 5


def test_csv_round_trip(spark, tmp_path):
    # Made-up review text with line breaks, quotes, commas, emoji and empty text.
    rows = [
        ("r1", "o1", 5, None, 'Linha 1\nLinha "2", fim 😀', dt.datetime(2018, 1, 1), None),
        ("r2", "o2", None, "", "a,b\r\nc", None, dt.datetime(2018, 1, 2, 3, 4, 5)),
        ("r3", "o3", 0, "t", '""', dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1)),
    ]
    df = spark.createDataFrame(rows, typed_schema("order_reviews"))
    path = str(tmp_path / "reviews")
    write_csv(df, path)
    back = read_csv(spark, path, typed_schema("order_reviews"), multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.where(F.col("review_comment_title") == "").count() == 1
