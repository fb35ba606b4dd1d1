"""Column expressions: time parsing, day counts, stripping, rounding, regions, text."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from mercadia.functions import (
    elapsed_days,
    fixed_text,
    money_text,
    normalize_city,
    parse_time_text,
    pct_r2,
    round_half_up,
    state_to_region,
    strip_space,
    yyyymmdd,
)


def test_parse_time_text(spark):
    cases = [
        ("2018-01-01 10:00:00", dt.datetime(2018, 1, 1, 10)),
        ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
        ("2018-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2018-01-01 24:00:00", None),
        ("2018-1-01 10:00:00", None),
        ("2018-01-01T10:00:00", None),
        (" 2018-01-01 10:00:00", None),
        ("2018-01-01 10:00:00.5", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.p for r in df.select(parse_time_text(F.col("t")).alias("p")).collect()]
    assert got == [e for _, e in cases]


def test_elapsed_days_floor(spark):
    rows = [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0),
        ("2018-01-01 12:00:00", "2018-01-01 10:00:00", -1),
        ("2018-01-01 00:00:00", "2018-01-03 00:00:00", 2),
        ("2018-01-01 00:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, e int").select(
        elapsed_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("d"), "e"
    )
    assert all(r.d == r.e for r in df.collect())


def test_strip_space_keeps_inner_and_composition(spark):
    # NFD text: 'e' followed by a combining acute accent.
    decomposed = "são josé"
    rows = [
        ("\t Sao  Paulo  ", "sao  paulo"),
        ("　rio ", "rio"),
        (decomposed + "\n", decomposed),
        ("\x1cx\x1f", "x"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "c string, e string")
    got = df.select(normalize_city(F.col("c")).alias("n"), "e").collect()
    assert all(r.n == r.e for r in got)
    assert [r.s for r in spark.createDataFrame([("  a b  ",)], "c string").select(
        strip_space(F.col("c")).alias("s")).collect()] == ["a b"]


def test_round_half_up_exact(spark):
    pairs = [(1, 8), (-1, 8), (2, 3), (1, 3), (5, 2), (-5, 2), (1234567, 1000), (10**15 + 5, 10**17), (7, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_half_up(F.col("n"), F.col("d"), 2).alias("v")).collect()]

    def expected(n, d):
        q = Fraction(n, d) * 100
        sign = -1 if q < 0 else 1
        whole = int(abs(q) + Fraction(1, 2))
        return Fraction(sign * whole, 100)

    assert [Fraction(str(v)) for v in got] == [expected(n, d) for n, d in pairs]


def test_round_half_up_decimal_and_zero_count(spark):
    df = spark.createDataFrame([("10.005", 1), ("1.00", 0)], "n string, d long").select(
        round_half_up(F.col("n").cast("decimal(10,3)"), F.col("d"), 2).alias("v")
    )
    assert [str(r.v) if r.v is not None else None for r in df.collect()] == ["10.01", None]


def test_pct_r2(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 32), (0, 5), (3, 0)], "a long, b long")
    got = [r.p for r in df.select(pct_r2(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [33.33, 66.67, 3.13, 0.0, None]


def test_state_to_region(spark):
    df = spark.createDataFrame([("SP",), ("ba",), (" SP",), ("XX",), (None,), ("DF",), ("AC",)], "s string")
    got = [r.r for r in df.select(state_to_region(F.col("s")).alias("r")).collect()]
    assert got == ["Sudeste", "Desconocido", "Desconocido", "Desconocido", "Desconocido", "Centro-Oeste", "Norte"]


def test_money_and_fixed_text(spark):
    df = spark.createDataFrame([("1234567.80",), ("0.50",), ("58",)], "x string").select(
        money_text(F.col("x").cast("decimal(20,2)")).alias("m"), fixed_text(F.col("x").cast("decimal(20,2)"), 2).alias("f")
    )
    assert [(r.m, r.f) for r in df.collect()] == [
        ("R$ 1,234,567.80", "1234567.80"),
        ("R$ 0.50", "0.50"),
        ("R$ 58.00", "58.00"),
    ]


def test_yyyymmdd(spark):
    df = spark.createDataFrame([("2018-01-02 23:59:59",), (None,)], "t string").select(
        yyyymmdd(F.col("t").cast("timestamp_ntz")).alias("k")
    )
    assert [r.k for r in df.collect()] == [20180102, None]


def test_round_half_up_keeps_many_places(spark):
    df = spark.createDataFrame([(196, 13), (-1, 3)], "n long, d long").select(
        round_half_up(F.col("n"), F.col("d"), 12).alias("v")
    )
    assert [str(r.v) for r in df.collect()] == ["15.076923076923", "-0.333333333333"]
