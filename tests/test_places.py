"""Zip prefixes and shipping lanes against plain Python and the facts they sum up."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercadia.plans import jobs
from mercadia.plans.places import distance_km, zip_directory


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_positions_are_medians(spark, data_root, scale):
    rows = defaultdict(list)
    for r in jobs.ingest_geolocation(spark, f"{data_root}/{scale}").collect():
        rows[r.geolocation_zip_code_prefix].append(r)
    found = {r.zip_code_prefix: r for r in jobs.zip_directory(spark, f"{data_root}/{scale}").collect()}
    assert set(found) == set(rows)
    for key, held in rows.items():
        points = [r for r in held if r.geolocation_lat is not None and r.geolocation_lng is not None]
        assert found[key].points == len(points)
        for name, column in (("latitude", "geolocation_lat"), ("longitude", "geolocation_lng")):
            expected = float(statistics.median(r[column] for r in points)) if points else None
            assert found[key][name] == (pytest.approx(expected, abs=1e-9) if points else None)


def test_usual_names(spark):
    spellings = [("SP", "São Paulo"), (" sp", "sao paulo "), ("RJ", "Rio"), ("RJ", "rio"), ("AC", None), (None, "x")]
    rows = [("01", None, None, city, state) for state, city in spellings] + [("02", 1, 2, None, "SP")]
    schema = """geolocation_zip_code_prefix string, geolocation_lat int, geolocation_lng int,
                geolocation_city string, geolocation_state string"""
    found = zip_directory(spark.createDataFrame(rows, schema)).orderBy("zip_code_prefix").collect()
    assert [tuple(r) for r in found] == [("01", "rio", "RJ", None, None, 0), ("02", None, None, 1.0, 2.0, 1)]


def test_lanes_cover_every_item(spark, data_root):
    raw = f"{data_root}/sf0.001"
    lanes = jobs.shipping_lanes(spark, raw).collect()
    assert sum(r.num_items for r in lanes) == jobs.fct_order_items(spark, raw).count()
    assert Counter((r.seller_state, r.customer_state) for r in lanes).most_common(1)[0][1] == 1
    assert any(r.located_items for r in lanes)
    quarter = spark.range(1).select(distance_km(*[F.lit(x) for x in (0.0, 0.0, 0.0, 90.0)])).first()[0]
    assert quarter == pytest.approx(10007.543, abs=0.001)
