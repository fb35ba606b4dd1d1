"""The warehouse built from CSV files equals the one built from Parquet."""

import os

import pytest

from mercadia.plans import marts
from mercadia.plans.context import Warehouse
from mercadia.sources.files import write_csv
from mercadia.sources.raw import read_raw
from mercadia.sources.schemas import SOURCE_TABLES

from compare import assert_same_rows


@pytest.fixture(scope="module")
def raw_dir(data_root):
    path = f"{data_root}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def test_csv_warehouse_matches_parquet(spark, raw_dir, tmp_path):
    csv_dir = str(tmp_path / "csv")
    names = {}
    for table in SOURCE_TABLES:
        # One file per table keeps the table order of the Parquet source.
        folder = f"{csv_dir}/{table}_export"
        write_csv(read_raw(spark, raw_dir, table).coalesce(1), folder)
        names[table] = f"{table}_export/*.csv"
    from_csv = Warehouse.from_csv(spark, csv_dir, names)
    from_parquet = Warehouse(spark, raw_dir)
    for name in ["customers", "orders", "order_reviews", "order_items"]:
        assert_same_rows(from_csv.clean[name].drop("_pos").collect(),
                         from_parquet.clean[name].drop("_pos").collect(), label=name)
    a = marts.mv_sales_by_month(from_csv.order_star.fct_orders, from_csv.order_star.dim_date).collect()
    b = marts.mv_sales_by_month(from_parquet.order_star.fct_orders, from_parquet.order_star.dim_date).collect()
    assert_same_rows(a, b, ordered=True, label="mv_sales_by_month")
