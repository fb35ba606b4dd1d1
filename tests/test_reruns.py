"""Jobs and reports follow changes of their raw tables; stored tables outlast a session's catalog."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mercadia.functions.time import parse_time_text
from mercadia.plans import jobs, quality, storage, warehouse
from mercadia.plans.context import DEFAULT_AS_OF
from mercadia.sources.raw import read_raw, read_raw_csv


def counts_of_stored(spark, raw):
    """Rows of the lake and of the item-grain warehouse, stored when first asked for."""
    lake = {r.table_name: r.rows for r in jobs.stage_snapshot(spark, raw).collect()}
    return lake | {r.tabla: r.registros for r in jobs.row_counts(spark, raw).collect()}


def test_reruns_use_the_current_tables(spark, data_root, tmp_path):
    raw = str(tmp_path / "raw")
    (tmp_path / "raw").mkdir()
    for table in os.scandir(f"{data_root}/sf0.001"):
        shutil.copyfile(table.path, f"{raw}/{table.name}")
    stored = counts_of_stored(spark, raw)
    before = {r[0]: r[1] for r in jobs.build_star_orders(spark, raw).collect()}
    months = jobs.mv_sales_by_month(spark, raw).count()
    orders = spark.read.parquet(f"{raw}/order_headers.parquet").limit(40).toPandas()
    spark.createDataFrame(orders).coalesce(1).write.parquet(f"{raw}/new")
    shutil.rmtree(f"{raw}/order_headers.parquet", ignore_errors=True)
    (tmp_path / "raw" / "order_headers.parquet").unlink(missing_ok=True)
    shutil.move(f"{raw}/new", f"{raw}/order_headers.parquet")
    after = {r[0]: r[1] for r in jobs.build_star_orders(spark, raw).collect()}
    assert after["fct_orders"] <= 40 < before["fct_orders"]
    assert jobs.mv_sales_by_month(spark, raw).count() < months
    later = counts_of_stored(spark, raw)
    assert later["order_headers"] == 40 < stored["order_headers"]
    assert later["fct_orders"] == jobs.fct_order_items(spark, raw).count() < stored["fct_orders"]
    assert {r.table_name: r.rows for r in jobs.load_warehouse(spark, raw).selectExpr("table_name", "rows_loaded AS rows").collect()} == after

    # A later application knows the files, but its catalog is empty.
    root = f"{jobs.job_root(spark, raw)}/{warehouse.STAR_ORDERS}"
    spark.sql(f"DROP DATABASE {storage.database_name(root)} CASCADE")
    assert storage.stored_exists(spark, root, "fct_orders")
    assert storage.stored(spark, root, "fct_orders").count() == after["fct_orders"]


def test_time_text_with_a_closing_line_break_is_null(spark):
    texts = [("2018-01-01 00:00:00",), ("2018-01-01 00:00:00\n",), ("2018-01-01 00:00:00\r",)]
    found = spark.createDataFrame(texts, "t string").select(parse_time_text(F.col("t")).isNull().alias("n")).collect()
    assert [r.n for r in found] == [False, True, True]


def test_integrity_reports_count_planted_orphans(spark):
    fact = spark.createDataFrame([(1, 1, 9, 1), (2, 9, 9, 1), (None, 1, 1, None)],
                                 "customer_key long, product_key long, seller_key long, purchase_date_key long")
    one = spark.range(1, 2)
    dims = [one.withColumnRenamed("id", k) for k in ("customer_key", "product_key", "seller_key", "date_key")]
    found = {r.key_column: (r.orphans, r.passed) for r in quality.referential_integrity(fact, *dims).collect()}
    assert found == {"customer_key": (1, False), "product_key": (1, False), "seller_key": (2, False),
                     "purchase_date_key": (0, True)}
    assert [r["count"] for r in quality.orphan_report(fact, *dims[:3]).collect()] == [2, 1, 2]
    assert quality.orphan_customer_count(fact, dims[0]).first()[0] == 2


def test_a_failing_table_replaces_none(spark, data_root, tmp_path):
    raw, root = f"{data_root}/sf0.001", str(tmp_path / "root")

    def reader(name, with_position):
        table = read_raw(spark, raw, name, with_position)
        return table.withColumn("price", F.raise_error(F.lit("unreadable")).cast("decimal(10,2)")) if name == "order_items" else table

    with pytest.raises(Exception, match="unreadable"):
        warehouse.ingest_sources(spark, raw, root, DEFAULT_AS_OF, reader)
    folder = f"{root}/{warehouse.OPERATIONAL}"
    assert not any(storage.stored_exists(spark, folder, name) for name in warehouse.LOAD_ORDER)
    warehouse.ingest_sources(spark, raw, root, DEFAULT_AS_OF)
    assert all(storage.stored_exists(spark, folder, name) for name in warehouse.LOAD_ORDER)


def test_csv_files_with_missing_or_unreadable_parts_fail(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_csv(spark, str(tmp_path), "order_payments")
    # A line made up for this test: its value is no number.
    (tmp_path / "order_payments.csv").write_text(
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\na,1,boleto,1,2.50\nb,x,boleto,1,2.50\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_raw_csv(spark, str(tmp_path), "order_payments").collect()
