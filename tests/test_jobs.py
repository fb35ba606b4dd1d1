"""Stored-table jobs and whole-table invariants over the small test tables."""

import os

import pytest
from pyspark.sql import functions as F

from mercadia.plans import jobs, marts


@pytest.fixture(scope="module")
def raw_dir(data_root):
    path = f"{data_root}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def test_export_csv_round_trip(spark, raw_dir):
    back = jobs.export_csv(spark, raw_dir)
    original = jobs.ingest_order_reviews(spark, raw_dir)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_ingest_sources_counts_and_rerun(spark, raw_dir):
    first = {r.table_name: (r.rows_read, r.rows_loaded) for r in jobs.ingest_sources(spark, raw_dir).collect()}
    raw_orders = spark.read.parquet(f"{raw_dir}/order_headers.parquet").count()
    assert first["order_headers"] == (raw_orders, raw_orders)
    assert first["customers"][1] == spark.read.parquet(f"{raw_dir}/customers.parquet").select(
        "customer_id").distinct().count()
    again = {r.table_name: (r.rows_read, r.rows_loaded) for r in jobs.ingest_sources(spark, raw_dir).collect()}
    assert again == first


def test_star_orders_store_and_integrity(spark, raw_dir):
    built = {r.table_name: r.rows for r in jobs.build_star_orders(spark, raw_dir).collect()}
    assert built["fct_orders"] == jobs.fct_orders(spark, raw_dir).count()
    integrity = jobs.referential_integrity(spark, raw_dir).collect()
    assert all(r.passed and r.orphans == 0 for r in integrity)
    loaded = jobs.load_warehouse(spark, raw_dir).collect()
    assert [r.table_name for r in loaded] == ["dim_customers", "dim_products", "dim_sellers", "dim_date", "fct_orders"]
    assert all(r.count_ok for r in loaded)
    assert {r.table_name: r.rows_loaded for r in loaded} == built
    full = {r.table_name: r.rows for r in jobs.run_full_etl(spark, raw_dir).collect()}
    assert full == built


def test_item_fact_invariants(spark, raw_dir):
    fact = jobs.fct_order_items(spark, raw_dir)
    keys = [r.order_fact_key for r in fact.select("order_fact_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    paid = fact.groupBy("order_id").agg(
        F.count_if(F.col("payment_value") > 0).alias("n"), F.count("payment_value").alias("c"),
        F.count(F.lit(1)).alias("rows"))
    assert paid.where((F.col("n") > 1) | ((F.col("c") > 0) & (F.col("c") != F.col("rows")))).count() == 0
    assert {r.issue: r["count"] for r in jobs.orphan_report(spark, raw_dir).collect()} == {
        "Órdenes sin cliente": 0, "Órdenes sin producto": 0, "Órdenes sin vendedor": 0}
    counts = {r.tabla: r.registros for r in jobs.row_counts(spark, raw_dir).collect()}
    assert counts["fct_orders"] == fact.count()
    assert counts["dim_date"] == 1827
    today = {r.tabla: r.creados_hoy for r in jobs.created_today(spark, raw_dir).collect()}
    assert today["fct_orders"] == fact.count()


def test_models_agree_on_value(spark, raw_dir):
    order_total = jobs.fct_orders(spark, raw_dir).where(F.col("items_count") > 0).agg(
        F.sum("order_total_value")).first()[0]
    item_total = jobs.fct_order_items(spark, raw_dir).agg(F.sum("total_order_value")).first()[0]
    assert order_total == item_total


def test_check_constraints_fires(spark, raw_dir):
    rows = jobs.check_constraints(spark, raw_dir).collect()
    rules = {(r.table_name, r.rule, r.column_name): r.violations for r in rows}
    assert ("order_items", "primary_key", "order_id,order_item_id") in rules
    assert all(v >= 0 for v in rules.values())
    assert rules[("order_headers", "primary_key", "order_id")] > 0


def test_register_views_for_sql(spark, raw_dir):
    names = jobs.register_views(spark, raw_dir, ["fct_orders", "dim_date", "mv_sales_by_month"])
    assert names == ["fct_orders", "dim_date", "mv_sales_by_month"]
    via_sql = spark.sql(
        "SELECT d.year, d.month, count(*) AS n FROM fct_orders f JOIN dim_date d ON f.purchase_date_key = d.date_key "
        "WHERE lower(f.order_status) NOT IN ('canceled', 'unavailable') GROUP BY d.year, d.month"
    )
    mart = {(r.year, r.month): r.total_orders for r in spark.table("mv_sales_by_month").collect()}
    assert {(r.year, r.month): r.n for r in via_sql.collect()} == mart


def test_clean_all_and_snapshot(spark, raw_dir):
    stored = {r.table_name: r.rows for r in jobs.clean_all(spark, raw_dir).collect()}
    assert stored == {
        "customers": jobs.clean_customers(spark, raw_dir).count(),
        "products": jobs.clean_products(spark, raw_dir).count(),
        "sellers": jobs.clean_sellers(spark, raw_dir).count(),
        "orders": jobs.clean_orders(spark, raw_dir).count(),
        "order_items": jobs.clean_order_items(spark, raw_dir).count(),
        "order_payments": jobs.clean_order_payments(spark, raw_dir).count(),
        "order_reviews": jobs.clean_order_reviews(spark, raw_dir).count(),
    }
    loaded = {r.table_name: r.rows_loaded for r in jobs.ingest_sources(spark, raw_dir).collect()}
    lake = jobs.stage_snapshot(spark, raw_dir).collect()
    assert {r.table_name: r.rows for r in lake} == loaded
    assert all(r.size_mb > 0 for r in lake)
    again = jobs.stage_snapshot(spark, raw_dir).collect()
    assert {r.table_name: r.rows for r in again} == loaded


def test_refresh_marts_stores_each_mart(spark, raw_dir):
    from mercadia.plans import storage

    report = jobs.refresh_marts(spark, raw_dir).collect()
    names = [r.mart_name for r in report]
    assert names == sorted(names) and len(names) == 9
    root = f"{jobs.job_root(spark, raw_dir)}/marts"
    stored = storage.stored(spark, root, "mv_sales_by_month")
    assert stored.exceptAll(jobs.mv_sales_by_month(spark, raw_dir)).count() == 0
    assert {r.mart_name: r.rows for r in report}["mv_sales_by_month"] == stored.count()


def test_quality_outputs(spark, raw_dir):
    fact = jobs.fct_order_items(spark, raw_dir)
    qualifying = fact.where(F.col("delivery_date_key").isNull())
    sample = jobs.undelivered_orders(spark, raw_dir)
    assert sample.count() == min(100, qualifying.count())
    assert sample.exceptAll(qualifying.select("order_id", "purchase_date_key", "delivery_date_key")).count() == 0
    assert jobs.orphan_customer_count(spark, raw_dir).first().huerfanos == 0
    profile = {r.table_name: r for r in jobs.table_profile(spark, raw_dir).collect()}
    assert profile["order_items"].rows == spark.read.parquet(f"{raw_dir}/order_items.parquet").count()
    assert profile["TOTAL"].rows == sum(r.rows for n, r in profile.items() if n != "TOTAL")
    assert profile["TOTAL"].num_columns is None and profile["customers"].num_columns == 5
    verdict = [r for r in jobs.verify_warehouse(spark, raw_dir).collect() if r.section == "verdict"]
    assert [r.value for r in verdict] == ["PASS"]


def test_warehouse_table_sizes(spark, raw_dir):
    rows = jobs.warehouse_table_sizes(spark, raw_dir).collect()
    assert len(rows) == 8 and all(r.size_bytes > 0 for r in rows)
    assert [r.size_bytes for r in rows] == sorted((r.size_bytes for r in rows), reverse=True)


def test_pretty_size(spark):
    from mercadia.plans.warehouse import pretty_size

    df = spark.createDataFrame([(8192,), (10239,), (10240,), (16384,), (10 * 1024**2,), (1294 * 1024**2,)],
                               "b long")
    got = [r.s for r in df.select(pretty_size(F.col("b")).alias("s")).collect()]
    assert got == ["8192 bytes", "10239 bytes", "10 kB", "16 kB", "10 MB", "1294 MB"]


def test_results_survive_repartitioning(spark, raw_dir):
    from mercadia.plans import item_reports
    from mercadia.plans.context import Warehouse

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            wh = Warehouse(spark, raw_dir)
            star = wh.order_star
            results.append((
                sorted(map(tuple, marts.mv_sales_by_month(star.fct_orders, star.dim_date).collect())),
                sorted(map(tuple, item_reports.business_kpis(wh.item_star).collect())),
                star.fct_orders.count(),
                sorted(r.order_key for r in star.fct_orders.select("order_key").collect()),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
