"""The warehouse's jobs and reports as functions of ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the raw source tables (one Parquet file or
folder per table: customers, sellers, products, category_translation,
order_headers, order_items, order_payments, order_reviews, geolocation and
etl_runs).  Each function builds what it needs from those tables - sharing
cleaned tables and stars within a session through
:func:`mercadia.plans.context.warehouse` - and returns a DataFrame.  Jobs
that store tables write them under :func:`job_root`.
"""

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadia.plans import (
    ingest,
    item_reports,
    marts,
    order_reports,
    places,
    quality,
    reconciliation,
    runlog,
    star_orders,
    storage,
    views,
    warehouse,
)
from mercadia.plans import column_profile as columns
from mercadia.plans.context import DEFAULT_AS_OF, warehouse as shared_warehouse
from mercadia.sources.files import read_csv, write_csv
from mercadia.sources.raw import POS, csv_reader, read_raw
from mercadia.sources.schemas import SOURCE_TABLES, typed_schema


def job_root(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the tables that jobs store for ``raw_dir``.

    It lies in the folder named by the setting ``spark.mercadia.root``, or
    else in the configured ``spark.checkpoint.dir``, so later applications
    with the same setting find the tables again.  Each raw folder has a
    sub-folder of its own, so jobs over different inputs never collide.
    """
    tag = hashlib.sha1(raw_dir.encode()).hexdigest()[:16]
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.mercadia.root", conf.get("spark.checkpoint.dir", None)) or storage.shared_dir(spark)
    return f"{base.rstrip('/')}/mercadia/{tag}"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _w(spark: SparkSession, raw_dir: str):
    return shared_warehouse(spark, raw_dir)


def _typed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    raw = read_raw(spark, raw_dir, name, with_position=True)
    return ingest.ingest_table(name, raw, DEFAULT_AS_OF)


# ---------------------------------------------------------------- ingestion
def ingest_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed customers: the first row per ``customer_id``, values as given."""
    return _typed(spark, raw_dir, "customers").drop(POS)


def ingest_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order headers: five time-text columns parsed, every row kept."""
    return _typed(spark, raw_dir, "order_headers").drop(POS)


def ingest_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order items: shipping limit parsed, every row kept."""
    return _typed(spark, raw_dir, "order_items").drop(POS)


def ingest_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed reviews: the first row per ``review_id``, two times parsed."""
    return _typed(spark, raw_dir, "order_reviews").drop(POS)


def ingest_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed products, every row as given."""
    return _typed(spark, raw_dir, "products").drop(POS)


def ingest_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed sellers, every row as given."""
    return _typed(spark, raw_dir, "sellers").drop(POS)


def ingest_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed payments, every row as given."""
    return _typed(spark, raw_dir, "order_payments").drop(POS)


def ingest_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The Portuguese-to-English category lookup."""
    return _typed(spark, raw_dir, "category_translation").drop(POS)


def ingest_geolocation(spark: SparkSession, raw_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Geolocation rows unchanged (repeats kept) with a batch ``created_at``."""
    return ingest.ingest_geolocation(read_raw(spark, raw_dir, "geolocation"), as_of)


def ingest_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the nine typed operational tables; rows read and loaded per table."""
    return warehouse.ingest_sources(spark, raw_dir, job_root(spark, raw_dir), DEFAULT_AS_OF)


def stage_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot the typed tables into the lake; rows and size per table."""
    return warehouse.stage_snapshot(spark, raw_dir, job_root(spark, raw_dir), DEFAULT_AS_OF)


# ----------------------------------------------------------------- cleaning
def _clean(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return _w(spark, raw_dir).clean[name].drop(POS)


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned customers."""
    return _clean(spark, raw_dir, "customers")


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned products."""
    return _clean(spark, raw_dir, "products")


def clean_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sellers."""
    return _clean(spark, raw_dir, "sellers")


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned orders."""
    return _clean(spark, raw_dir, "orders")


def clean_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order items."""
    return _clean(spark, raw_dir, "order_items")


def clean_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned payments."""
    return _clean(spark, raw_dir, "order_payments")


def clean_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned reviews."""
    return _clean(spark, raw_dir, "order_reviews")


def clean_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the seven cleaned tables; rows per table."""
    return warehouse.clean_all(spark, raw_dir, job_root(spark, raw_dir))


# --------------------------------------------------------- order-grain star
def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension of the order-grain star."""
    return _w(spark, raw_dir).order_star.dim_customers


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension."""
    return _w(spark, raw_dir).order_star.dim_products


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller dimension."""
    return _w(spark, raw_dir).order_star.dim_sellers


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar of the order-grain star."""
    return _w(spark, raw_dir).order_star.dim_date


def order_item_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items per order: count, totals, first item's product and seller."""
    return star_orders.order_item_rollup(_w(spark, raw_dir).clean["order_items"])


def order_payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments per order: total, most installments, first type."""
    return star_orders.order_payment_rollup(_w(spark, raw_dir).clean["order_payments"])


def order_review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews per order: mean score with two decimals."""
    return star_orders.order_review_rollup(_w(spark, raw_dir).clean["order_reviews"])


def delivery_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned orders with delivery days, estimate days, delay flag and delay."""
    return star_orders.delivery_metrics(_w(spark, raw_dir).clean["orders"]).drop(POS)


def fct_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order-grain fact."""
    return _w(spark, raw_dir).order_star.fct_orders


def build_star_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the order-grain star; rows per table."""
    return warehouse.build_star_orders(spark, _w(spark, raw_dir), job_root(spark, raw_dir))


# ---------------------------------------------------------- item-grain star
def dim_customers_versioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with history columns."""
    return _w(spark, raw_dir).item_star.dim_customers


def dim_products_versioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension with history columns."""
    return _w(spark, raw_dir).item_star.dim_products


def dim_sellers_versioned(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller dimension with history columns."""
    return _w(spark, raw_dir).item_star.dim_sellers


def dim_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct normalised coordinate rows with region and key."""
    return _w(spark, raw_dir).dim_geolocation


def fct_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The item-grain fact."""
    return _w(spark, raw_dir).item_star.fct_order_items


def fct_sales_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales per product."""
    return _w(spark, raw_dir).item_star.fct_sales_monthly


def fct_customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime summary per customer record."""
    return _w(spark, raw_dir).item_star.fct_customer_summary


def build_star_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the item-grain warehouse; rows per table."""
    return warehouse.build_star_items(spark, _w(spark, raw_dir), job_root(spark, raw_dir), DEFAULT_AS_OF)


# ------------------------------------------------------------------- views
def v_orders_complete(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order row with its buyer's person id, city and state."""
    return views.v_orders_complete(ingest_orders(spark, raw_dir), ingest_customers(spark, raw_dir))


def v_order_items_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each item row with its product category and total value."""
    items = ingest_order_items(spark, raw_dir)
    products = read_raw(spark, raw_dir, "products", with_position=True)
    return views.v_order_items_detail(items, products, POS)


# ---------------------------------------------------------- stored tables
def load_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh of the serving warehouse; counts read and loaded per table."""
    return warehouse.load_warehouse(spark, _w(spark, raw_dir), job_root(spark, raw_dir))


def refresh_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recompute and replace the nine marts; rows per mart."""
    return warehouse.refresh_marts(spark, _w(spark, raw_dir), job_root(spark, raw_dir))


def run_full_etl(spark: SparkSession, raw_dir: str, run_staging: bool = True, run_transformation: bool = True,
                 run_dwh_load: bool = True) -> DataFrame:
    """Ingest, snapshot, build the star and load the warehouse, or only chosen phases; rows per loaded table."""
    return warehouse.run_full_etl(
        spark, raw_dir, job_root(spark, raw_dir), DEFAULT_AS_OF, None, run_staging, run_transformation, run_dwh_load
    )


def etl_from_csv(spark: SparkSession, csv_dir: str, file_names: dict[str, str] | None = None) -> DataFrame:
    """The full run from headed CSV files; the loaded orders with ids in place of surrogate keys.

    ``file_names`` maps table names to files not called ``<table>.csv``.
    """
    root = job_root(spark, csv_dir)
    warehouse.run_full_etl(spark, csv_dir, root, DEFAULT_AS_OF, csv_reader(spark, csv_dir, file_names))
    return views.orders_by_name(warehouse.served_star(spark, root))


# -------------------------------------------------------------------- marts
def _mart(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return marts.MARTS[name](_w(spark, raw_dir).order_star)

    run.__name__ = name
    run.__doc__ = getattr(marts, name).__doc__
    return run


mv_sales_by_month = _mart("mv_sales_by_month")
mv_sales_by_region = _mart("mv_sales_by_region")
mv_top_products = _mart("mv_top_products")
mv_seller_performance = _mart("mv_seller_performance")
mv_delivery_analysis = _mart("mv_delivery_analysis")
mv_payment_analysis = _mart("mv_payment_analysis")
mv_product_categories = _mart("mv_product_categories")
mv_customer_recurrence = _mart("mv_customer_recurrence")
mv_executive_dashboard = _mart("mv_executive_dashboard")


def export_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the typed reviews as headed CSV and read them back unchanged."""
    reviews = ingest_order_reviews(spark, raw_dir)
    path = f"{job_root(spark, raw_dir)}/export/order_reviews/run={_now():%Y%m%dT%H%M%S}-{id(reviews):x}"
    write_csv(reviews, path)
    return read_csv(spark, path, typed_schema("order_reviews"), multiline=True)


# ------------------------------------------------------------ item reports
def _item(fn):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(_w(spark, raw_dir).item_star)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


v_sales_by_state = _item(item_reports.v_sales_by_state)
v_top_products_by_category = _item(item_reports.v_top_products_by_category)
v_sales_trend = _item(item_reports.v_sales_trend)
v_seller_performance = _item(item_reports.v_seller_performance)
category_sales_by_month = _item(item_reports.category_sales_by_month)
top_categories = _item(item_reports.top_categories)
customer_value_by_state = _item(item_reports.customer_value_by_state)
top_customers = _item(item_reports.top_customers)
delivery_by_customer_region = _item(item_reports.delivery_by_customer_region)
delivery_by_seller_state = _item(item_reports.delivery_by_seller_state)
sales_by_year_month = _item(item_reports.sales_by_year_month)
sales_by_weekday = _item(item_reports.sales_by_weekday)
sales_by_season = _item(item_reports.sales_by_season)
category_analysis = _item(item_reports.category_analysis)
repeat_customer_segments = _item(item_reports.repeat_customer_segments)
rating_analysis = _item(item_reports.rating_analysis)
delay_vs_rating = _item(item_reports.delay_vs_rating)
top_sellers = _item(item_reports.top_sellers)
cohort_revenue = _item(item_reports.cohort_revenue)
business_kpis = _item(item_reports.business_kpis)


def cohort_by_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per cohort of persons, the cohort being the month of their first purchase."""
    return item_reports.cohort_revenue(_w(spark, raw_dir).item_star, true_first_month=True)


cohort_retention = _item(item_reports.cohort_retention)


def zip_directory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Usual city, state and central position of every zip prefix."""
    return places.zip_directory(read_raw(spark, raw_dir, "geolocation"))


def shipping_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness from seller state to customer state."""
    return places.shipping_lanes(_w(spark, raw_dir).item_star, zip_directory(spark, raw_dir))


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account for all sold value by outcome; store the lost items, with theirs, as ``quarantine/order_items``."""
    w = _w(spark, raw_dir)
    star = w.order_star
    items = reconciliation.with_outcome(
        ingest_order_items(spark, raw_dir), w.clean["orders"], star.dim_customers, star.dim_products, star.dim_sellers
    )
    storage.publish(items.where("outcome != 'loaded'"), f"{job_root(spark, raw_dir)}/quarantine", "order_items")
    return reconciliation.revenue_reconciliation(items)


def mv_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the item-grain monthly sales table and return the stored rows."""
    root = job_root(spark, raw_dir)
    result = item_reports.mv_monthly_sales(_w(spark, raw_dir).item_star)
    return storage.publish(result, f"{root}/{warehouse.MARTS}", "mv_monthly_sales")


# ----------------------------------------------------------- order reports
def warehouse_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row of KPIs over valid orders."""
    return order_reports.warehouse_kpis(_w(spark, raw_dir).order_star.fct_orders)


def top5_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five English categories with the most order value, as money text."""
    s = _w(spark, raw_dir).order_star
    return order_reports.top5_categories(s.fct_orders, s.dim_products)


def region_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders per region with revenue and mean review as text."""
    s = _w(spark, raw_dir).order_star
    return order_reports.region_summary(s.fct_orders, s.dim_customers)


def fact_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summary statistics of the order fact over all statuses."""
    return order_reports.fact_statistics(_w(spark, raw_dir).order_star.fct_orders)


def status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and share per order status."""
    return order_reports.status_distribution(_w(spark, raw_dir).order_star.fct_orders)


def payment_type_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five most frequent first-payment types."""
    return order_reports.payment_type_distribution(_w(spark, raw_dir).order_star.fct_orders)


# ----------------------------------------------------------------- quality
def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations per source-schema rule in the raw tables."""
    raws = {name: read_raw(spark, raw_dir, name) for name in SOURCE_TABLES}
    return quality.check_constraints(raws)


def referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan counts of the stored order fact's four keys."""
    s = warehouse.stored_order_star(spark, _w(spark, raw_dir), job_root(spark, raw_dir))
    return quality.referential_integrity(s.fct_orders, s.dim_customers, s.dim_products, s.dim_sellers, s.dim_date)


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item-fact rows lacking a customer, product or seller row."""
    s = _w(spark, raw_dir).item_star
    return quality.orphan_report(s.fct_order_items, s.dim_customers, s.dim_products, s.dim_sellers)


def orphan_customer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item-fact rows whose customer key has no dimension row."""
    s = _w(spark, raw_dir).item_star
    return quality.orphan_customer_count(s.fct_order_items, s.dim_customers)


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and null counts of the item fact's keys, price and review."""
    return quality.null_profile(_w(spark, raw_dir).item_star.fct_order_items)


def score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and share per review score of the item fact."""
    return quality.score_distribution(_w(spark, raw_dir).item_star.fct_order_items)


def undelivered_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Up to 100 item rows without a delivery day."""
    return quality.undelivered_orders(_w(spark, raw_dir).item_star.fct_order_items)


def row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per stored item-grain table (the item fact labelled fct_orders)."""
    t = warehouse.stored_item_tables(spark, _w(spark, raw_dir), job_root(spark, raw_dir), DEFAULT_AS_OF)
    labelled = {
        "dim_customers": t["dim_customers"],
        "dim_products": t["dim_products"],
        "dim_sellers": t["dim_sellers"],
        "dim_geolocation": t["dim_geolocation"],
        "dim_date": t["dim_date"],
        "fct_orders": t["fct_order_items"],
    }
    return quality.row_counts(labelled)


def created_today(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows stamped on day ``as_of`` (default today) in three stored tables."""
    t = warehouse.stored_item_tables(spark, _w(spark, raw_dir), job_root(spark, raw_dir), DEFAULT_AS_OF)
    day = as_of or dt.date.today()
    return quality.created_on(
        {"dim_customers": t["dim_customers"], "dim_products": t["dim_products"], "fct_orders": t["fct_order_items"]},
        day,
    )


def warehouse_table_sizes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored size of each item-grain warehouse table, largest first."""
    return warehouse.warehouse_table_sizes(spark, _w(spark, raw_dir), job_root(spark, raw_dir), DEFAULT_AS_OF)


def table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, columns and stored bytes per raw table, plus a total."""
    raws = {name: spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet") for name in SOURCE_TABLES}
    return quality.table_profile(spark, raws)


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing and distinct values, range, median and most frequent value of every raw column."""
    profiles = [columns.column_profile(read_raw(spark, raw_dir, name), name) for name in SOURCE_TABLES]
    return reduce(DataFrame.unionByName, profiles)


# ----------------------------------------------------------------- run log
def load_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest ten runs with their duration in minutes."""
    return runlog.load_history(read_raw(spark, raw_dir, "etl_runs"))


def _current_run_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "etl_runs")


def record_run_start(spark: SparkSession, raw_dir: str, name: str = "daily_load",
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Store the run log with a new RUNNING run appended; return the new log."""
    new_log = runlog.record_run_start(_current_run_log(spark, raw_dir), as_of or _now(), name)
    return storage.publish(new_log, f"{job_root(spark, raw_dir)}/{warehouse.RUN_LOG}", "etl_runs")


def close_latest_run(spark: SparkSession, raw_dir: str, status: str = "SUCCESS", records: int = 1000,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Store the run log with its latest run closed; return the new log."""
    new_log = runlog.close_latest_run(_current_run_log(spark, raw_dir), as_of or _now(), status, records)
    return storage.publish(new_log, f"{job_root(spark, raw_dir)}/{warehouse.RUN_LOG}", "etl_runs")


# ------------------------------------------------------------ verification
def verify_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Post-load report: KPIs, status mix, top categories, regions, integrity, verdict.

    One text row per figure (section, item, value); the last row is the
    verdict, PASS when every integrity check found no orphan key.
    """
    root = job_root(spark, raw_dir)
    w = _w(spark, raw_dir)
    s = warehouse.stored_order_star(spark, w, root)

    def rows(df: DataFrame, section: str, item_col: str, value_cols: list[str]) -> DataFrame:
        value = F.concat_ws(" | ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                                     for c in value_cols])
        return df.select(F.lit(section).alias("section"), F.col(item_col).cast("string").alias("item"),
                         value.alias("value"))

    kpis = order_reports.warehouse_kpis(s.fct_orders)
    kpi_cols = kpis.columns
    kpi_rows = kpis.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("value")) for c in kpi_cols
    ]))).select(F.lit("kpis").alias("section"), "item", "value")
    integrity = quality.referential_integrity(s.fct_orders, s.dim_customers, s.dim_products, s.dim_sellers,
                                              s.dim_date)
    verdict = integrity.agg(
        F.lit("verdict").alias("section"),
        F.lit("integrity").alias("item"),
        F.when(F.bool_and("passed"), "PASS").otherwise("FAIL").alias("value"),
    )
    return (
        kpi_rows.unionByName(rows(order_reports.status_distribution(s.fct_orders), "status", "order_status",
                                  ["count", "percentage"]))
        .unionByName(rows(order_reports.top5_categories(s.fct_orders, s.dim_products), "top_categories",
                          "category", ["orders", "revenue"]))
        .unionByName(rows(order_reports.region_summary(s.fct_orders, s.dim_customers), "regions", "region",
                          ["orders", "revenue", "avg_review_score"]))
        .unionByName(rows(integrity, "integrity", "key_column", ["orphans", "passed"]))
        .unionByName(verdict)
    )



# Reports and tables that can be registered as views: lazily built, nothing stored.
VIEWABLE = [
    "clean_customers", "clean_products", "clean_sellers", "clean_orders", "clean_order_items",
    "clean_order_payments", "clean_order_reviews",
    "dim_customers", "dim_products", "dim_sellers", "dim_date", "fct_orders",
    "dim_customers_versioned", "dim_products_versioned", "dim_sellers_versioned", "dim_geolocation",
    "fct_order_items", "fct_sales_monthly", "fct_customer_summary",
    "v_orders_complete", "v_order_items_detail",
    "mv_sales_by_month", "mv_sales_by_region", "mv_top_products", "mv_seller_performance", "mv_delivery_analysis",
    "mv_payment_analysis", "mv_product_categories", "mv_customer_recurrence", "mv_executive_dashboard",
    "v_sales_by_state", "v_top_products_by_category", "v_sales_trend", "v_seller_performance",
]


def register_views(spark: SparkSession, raw_dir: str, names: list[str] | None = None) -> list[str]:
    """Register warehouse tables and reports as temporary views for SQL users.

    Each view is the lazily planned DataFrame of the function of the same
    name, so ``spark.sql("SELECT ... FROM fct_orders JOIN dim_date ...")``
    runs on the same plans.  Returns the registered names.
    """
    chosen = names or VIEWABLE
    for name in chosen:
        globals()[name](spark, raw_dir).createOrReplaceTempView(name)
    return list(chosen)
