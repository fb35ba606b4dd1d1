"""Stored-table jobs: ingest, lake snapshot, cleaned tables, both stars,
warehouse load, mart refresh and the end-to-end run.

Every job writes whole tables through :func:`mercadia.plans.storage.publish`
(a new snapshot, then one catalog update), so a rerun after a stop or a
failure replaces tables instead of appending to them, and readers never see
a half-written table.  Later phases read the tables that earlier phases
stored, which also cuts the lineage a lost executor would have to replay.
"""

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from mercadia.plans import marts, quality, storage
from mercadia.plans.context import Warehouse, state_of_files
from mercadia.functions.time import ts_literal
from mercadia.plans.ingest import ingest_table
from mercadia.plans.star_items import (
    calendar_range,
    dim_customers_versioned,
    dim_geolocation,
    dim_products_versioned,
    dim_sellers_versioned,
    fct_customer_summary,
    fct_order_items,
    fct_order_items_wide,
    fct_sales_monthly,
)
from mercadia.plans.star_orders import OrderStar, dim_customers, dim_date, dim_products, dim_sellers, fct_orders
from mercadia.sources.raw import POS, read_raw, with_table_order
from mercadia.sources.schemas import SOURCE_TABLES

log = logging.getLogger(__name__)

# Sub-folders of a job root.
OPERATIONAL = "operational"
LAKE = "lake"
CLEAN = "clean"
STAR_ORDERS = "star_orders"
STAR_ITEMS = "star_items"
SERVING = "serving"
MARTS = "marts"
RUN_LOG = "run_log"

# Load order of the source tables: every table after the tables it refers to.
LOAD_ORDER = [
    "customers",
    "sellers",
    "products",
    "category_translation",
    "geolocation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
]
# Source tables deduplicated at ingestion (so their table order matters).
_ORDERED_SOURCES = {"customers", "order_reviews"}


def _manifest(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A report of a few rows (one per stored table) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


def _folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``, from the file system's metadata (no job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def stored_reader(spark: SparkSession, root: str):
    """A source reader over stored tables under ``root`` (with table order)."""

    def read(name: str, with_position: bool) -> DataFrame:
        df = storage.stored(spark, root, name)
        return with_table_order(df) if with_position else df

    return read


# ------------------------------------------------------------------ ingest
INGEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_loaded", LongType()),
    ]
)


def ingest_sources(spark: SparkSession, raw_dir: str, root: str, as_of: dt.datetime,
                   reader: Callable[[str, bool], DataFrame] | None = None) -> DataFrame:
    """Type the nine raw tables, parents first (see :data:`LOAD_ORDER`), into operational tables.

    Violations of keys, not-null, foreign-key and length rules are reported
    in the log; no row is dropped for them.  Key and foreign-key checks read
    only key columns; the row-by-row rules and the counts of rows read and
    loaded are observed during the single write of each table.  A failing
    table stops the job before any table is replaced; a rerun replaces every
    table.  ``reader`` replaces the reader of raw Parquet tables, as in
    :class:`~mercadia.plans.context.Warehouse`.
    """
    state = state_of_files(spark, raw_dir) if reader is None else ""
    if reader is None:
        raws = {name: read_raw(spark, raw_dir, name, with_position=name in _ORDERED_SOURCES) for name in SOURCE_TABLES}
    else:
        raws = {name: reader(name, name in _ORDERED_SOURCES) for name in SOURCE_TABLES}
    for row in quality.key_violations(raws).where(F.col("violations") > 0).collect():
        log.warning("%s %s %s: %d violations", row.table_name, row.rule, row.column_name, row.violations)
    out_root = f"{root}/{OPERATIONAL}"
    observed, frames = {}, {}
    for name in LOAD_ORDER:
        # Rows read and the row-by-row rule checks are observed during
        # the table's single write; no separate scan is needed for them.
        rules = quality.row_rule_metrics(name)
        read_obs, load_obs = Observation(f"read_{name}"), Observation(f"load_{name}")
        raw = raws[name].observe(
            read_obs, F.count(F.lit(1)).alias("n"), *[m.alias(f"v{i}") for i, (_, _, m) in enumerate(rules)]
        )
        frames[name] = ingest_table(name, raw, as_of).drop(POS).observe(load_obs, F.count(F.lit(1)).alias("n"))
        observed[name] = (rules, read_obs, load_obs)
    storage.publish_many(frames, out_root, state)
    report = []
    for name in SOURCE_TABLES:
        rules, read_obs, load_obs = observed[name]
        seen = read_obs.get
        for i, (rule, col, _) in enumerate(rules):
            if seen[f"v{i}"]:
                log.warning("%s %s %s: %d violations", name, rule, col, seen[f"v{i}"])
        # Metrics observed before a shuffle may count a re-run stage twice;
        # deduplicated tables are therefore counted from file metadata.
        rows_read = raws[name].count() if name in _ORDERED_SOURCES else seen["n"]
        report.append((name, rows_read, load_obs.get["n"]))
    return _manifest(spark, report, INGEST_SCHEMA)


def ensure_operational(spark: SparkSession, raw_dir: str, root: str, as_of: dt.datetime) -> None:
    """Run :func:`ingest_sources` unless its tables are already stored from the raw files as they are now."""
    if not storage.built_from(spark, f"{root}/{OPERATIONAL}", SOURCE_TABLES, state_of_files(spark, raw_dir)):
        ingest_sources(spark, raw_dir, root, as_of)


SNAPSHOT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("size_mb", DoubleType()),
    ]
)


def stage_snapshot(spark: SparkSession, raw_dir: str, root: str, as_of: dt.datetime) -> DataFrame:
    """Snapshot the nine typed tables of the current raw files into the lake; report rows and size."""
    ensure_operational(spark, raw_dir, root, as_of)
    return snapshot_operational(spark, root)


def snapshot_operational(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the stored typed tables into the lake; report rows and size."""
    observed = {name: Observation(f"lake_{name}") for name in SOURCE_TABLES}
    frames = {
        name: storage.stored(spark, f"{root}/{OPERATIONAL}", name).observe(obs, F.count(F.lit(1)).alias("n"))
        for name, obs in observed.items()
    }
    storage.publish_many(frames, f"{root}/{LAKE}")
    report = []
    for name in SOURCE_TABLES:
        location = storage.table_location(spark, f"{root}/{LAKE}", name)
        report.append((name, observed[name].get["n"], _folder_bytes(spark, location) / 1048576.0))
    return _manifest(spark, report, SNAPSHOT_SCHEMA)


# ------------------------------------------------------------------- clean
COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


def clean_all(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Store the seven cleaned tables and report each one's row count."""
    wh = Warehouse(spark, raw_dir)
    observed = {name: Observation(f"clean_{name}") for name in wh.clean}
    frames = {
        name: df.drop(POS).observe(observed[name], F.count(F.lit(1)).alias("n")) for name, df in wh.clean.items()
    }
    storage.publish_many(frames, f"{root}/{CLEAN}")
    report = [(name, observed[name].get["n"]) for name in wh.clean]
    return _manifest(spark, report, COUNT_SCHEMA)


# ------------------------------------------------------------- order star
STAR_ORDER_TABLES = ["dim_customers", "dim_products", "dim_sellers", "dim_date", "fct_orders"]


def build_star_orders(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Store the four dimensions, then the fact built from the stored dimensions."""
    out = f"{root}/{STAR_ORDERS}"
    clean = wh.star_sources
    counts = {}
    dims = {
        "dim_customers": dim_customers(clean["customers"]),
        "dim_products": dim_products(clean["products"], wh.translation),
        "dim_sellers": dim_sellers(clean["sellers"]),
        "dim_date": dim_date(clean["orders"]),
    }
    observed = {name: Observation(f"star_{name}") for name in dims}
    stored = storage.publish_many(
        {name: df.observe(observed[name], F.count(F.lit(1)).alias("n")) for name, df in dims.items()}, out, wh.state
    )
    counts.update({name: obs.get["n"] for name, obs in observed.items()})
    fact = fct_orders(
        clean["orders"],
        clean["order_items"],
        clean["order_payments"],
        clean["order_reviews"],
        stored["dim_customers"],
        stored["dim_products"],
        stored["dim_sellers"],
        stored["dim_date"],
    )
    obs = Observation("star_fct_orders")
    storage.publish(fact.observe(obs, F.count(F.lit(1)).alias("n")), out, "fct_orders", wh.state)
    counts["fct_orders"] = obs.get["n"]
    return _manifest(spark, [(n, counts[n]) for n in STAR_ORDER_TABLES], COUNT_SCHEMA)


def stored_order_star(spark: SparkSession, wh: Warehouse, root: str):
    """The stored order-grain star (built first when missing or out of date)."""
    out = f"{root}/{STAR_ORDERS}"
    if not storage.built_from(spark, out, STAR_ORDER_TABLES, wh.state):
        build_star_orders(spark, wh, root)
    return OrderStar(*[storage.stored(spark, out, n) for n in STAR_ORDER_TABLES])


# -------------------------------------------------------------- item star
STAR_ITEM_TABLES = [
    "dim_date",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_geolocation",
    "fct_order_items",
    "fct_sales_monthly",
    "fct_customer_summary",
]


def audited(df: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Stamp the storing time on every row (``created_at``, ``updated_at``)."""
    ts = ts_literal(created_at)
    return df.withColumns({"created_at": ts, "updated_at": ts})


def build_star_items(spark: SparkSession, wh: Warehouse, root: str, as_of: dt.datetime,
                     created_at: dt.datetime | None = None) -> DataFrame:
    """Store the item-grain warehouse; the fact and summaries use the stored keys."""
    out = f"{root}/{STAR_ITEMS}"
    stamp = created_at or dt.datetime.now().replace(microsecond=0)
    a = wh.order_star
    counts, stored = {}, {}

    def put(frames: dict[str, DataFrame]) -> None:
        observed = {name: Observation(f"items_{name}") for name in frames}
        stored.update(
            storage.publish_many(
                {
                    name: audited(df, stamp).observe(observed[name], F.count(F.lit(1)).alias("n"))
                    for name, df in frames.items()
                },
                out,
                wh.state,
            )
        )
        counts.update({name: obs.get["n"] for name, obs in observed.items()})

    put(
        {
            "dim_date": calendar_range(spark),
            "dim_customers": dim_customers_versioned(a.dim_customers, as_of),
            "dim_products": dim_products_versioned(a.dim_products, as_of),
            "dim_sellers": dim_sellers_versioned(a.dim_sellers, as_of),
            "dim_geolocation": dim_geolocation(wh.raw("geolocation", with_position=False)),
        }
    )
    wide = fct_order_items_wide(wh.star_sources, stored["dim_customers"], stored["dim_products"], stored["dim_sellers"],
                                stored["dim_date"])
    put({"fct_order_items": fct_order_items(wide)})
    fact = stored["fct_order_items"]
    put(
        {
            "fct_sales_monthly": fct_sales_monthly(fact, stored["dim_products"]),
            "fct_customer_summary": fct_customer_summary(fact, stored["dim_customers"]),
        }
    )
    return _manifest(spark, [(n, counts[n]) for n in STAR_ITEM_TABLES], COUNT_SCHEMA)


def stored_item_tables(spark: SparkSession, wh: Warehouse, root: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The stored item-grain tables (built first when missing or out of date)."""
    out = f"{root}/{STAR_ITEMS}"
    if not storage.built_from(spark, out, STAR_ITEM_TABLES, wh.state):
        build_star_items(spark, wh, root, as_of)
    return {n: storage.stored(spark, out, n) for n in STAR_ITEM_TABLES}


# ------------------------------------------------------------- warehouse
LOAD_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("count_ok", BooleanType()),
    ]
)


# Columns of the serving warehouse with their declared types.
SERVING_TYPES = {
    "dim_customers": "customer_key bigint, customer_id string, customer_unique_id string, "
    "customer_zip_code_prefix string, customer_city string, customer_state string, customer_region string",
    "dim_products": "product_key bigint, product_id string, product_category_name string, product_name_lenght int, "
    "product_description_lenght int, product_photos_qty int, product_weight_g int, product_length_cm int, "
    "product_height_cm int, product_width_cm int, product_category_name_english string, "
    "product_volume_cm3 decimal(12,2), product_size string",
    "dim_sellers": "seller_key bigint, seller_id string, seller_zip_code_prefix string, seller_city string, "
    "seller_state string, seller_region string",
    "dim_date": "date_key bigint, full_date date, year int, month int, day int, quarter int, day_of_week int, "
    "day_of_year int, week_of_year int, month_name string, day_name string, quarter_name string, is_weekend boolean",
    "fct_orders": "order_key bigint, order_id string, customer_key bigint, product_key bigint, seller_key bigint, "
    "purchase_date_key bigint, order_status string, items_count int, total_items_price decimal(10,2), "
    "total_freight decimal(10,2), total_payment decimal(10,2), order_total_value decimal(10,2), max_installments int, "
    "payment_type string, review_score decimal(3,2), delivery_time_days int, estimated_delivery_time_days int, "
    "is_delayed boolean, delay_days int",
}


class LoadError(RuntimeError):
    """A warehouse table did not receive every row that was read."""


def load_warehouse(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Full refresh of the serving warehouse from the stored order-grain star.

    All five targets are emptied first, then the dimensions and the fact are
    loaded with their declared types.  A loaded count that differs from the
    count read raises :class:`LoadError`; orphan keys and failed statistics
    are logged as warnings.
    """
    star = stored_order_star(spark, wh, root)
    target = f"{root}/{SERVING}"
    sources = star.tables()
    storage.publish_many({name: df.limit(0) for name, df in sources.items()}, target)
    observed = {name: Observation(f"read_{name}") for name in sources}
    typed = {
        name: df.to(StructType.fromDDL(SERVING_TYPES[name])).observe(observed[name], F.count(F.lit(1)).alias("n"))
        for name, df in sources.items()
    }
    report = []

    def check(names: list[str], loaded: dict[str, DataFrame]) -> None:
        for name in names:
            rows_read, rows_loaded = observed[name].get["n"], loaded[name].count()
            report.append((name, rows_read, rows_loaded, rows_read == rows_loaded))
            if rows_read != rows_loaded:
                raise LoadError(f"{name}: read {rows_read} rows, loaded {rows_loaded}")

    dims = [n for n in sources if n != "fct_orders"]
    check(dims, storage.publish_many({n: typed[n] for n in dims}, target))
    check(["fct_orders"], {"fct_orders": storage.publish(typed["fct_orders"], target, "fct_orders")})
    served = {n: storage.stored(spark, target, n) for n in sources}
    integrity = quality.referential_integrity(
        served["fct_orders"], served["dim_customers"], served["dim_products"], served["dim_sellers"],
        served["dim_date"],
    )
    for row in integrity.where(~F.col("passed")).collect():
        log.warning("fct_orders.%s: %d orphan rows", row.key_column, row.orphans)
    db = storage.database_name(target)

    def analyze(name: str) -> None:
        try:
            spark.sql(f"ANALYZE TABLE {db}.{name} COMPUTE STATISTICS FOR ALL COLUMNS")
        except Exception as exc:  # statistics only help the planner; a failure must not fail the load
            log.warning("statistics of %s failed: %s", name, exc)

    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        list(pool.map(analyze, sources))
    return _manifest(spark, report, LOAD_SCHEMA)


def served_star(spark: SparkSession, root: str) -> OrderStar:
    """The order-grain star as loaded into the serving warehouse."""
    return OrderStar(*[storage.stored(spark, f"{root}/{SERVING}", n) for n in STAR_ORDER_TABLES])


# ------------------------------------------------------------- table sizes
SIZE_SCHEMA = StructType([StructField("table_name", StringType()), StructField("size_bytes", LongType())])


def pretty_size(size_bytes) -> F.Column:
    """Bytes as text in the largest unit that keeps at least ten of it.

    Below 10 kB the size is shown in bytes, then in kB, MB, GB and TB
    (1024-based), rounded half up to a whole number: ``8192 bytes``,
    ``16 kB``, ``1234 MB``.
    """
    units = ["kB", "MB", "GB", "TB"]
    expr = F.concat(size_bytes.cast("string"), F.lit(" bytes"))
    for i, unit in enumerate(units, start=1):
        threshold = 10 * 1024**i - 1024 ** (i - 1) // 2
        value = F.floor(size_bytes / F.lit(1024**i) + F.lit(0.5)).cast("long")
        expr = F.when(size_bytes >= F.lit(threshold), F.concat(value.cast("string"), F.lit(f" {unit}"))).otherwise(expr)
    return expr


def warehouse_table_sizes(spark: SparkSession, wh: Warehouse, root: str, as_of: dt.datetime) -> DataFrame:
    """Stored size of each item-grain warehouse table, largest first.

    Sizes come from the file system's metadata of each table's current
    snapshot folder (no data is read).
    """
    stored_item_tables(spark, wh, root, as_of)
    out = f"{root}/{STAR_ITEMS}"
    rows = [(n, _folder_bytes(spark, storage.table_location(spark, out, n))) for n in STAR_ITEM_TABLES]
    sizes = _manifest(spark, rows, SIZE_SCHEMA)
    return sizes.select("table_name", "size_bytes", pretty_size(F.col("size_bytes")).alias("size")).orderBy(
        F.col("size_bytes").desc(), "table_name"
    )


# ----------------------------------------------------------------- marts
MART_SCHEMA = StructType([StructField("mart_name", StringType()), StructField("rows", LongType())])


def refresh_marts(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Recompute and replace the nine marts from the stored star, in name order."""
    star = stored_order_star(spark, wh, root)
    report = []
    for name in sorted(marts.MARTS):
        obs = Observation(f"mart_{name}")
        storage.publish(marts.MARTS[name](star).observe(obs, F.count(F.lit(1)).alias("n")), f"{root}/{MARTS}", name)
        report.append((name, obs.get["n"]))
    return _manifest(spark, report, MART_SCHEMA)


# --------------------------------------------------------------- full run
def run_full_etl(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    as_of: dt.datetime,
    reader: Callable[[str, bool], DataFrame] | None = None,
    run_staging: bool = True,
    run_transformation: bool = True,
    run_dwh_load: bool = True,
) -> DataFrame:
    """Ingest, snapshot, build the order-grain star from the lake, load the warehouse; rows per loaded table.

    Each phase runs only after the one before succeeded (an exception stops
    the run).  Every phase replaces its tables, so a rerun after a stop
    at any phase gives the same tables with no appended duplicates.
    ``reader`` replaces the reader of raw Parquet tables.

    A phase that is switched off, or lacks one that it needs, is skipped and
    leaves its stored tables as they were: the transformation needs the
    staging, and the warehouse load both.
    """
    state = state_of_files(spark, raw_dir) if reader is None else ""
    ingest_sources(spark, raw_dir, root, as_of, reader)
    if run_staging:
        snapshot_operational(spark, root)
    if run_transformation and not run_staging:
        log.warning("transformation skipped: it needs the staging")
    transformed = run_transformation and run_staging
    lake = Warehouse(spark, raw_dir, as_of, reader=stored_reader(spark, f"{root}/{LAKE}"), state=state)
    if transformed:
        build_star_orders(spark, lake, root)
    if run_dwh_load and not transformed:
        log.warning("warehouse load skipped: it needs the staging and the transformation")
    if not (run_dwh_load and transformed):
        return _manifest(spark, [], COUNT_SCHEMA)
    loaded = load_warehouse(spark, lake, root)
    return loaded.select("table_name", F.col("rows_loaded").alias("rows"))


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """``layer, table_name, rows`` of every table that full runs store."""
    layers = {
        "operational": (OPERATIONAL, SOURCE_TABLES),
        "lake": (LAKE, SOURCE_TABLES),
        "star": (STAR_ORDERS, STAR_ORDER_TABLES),
        "warehouse": (SERVING, STAR_ORDER_TABLES),
    }
    counts = [
        storage.stored(spark, f"{root}/{folder}", name).agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for layer, (folder, names) in layers.items()
        for name in names
        if storage.stored_exists(spark, f"{root}/{folder}", name)
    ]
    return reduce(DataFrame.unionByName, counts)


__all__ = [
    "ingest_sources",
    "stage_snapshot",
    "clean_all",
    "build_star_orders",
    "build_star_items",
    "load_warehouse",
    "refresh_marts",
    "run_full_etl",
    "stored_order_star",
    "stored_item_tables",
    "LoadError",
]
