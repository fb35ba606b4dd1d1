"""Where each person lived and when, told by their orders.

An order tells the buyer's address at that moment.  Orders may arrive late and
in any order, so the stored history keeps one address per person and moment
beside the versions made from them.  A late order can then split, join or
extend versions, and the result depends only on which orders have arrived.

Both tables are stored in parts by person, and a batch replaces only the parts
of the persons it concerns.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercadia.functions.time import ts_literal
from mercadia.plans.parts import commit_parts, part_folders, read_parts
from mercadia.plans.star_items import OPEN_END

MOMENTS = "address_moments"
HISTORY = "address_history"
PARTS = 16
_ADDRESS = ["zip_code_prefix", "city", "state"]


def address_moments(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One address per person and purchase time, that of the smallest order id; from cleaned tables."""
    told = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")
    )
    address = [F.col(f"customer_{c}").alias(c) for c in _ADDRESS]
    return _one_per_moment(told.join(customers.select("customer_id", "customer_unique_id", *address), "customer_id"))


def _one_per_moment(moments: DataFrame) -> DataFrame:
    first = F.min(F.struct("order_id", *_ADDRESS)).alias("first")
    return moments.groupBy("customer_unique_id", "at").agg(first).select("customer_unique_id", "at", "first.*")


def address_versions(moments: DataFrame) -> DataFrame:
    """A version per longest run of a person's purchases with one address; nulls equal each other."""
    in_time = Window.partitionBy("customer_unique_id").orderBy("at")
    address = F.struct(*_ADDRESS)
    moved = F.coalesce(~address.eqNullSafe(F.lag(address).over(in_time)), F.lit(True)).cast("int")
    runs = moments.withColumn("moved", moved).withColumn("run", F.sum("moved").over(in_time))
    versions = runs.groupBy("customer_unique_id", "run").agg(
        *[F.any_value(c).alias(c) for c in _ADDRESS], F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("num_orders")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return versions.withColumn("following", following).select(
        "customer_unique_id",
        *_ADDRESS,
        "valid_from",
        F.coalesce("following", ts_literal(OPEN_END)).alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
        "num_orders",
    )


def merge_addresses(orders: DataFrame, customers: DataFrame, root: str) -> None:
    """Merge a batch of cleaned orders into the history stored under ``root``; repeating one changes nothing."""
    spark = orders.sparkSession
    part = F.pmod(F.xxhash64("customer_unique_id"), F.lit(PARTS)).cast("int").alias("part")
    moments = address_moments(orders, customers)
    touched = [r["part"] for r in moments.select(part).distinct().collect()]
    if not touched:
        return
    if part_folders(spark, root, MOMENTS):
        stored = read_parts(spark, root, MOMENTS).where(F.col("part").isin(touched)).drop("part")
        moments = _one_per_moment(moments.unionByName(stored))
    tables = {MOMENTS: moments, HISTORY: address_versions(moments)}
    commit_parts(spark, root, {name: (df.withColumn("part", part), touched) for name, df in tables.items()})


def address_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history."""
    return read_parts(spark, root, HISTORY).drop("part")
