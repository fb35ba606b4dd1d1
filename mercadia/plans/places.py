"""Where zip prefixes lie, and what shipping between states costs and takes."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercadia.functions.rounding import exact_mean, pct_r2
from mercadia.plans.star_items import ItemStar, current

EARTH_RADIUS_KM = 6371
# Cells per degree in the search for a median: 100,000 coordinates of eight decimals fit in one.
_CELLS = 1000


@F.pandas_udf(StringType())
def plain_city(names: pd.Series) -> pd.Series:
    """City names in lower case, without accents or outer white space."""

    def plain(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn").strip()

    return names.map(plain, na_action="ignore")


@F.pandas_udf(StringType())
def plain_state(names: pd.Series) -> pd.Series:
    """State codes in upper case, composed, without outer white space."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.upper()).strip(), na_action="ignore")


def _medians(points: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per ``key``.

    Rows are counted per value, then per cell of nearby values.  Only the
    cells that hold the middle rows are searched by value, so no task sorts
    all coordinates of a busy key.
    """
    counted = points.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(F.col(value) * _CELLS))
    of_key = Window.partitionBy(key)
    cells = counted.groupBy(key, "cell").agg(F.sum("n").alias("held")).select(
        key,
        "cell",
        "held",
        (F.sum("held").over(of_key.orderBy("cell")) - F.col("held")).alias("before"),
        F.floor((F.sum("held").over(of_key) + 1) / 2).alias("low"),
        F.floor(F.sum("held").over(of_key) / 2 + 1).alias("high"),
    )
    middle = cells.where("before < high AND before + held >= low").drop("held")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "cell").orderBy(value))
    found = counted.join(middle, [key, "cell"]).withColumn("upto", upto).where("upto >= low AND upto - n < high")
    return found.groupBy(key).agg(((F.min(value) + F.max(value)).cast("double") / 2).alias(name))


def zip_directory(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: its usual city and state, its central position and its number of points.

    The position is the median latitude and longitude of the rows that have
    both.  City and state are the most frequent pair, ties going to the
    smallest; spellings that differ in case, accents or outer white space
    count as one.  Repeated rows count each time.
    """
    key = "zip_code_prefix"
    rows = geolocation.withColumnRenamed("geolocation_zip_code_prefix", key)
    both = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    spellings = rows.groupBy(key, "geolocation_city", "geolocation_state").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(both).alias("points")
    )
    zips = spellings.groupBy(key).agg(F.sum("points").alias("points"))
    names = (
        spellings.where("geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL")
        .select(key, "n", plain_state("geolocation_state").alias("state"), plain_city("geolocation_city").alias("city"))
        .groupBy(key, "state", "city")
        .agg(F.sum("n").alias("n"))
        .groupBy(key)
        .agg(F.min(F.struct(-F.col("n"), "state", "city")).alias("usual"))
    )
    points = rows.where(both)
    joined = zips
    for part in (
        names,
        _medians(points, key, "geolocation_lat", "latitude"),
        _medians(points, key, "geolocation_lng", "longitude"),
    ):
        joined = joined.join(part, key, "left")
    return joined.select(key, "usual.city", "usual.state", "latitude", "longitude", "points")


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes(s: ItemStar, zips: DataFrame) -> DataFrame:
    """Per seller state and customer state: distance, freight, delivery days and lateness of the items.

    Positions are joined to customers and sellers before these meet the
    items.  Items without a known distance count in all other figures.
    """

    def placed(dimension: DataFrame, party: str) -> DataFrame:
        position = zips.select(
            F.col("zip_code_prefix").alias(f"{party}_zip_code_prefix"),
            F.col("latitude").alias(f"{party}_lat"),
            F.col("longitude").alias(f"{party}_lng"),
        )
        columns = [f"{party}_key", f"{party}_state", f"{party}_lat", f"{party}_lng"]
        return current(dimension).join(position, f"{party}_zip_code_prefix", "left").select(*columns)

    items = s.fct_order_items.join(placed(s.dim_customers, "customer"), "customer_key").join(
        placed(s.dim_sellers, "seller"), "seller_key"
    )
    distance = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    delivered = F.col("delivery_time_days").isNotNull()
    return (
        items.withColumn("km", distance)
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("num_items"),
            F.count("km").alias("located_items"),
            F.avg("km").alias("avg_distance_km"),
            exact_mean("freight_value").alias("avg_freight"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
            pct_r2(F.count_if(F.col("is_delayed") & delivered), F.count_if(delivered)).alias("pct_delayed"),
        )
        .orderBy("seller_state", "customer_state")
    )
