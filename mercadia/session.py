"""A Spark session configured for the warehouse jobs."""

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from measured
# sizes (broadcasting a side only when it is measured to be small), splits
# skewed join partitions (a seller or zip code can own a tenth of all rows)
# and coalesces small shuffle partitions.  Times are wall-clock values with
# no zone, so the session zone is pinned to UTC.  Checkpoints that cut the
# lineage of keyed tables are removed once nothing refers to them.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(master: str | None = None, app_name: str = "mercadia", **extra: str) -> SparkSession:
    """Build (or get) a session with :data:`JOB_SETTINGS` and ``extra`` settings.

    ``master`` is only needed for local runs; on a cluster the launcher sets
    it.  The web UI stays off unless a caller enables it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
