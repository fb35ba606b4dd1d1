"""Where stored tables live and how they are replaced.

Stored tables (lake snapshots, cleaned tables, star tables, marts, the run
log) are Parquet folders under a root directory that the caller passes.
Jobs that run without an explicit root use the shared folder the cluster
names in ``spark.checkpoint.dir``; only a local session without that
setting gets a fresh private folder, as in tests.

Replacing a table never rewrites files that a reader may be using: each
write goes to a new snapshot folder ``<root>/<name>/snapshot=<id>``, and the
table name is then pointed at it in the session catalog (one metadata
update).  Readers resolve the name and so see either the old or the new
snapshot, never a half-written one.  A rerun writes a new snapshot, so it
replaces rather than appends.
"""

import re
import tempfile
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_SAFE = re.compile(r"[^A-Za-z0-9_]")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    A local session without that setting gets a new private folder (and the
    setting is filled in with it); a cluster session without it is an error,
    because a machine-local folder is not visible to all executors.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    current = sc.getCheckpointDir()
    if not current and conf.get("spark.checkpoint.dir", None):
        # Named in the configuration but not yet registered with the context.
        sc.setCheckpointDir(conf.get("spark.checkpoint.dir"))
        current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="mercadia-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def database_name(root: str) -> str:
    """Catalog database that holds the tables stored under ``root``."""
    return "mercadia_" + _SAFE.sub("_", str(uuid.uuid5(uuid.NAMESPACE_URL, root)))[:12]


def _ensure_database(spark: SparkSession, root: str) -> str:
    db = database_name(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/_catalog'")
    return db


# Stored tables written sorted (within each task, no shuffle) by a column
# that readers filter on, so Parquet min/max statistics can skip row groups.
SORT_COLUMNS = {"fct_orders": "purchase_date_key", "fct_order_items": "purchase_date_key"}


# Empty file in the folder of every snapshot that a table name has pointed at.  Its name goes on
# with the state of the sources that the table was built from, if the job told it.
PUBLISHED = "_PUBLISHED"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path`` and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new snapshot of table ``name``, not yet visible to readers; its folder.

    Tables named in :data:`SORT_COLUMNS` are sorted within each write task
    by that column first.
    """
    path = f"{root}/{name}/snapshot={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    sort = SORT_COLUMNS.get(name)
    if sort and sort in df.columns:
        df = df.sortWithinPartitions(sort)
    df.write.mode("errorifexists").parquet(path)
    return path


def _switch(spark: SparkSession, root: str, name: str, path: str, source: str) -> DataFrame:
    """Point table ``name`` at a written snapshot; the stored table."""
    files, marker = file_system(spark, f"{path}/{PUBLISHED}{source}")
    files.create(marker).close()
    table = f"{_ensure_database(spark, root)}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def publish(df: DataFrame, root: str, name: str, source: str = "") -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and point the name at it.

    ``source`` names the state of the sources (see :func:`built_from`).
    Returns the stored table as a frame read back from storage.
    """
    return _switch(df.sparkSession, root, name, _write_snapshot(df, root, name), source)


def publish_many(
    frames: dict[str, DataFrame], root: str, source: str = "", max_parallel: int = 8
) -> dict[str, DataFrame]:
    """Publish independent tables at the same time; name -> stored frame.

    Each table is its own Spark job, submitted from its own driver thread,
    so small tables do not wait for each other.  Use it only for tables
    that do not depend on one another.  The names are pointed at the new
    snapshots, in the given order, once all are written: a failing table
    raises its error and leaves every table as it was.
    """
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {name: pool.submit(_write_snapshot, df, root, name) for name, df in frames.items()}
        written = {name: f.result() for name, f in futures.items()}
    return {name: _switch(spark, root, name, path, source) for name, path in written.items()}


def append(df: DataFrame, root: str, name: str) -> DataFrame:
    """Add the rows of ``df`` to the current snapshot of table ``name``; the stored table.

    Nothing already stored is rewritten.  Files appear when the write job
    commits, so a failed write adds no rows.
    """
    spark = df.sparkSession
    if name in SORT_COLUMNS:
        df = df.sortWithinPartitions(SORT_COLUMNS[name])
    df.write.mode("append").parquet(table_location(spark, root, name))
    spark.catalog.refreshTable(f"{database_name(root)}.{name}")
    return stored(spark, root, name)


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current snapshot of stored table ``name`` under ``root``."""
    return spark.table(f"{database_name(root)}.{name}")


def _snapshots(spark: SparkSession, root: str, name: str) -> list[tuple[str, str]]:
    """Folder and source state of the published snapshots of a table, oldest first."""
    files, markers = file_system(spark, f"{root}/{name}/snapshot=*/{PUBLISHED}*")
    found = [f.getPath() for f in files.globStatus(markers) or []]
    return sorted((str(path.getParent()), path.getName().removeprefix(PUBLISHED)) for path in found)


def built_from(spark: SparkSession, root: str, names: Sequence[str], source: str) -> bool:
    """Whether all these tables are stored under ``root`` and were last built from this state of the sources."""
    for name in names:
        found = _snapshots(spark, root, name)
        if not found or found[-1][1] != source or not stored_exists(spark, root, name):
            return False
    return True


def stored_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` has been stored under ``root``, by this application or an earlier one.

    A table that the session catalog does not know yet is registered with
    its latest published snapshot.
    """
    table = f"{database_name(root)}.{name}"
    if spark.catalog.tableExists(table):
        return True
    found = _snapshots(spark, root, name)
    if found:
        _ensure_database(spark, root)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{found[-1][0]}'")
    return bool(found)


def table_location(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the current snapshot of stored table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {database_name(root)}.{name}").where("col_name = 'Location'")
    return rows.first()["data_type"]
