"""Connected components of links, computed by Spark joins.

No list of links or components ever reaches the driver; each round's result
is checkpointed to the cluster's shared folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.plans.storage import shared_dir


# Links per task; a short list of links is not worth hundreds of tasks and files in every round.
TASK_LINKS = 200_000


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node and its smaller
    neighbours attach to the smallest of them.  Both are an aggregation and
    a join, so a node with very many links is spread like any join key.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    )
    before = _state(edges)
    while before[0]:
        tasks = -(-before[0] // TASK_LINKS)
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        handed = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = handed.coalesce(tasks).distinct().coalesce(tasks)
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionByName(lowest.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
