"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Every record is a leaf.  The leaves of a group, in order, form a tree in which
each run of two nodes is hashed into their parent; the groups' roots, in order,
form one more tree above them.  Whoever holds a record, its proof and the
root can tell whether the record belongs to the dataset unchanged, without
reading any other record.

*Slot pivot.*  ``SLOTS`` consecutive nodes are spread by conditional
aggregates into that many columns of one row.  Concatenating neighbouring
columns and hashing them gives the ``LEVELS`` levels above; at each level the
column beside the own one is the sibling that belongs in the proof.  So a
shuffle climbs four levels, and its rows shrink by the factor ``SLOTS``.

Records are numbered in the partitions of a sorted checkpoint, so a group that
holds a third of all records is spread over many tasks throughout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadia.plans.storage import shared_dir

LEVELS = 4
SLOTS = 1 << LEVELS

# monotonically_increasing_id() keeps the row's place in its partition in the lower 33 bits.
_PLACE = (1 << 33) - 1


def digest(*parts: Column | str) -> Column:
    """SHA-256 of the concatenated texts, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column | str) -> Column:
    """Digest of a record: each value's length in bytes and text, ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: digest(level["before"], node, level["after"]))


def siblings_digest(proof: Column | str) -> Column:
    """Digest of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``tree, node, row`` with each node's ``place`` in its tree and the tree's ``size``."""
    fixed = nodes.orderBy("tree", *order).select("tree", "node", "row").checkpoint()
    part = F.spark_partition_id().alias("part")
    counts = fixed.groupBy(part, "tree").agg(F.count(F.lit(1)).alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("tree").rowsBetween(*earlier)), F.lit(0))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(*earlier)), F.lit(0))
    size = F.sum("n").over(Window.partitionBy("tree"))
    shifts = counts.select("part", "tree", (before - here).alias("shift"), size.alias("size"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    return (
        fixed.select("*", part, place.alias("at"))
        .join(shifts, ["part", "tree"])
        .select("tree", "node", "row", (F.col("at") + F.col("shift")).alias("place"), "size")
    )


def _node(level: int, place: int) -> str:
    return f"slot{place}.node" if level == 0 else f"node{level}_{place}"


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per run of ``SLOTS`` nodes: its slots, the nodes above them, and how many levels there are."""
    slots = [f"any_value(if(place % {SLOTS} = {j}, struct(node, row), null), true) AS slot{j}" for j in range(SLOTS)]
    blocks = nodes.groupBy("tree", F.expr(f"place div {SLOTS} AS block")).agg(F.max("size").alias("size"), *map(F.expr, slots))
    for level in range(1, LEVELS + 1):
        pairs = []
        for place in range(SLOTS >> level):
            left, right = (_node(level - 1, 2 * place + side) for side in (0, 1))
            pairs.append(f"if({left} IS NULL, null, sha2(concat({left}, coalesce({right}, '')), 256)) AS {_node(level, place)}")
        blocks = blocks.selectExpr("*", *pairs)
    alone = [f"WHEN size <= {SLOTS} AND {_node(level, 1)} IS NULL THEN" for level in range(LEVELS)]
    heights = " ".join(f"{test} {level}" for level, test in enumerate(alone))
    tops = " ".join(f"{test} {_node(level, 0)}" for level, test in enumerate(alone))
    return blocks.selectExpr(
        "*", f"CASE {heights} ELSE {LEVELS} END AS height", f"CASE {tops} ELSE {_node(LEVELS, 0)} END AS top"
    )


def _climb(nodes: DataFrame, order: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all rounds, leaves first, and the root ``tree, node`` of every tree."""
    nodes = _numbered(nodes, order)
    # One number: it tells how many rounds the tallest tree takes.
    largest = nodes.agg(F.max("size")).first()[0] or 1
    rounds = []
    while not rounds or largest > 1:
        rounds.append(_blocks(nodes).checkpoint())
        nodes = rounds[-1].select(
            "tree",
            F.col("top").alias("node"),
            F.lit(None).cast("string").alias("row"),
            F.col("block").alias("place"),
            F.ceil(F.col("size") / SLOTS).alias("size"),
        )
        largest = -(-largest // SLOTS)
    return rounds, nodes.select("tree", "node")


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``node, row, proof, above`` of every leaf; ``roots`` has ``tree, proof, above``."""
    rows = roots.withColumn("place", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        slots = []
        for j in range(SLOTS):
            levels = []
            for level in range(LEVELS):
                own = j >> level
                beside = f"coalesce({_node(level, own ^ 1)}, '')"
                levels.append(f"struct({beside} AS before, '' AS after)" if own % 2 else f"struct('' AS before, {beside} AS after)")
            slots.append(
                f"struct(block * {SLOTS} + {j} AS place, slot{j}.node AS node, slot{j}.row AS row,"
                f" slice(array({', '.join(levels)}), 1, height) AS levels)"
            )
        filled = F.expr(f"filter(array({', '.join(slots)}), slot -> slot.node IS NOT NULL)")
        rows = (
            blocks.join(rows.select("tree", F.col("place").alias("block"), "proof", "above"), ["tree", "block"])
            .select("tree", "proof", "above", F.explode(filled).alias("slot"))
            .select("tree", "slot.place", "slot.node", "slot.row", F.concat("slot.levels", "proof").alias("proof"), "above")
        )
    return rows


def prove_records(records: DataFrame, group: str, order: str, leaf: str = "leaf", keep: tuple[str, ...] = ()) -> DataFrame:
    """``order, keep..., leaf, subroot, root, proof`` of every record.

    ``leaf`` is a column with the record's digest (see :func:`record_digest`),
    ``subroot`` the root of its group, ``root`` that of the dataset.  ``proof``
    lists the siblings ``before`` and ``after`` it, level by level.

    Nulls in ``order`` come first, and records equal in it are ordered by
    digest; a null ``group`` is the first group of all.  Repeated rows are leaves of their own.  An empty table
    has no root and gives no rows.
    """
    shared_dir(records.sparkSession)
    columns = [order, *keep]
    leaves = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(leaf).alias("node"),
        F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]).alias("row"),
    )
    rounds, subroots = _climb(leaves, ["row.c0", "node"])
    upper, root = _climb(subroots.select(F.lit("").alias("tree"), "node", F.struct("tree").alias("row")), ["row.tree"])
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    groups = _descend(upper, root.select("tree", nothing.alias("proof"), F.struct(F.col("node").alias("root")).alias("above")))
    found = _descend(
        rounds,
        groups.select(
            "row.tree", "proof", F.struct(F.col("node").alias("subroot"), F.col("above.root").alias("root")).alias("above")
        ),
    )
    return found.select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)], F.col("node").alias("leaf"), "above.subroot", "above.root", "proof"
    )
