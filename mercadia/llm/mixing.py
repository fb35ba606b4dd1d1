"""Mix document sources to target weights and lay out the training order.

Temperature mixing raises each source's share of the corpus to an exponent
between 0 (all sources alike) and 1 (shares as they are) and normalises the
results to weights.  The exponent is found by bisection: it is the smallest
one under which no source is repeated more than ``max_repeats`` times while
every document is used, or the one whose weights reach ``target_entropy``.

Each source's documents are cut into blocks by a hash.  A pass over a source
is a permutation of its blocks; passes follow each other until the source's
token budget is spent, so the last one may end early.  How far a document
lies within its source's budget, as a fraction, is also its place in the
whole training order, which so interleaves the sources in proportion.

Only per-source totals steer the bisection.  All work on documents is one
shuffle by source and block, so a source with a third of all rows is spread
over ``BLOCKS`` tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadia.plans.storage import shared_dir

BLOCKS = 256
MAX_REPEATS = 4.0
BISECTION_STEPS = 40


def _count_tokens(text: Column) -> Column:
    """White-space separated words of a text; at least 1, so empty documents have a place too."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\\S+")), F.lit(1)).cast("long")


def source_weights(
    sources: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> DataFrame:
    """Weights and budgets of sources given as ``source, tokens`` rows.

    With ``target_entropy`` (in nats) the exponent reaches it as nearly as
    exponents from 0 to 1 allow; else ``max_repeats`` bounds repetition.
    The budget of a source is the tokens to draw from it when the whole
    mixture is just large enough to use every document once.  Adds
    ``share, weight, budget`` and ``repeats``.  The bisection is one SQL
    expression over the array of all sources' shares, 8 bytes a source.
    """
    if target_entropy is None:
        too_flat = f"pow(array_max(s) / array_min(s), 1 - mid) > {float(max_repeats)}D"
    else:
        mass = "aggregate(s, 0D, (a, x) -> a + pow(x, mid))"
        entropy = f"ln({mass}) - aggregate(s, 0D, (a, x) -> a + pow(x, mid) * mid * ln(x)) / {mass}"
        too_flat = f"{entropy} > {float(target_entropy)}D"
    step = too_flat.replace("mid", "((b.lo + b.hi) / 2)")
    solved = (
        sources.where("tokens > 0")
        .selectExpr("cast(tokens as double) AS t")
        .groupBy()
        .agg(F.sum("t").alias("total"), F.collect_list("t").alias("ts"))
        .selectExpr("total", "transform(ts, t -> t / total) AS s")
        .selectExpr(
            "total",
            "s",
            f"""aggregate(sequence(1, {BISECTION_STEPS}), named_struct('lo', 0D, 'hi', 1D),
                  (b, i) -> if({step}, named_struct('lo', (b.lo + b.hi) / 2, 'hi', b.hi),
                                       named_struct('lo', b.lo, 'hi', (b.lo + b.hi) / 2))).hi AS exponent""",
        )
        .selectExpr("total", "exponent", "aggregate(s, 0D, (a, x) -> a + pow(x, exponent)) AS mass", "array_max(s) AS top")
        .first()
    )
    total, exponent, mass, top = ((v if v is not None else 1.0) for v in solved)
    share = F.col("tokens") / F.lit(total)
    # The mixture is as large as the least repeated source needs to be used whole.
    size = total * mass * top ** (1.0 - exponent)
    weight = F.pow(share, F.lit(exponent)) / F.lit(mass)
    return (
        sources.withColumn("share", share)
        .withColumn("weight", weight)
        .withColumn("budget", F.greatest(F.round(F.lit(size) * F.col("weight")).cast("long"), F.col("tokens")))
        .withColumn("repeats", F.col("budget") / F.col("tokens"))
    )


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    seed: int = 7,
) -> DataFrame:
    """The mixture as the given columns plus one struct column ``mixed``.

    Every document appears once per pass that reaches it: ``mixed`` holds
    ``source`` (null sources form one of their own, named ''), ``tokens``,
    ``weight``, ``pass`` (from 0), ``position`` (tokens of its source before
    it) and ``order`` (0 to 1, the place in the training order).  Repeated
    rows are documents of their own; null or empty texts count as one token.
    A column of the input that is already called ``mixed`` is replaced.
    """
    own = [c for c in documents.columns if c != "mixed"]
    rows = documents.select(
        F.struct(*own).alias("d"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        _count_tokens(F.col(text)).alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("h"),
    ).withColumn("block", F.pmod("h", F.lit(BLOCKS)).cast("int"))

    shared_dir(documents.sparkSession)
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")).checkpoint()
    weights = source_weights(blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")), max_repeats, target_entropy)
    passes = (
        blocks.join(weights.select("source", "weight", "budget", F.col("tokens").alias("source_tokens")), "source")
        .withColumn("pass", F.explode(F.expr("sequence(0, cast(ceil(budget / source_tokens) as int) - 1)")))
        .withColumn(
            "before",
            F.sum("block_tokens").over(
                Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
            )
            - F.col("block_tokens")
            + F.col("pass") * F.col("source_tokens"),
        )
        .where("before < budget")
        .groupBy("source", "block")
        .agg(F.first("weight").alias("weight"), F.first("budget").alias("budget"), F.collect_list(F.struct("pass", "before")).alias("passes"))
    )
    within = Window.partitionBy("source", "block").orderBy("h", F.col("d")[key], "tokens")
    placed = (
        rows.withColumn("inside", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .join(passes, ["source", "block"])
        .withColumn("p", F.explode("passes"))
        .withColumn("position", F.col("p.before") + F.col("inside"))
        .where("position < budget")
    )
    return placed.select(
        *[F.col("d")[c].alias(c) for c in own],
        F.struct(
            "source",
            "tokens",
            "weight",
            F.col("p.pass").alias("pass"),
            "position",
            (F.col("position") / F.col("budget")).alias("order"),
        ).alias("mixed"),
    )
