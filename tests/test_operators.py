"""Operators: first row per key, dense keys, shares, orphans, insert-if-absent."""

from pyspark.sql import functions as F

from mercadia.operators import count_orphans, first_per_key, insert_if_absent, orphan_rows, with_dense_key


def test_first_per_key_hot_key_and_nulls(spark):
    # One key holds most rows, spread over many partitions; its first row wins.
    rows = [("hot", i, f"v{i}") for i in range(5000)] + [("cold", 7, "c7"), ("cold", 3, "c3"), (None, 9, "n9"),
                                                       (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, pos long, v string").repartition(16)
    got = {r.k: (r.pos, r.v) for r in first_per_key(df, ["k"], "pos").collect()}
    assert got == {"hot": (0, "v0"), "cold": (3, "c3"), None: (2, "n2")}


def test_first_per_key_plans_partial_aggregate(spark):
    df = spark.createDataFrame([("a", 1, "x")], "k string, pos long, v string")
    plan = first_per_key(df, ["k"], "pos")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_dense_key_numbers_rows_where_they_lie(spark):
    df = spark.range(0, 2000, numPartitions=7).select(F.col("id").cast("string").alias("nk"), (F.col("id") % 7).alias("x"))
    keyed = with_dense_key(df.where("x < 5").repartition(5), "k")
    assert keyed.columns == ["k", "nk", "x"]
    first, again = ({r.nk: r.k for r in keyed.collect()} for _ in range(2))
    assert sorted(first.values()) == list(range(1, len(first) + 1)) and first == again
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert with_dense_key(df.where("false"), "k").count() == 0


def test_planted_orphans_are_counted(spark):
    child = spark.createDataFrame([(k,) for k in ["a", "b", "b", "c", None, None, None]], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    assert count_orphans(child, "k", parent, "p").first()["orphans"] == 3
    assert count_orphans(child, "k", parent, "p", null_is_orphan=True, name="n").first()["n"] == 6
    assert count_orphans(child.where("k = 'a'"), "k", parent, "p").first()["orphans"] == 0


def test_orphan_rows_null_handling(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert orphan_rows(child, "k", parent).count() == 1
    assert orphan_rows(child, "k", parent, null_is_orphan=True).count() == 2


def test_insert_if_absent(spark):
    old = spark.createDataFrame([(1, "x")], "k int, v string")
    new = spark.createDataFrame([(1, "y"), (2, "z")], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(old, new, ["k"]).collect()) == [(1, "x"), (2, "z")]


def test_broadcast_if_small_checks_size(spark):
    from mercadia.operators import broadcast_if_small

    big = spark.range(0, 50).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")
    joined_small = big.join(broadcast_if_small(small, 10), "k")
    joined_big = small.join(broadcast_if_small(big, 10), "k")
    assert "broadcast" in joined_small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().logical().toString().lower()
    assert joined_small.count() == 5 and joined_big.count() == 5


def test_update_rows(spark):
    from mercadia.operators import update_rows

    df = spark.createDataFrame([(1, "a", None), (2, "b", None), (None, "c", None)], "k int, v string, u string")
    out = update_rows(df, F.col("k") == 2, {"v": F.lit("B")}, "u", F.lit("now")).orderBy("v").collect()
    assert [tuple(r) for r in out] == [(2, "B", "now"), (1, "a", None), (None, "c", None)]
