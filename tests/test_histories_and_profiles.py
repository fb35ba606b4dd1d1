"""Address history, snapshot changes, column profiles and single phases of a run."""

import datetime as dt
import random
from itertools import groupby

import pytest
from conftest import duck_for

from mercadia.plans import warehouse
from mercadia.plans.address_history import address_history, merge_addresses
from mercadia.plans.column_profile import column_profile
from mercadia.plans.context import DEFAULT_AS_OF
from mercadia.plans.snapshot_changes import compare_snapshots
from mercadia.plans.star_items import OPEN_END
from mercadia.plans.storage import stored
from mercadia.sources.raw import read_raw

START = dt.datetime(2018, 1, 1)


@pytest.mark.parametrize("batches", [1, 4])
def test_address_history_does_not_depend_on_the_order_of_arrival(spark, tmp_path, batches):
    # Made-up persons who move between three addresses, some of them partly unknown.
    choose = random.Random(7)
    places = [("01000", "a", "SP"), ("02000", None, "SP"), (None, "a", None)]
    orders = [(f"o{i:03}", f"c{i}", START + dt.timedelta(days=choose.randrange(60))) for i in range(200)] + [("x", "c1", None)]
    people = {f"c{i}": (f"p{choose.randrange(9)}", *choose.choice(places)) for i in range(200)}
    customers = spark.createDataFrame(
        [(c, *p) for c, p in people.items()],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    for batch in reversed(range(batches)):
        part = [o for i, o in enumerate(orders) if i % batches == batch]
        rows = spark.createDataFrame(part, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
        merge_addresses(rows, customers, str(tmp_path))
        merge_addresses(rows, customers, str(tmp_path))

    moments = {}
    for order, customer, at in sorted(o for o in orders if o[2]):
        person, *address = people[customer]
        moments.setdefault((person, at), tuple(address))
    expected = []
    for person, mine in groupby(sorted(moments.items(), key=lambda m: m[0]), key=lambda m: m[0][0]):
        runs = [list(run) for _, run in groupby(mine, key=lambda m: m[1])]
        starts = [run[0][0][1] for run in runs] + [OPEN_END]
        expected += [(person, *run[0][1], a, b, b == OPEN_END, len(run)) for run, a, b in zip(runs, starts, starts[1:])]
    assert sorted(map(str, map(tuple, address_history(spark, str(tmp_path)).collect()))) == sorted(map(str, expected))


def test_snapshot_changes_are_counted_and_stored(spark, tmp_path):
    schema = "k string, n int, v string"
    older = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, None), ("c", 1, "x"), (None, 1, "x"), ("e", 1, "x"), ("e", 2, "y")], schema)
    newer = spark.createDataFrame([("a", 1, "x"), ("b", None, "1"), ("d", 1, "x"), (None, 1, "x"), ("e", 2, "y"), ("e", 1, "x")], schema)

    def compare(one, other, keys=("k",)):
        return tuple(compare_snapshots(one, other, list(keys) or None, str(tmp_path), "t").first())

    assert compare(newer, older) == (1, 1, 2, 2)
    assert compare(older, older) == (0, 0, 0, 5) and stored(spark, str(tmp_path), "t").isEmpty()
    assert compare(older, newer, ()) == (2, 2, 1, 3)
    assert compare(older, newer) == (1, 1, 2, 2)
    changed = {(r.k, r.state, r.side, r.v) for r in stored(spark, str(tmp_path), "t").collect()}
    assert changed == {
        ("a", "keys_changed", "before", "x"), ("a", "keys_changed", "after", "x"), ("b", "keys_changed", "before", None),
        ("b", "keys_changed", "after", "1"), ("c", "keys_removed", "before", "x"), ("d", "keys_added", "after", "x"),
    }


@pytest.mark.parametrize("name", ["order_payments", "products", "order_reviews"])
def test_column_profiles_stay_within_their_errors(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    con = duck_for(folder)
    for row in column_profile(read_raw(spark, folder, name), name).collect():
        c = row.column_name
        rows, values, distinct, least, most = con.execute(
            f"SELECT count(*), count({c}), count(DISTINCT {c}), min({c})::varchar, max({c})::varchar FROM {name}"
        ).fetchone()
        assert (row.num_rows, row.num_nulls, row.min_value, row.max_value) == (rows, rows - values, least, most)
        assert abs(row.num_distinct - distinct) <= 0.05 * distinct
        frequent, top = con.execute(
            f"SELECT max(n), max(n) FILTER (v = ?) FROM (SELECT {c}::varchar AS v, count(*) AS n FROM {name} WHERE {c} IS NOT NULL GROUP BY 1)",
            [row.top_value],
        ).fetchone()
        assert frequent - top <= 0.01 * values
        if row.median_value is not None:
            below, above = con.execute(
                f"SELECT count(*) FILTER ({c} < {row.median_value}), count(*) FILTER ({c} > {row.median_value}) FROM {name}"
            ).fetchone()
            assert max(below, above) <= 0.51 * values


def test_a_column_without_values_has_no_figures(spark):
    row = column_profile(spark.createDataFrame([(None, 0)], "a string, b int").selectExpr("a", "CAST(b AS decimal(11,8)) AS b"), "t").collect()
    assert tuple(row[0])[2:] == (1, 1, 0, None, None, None, None)
    assert tuple(row[1])[2:] == (1, 0, 1, *["0.00000000"] * 4)


def test_skipped_phases_leave_their_tables(spark, data_root, tmp_path, caplog):
    raw, root = f"{data_root}/sf0.001", str(tmp_path)

    def fewer(name, with_position):
        table = read_raw(spark, raw, name, with_position)
        return table.limit(50) if name == "order_headers" else table

    def rows():
        return {(r.layer, r.table_name): r.rows for r in warehouse.stored_rows(spark, root).collect()}

    warehouse.run_full_etl(spark, raw, root, DEFAULT_AS_OF, fewer)
    before = rows()
    assert warehouse.run_full_etl(spark, raw, root, DEFAULT_AS_OF, run_staging=False).isEmpty()
    after = rows()
    assert {key for key in after if after[key] != before[key]} == {("operational", "order_headers")}
    assert "transformation skipped" in caplog.text and "load skipped" in caplog.text
