"""Each report with reference SQL gives the same rows on Spark and DuckDB."""

import os

import pytest

from mercadia.plans import jobs
from mercadia.plans.reference import reference_sql, reference_sql_without_keys

from compare import assert_same_rows
from conftest import duck_for

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference(spark, data_root, scale, name):
    raw_dir = f"{data_root}/{scale}"
    if not os.path.isdir(raw_dir):
        pytest.skip(f"no {scale} tables")
    con = duck_for(raw_dir)
    expected = con.execute(reference_sql()[name]).fetchall()
    cols = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, raw_dir)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, label=f"{name}@{scale}")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql_without_keys()))
def test_matches_reference_without_keys(spark, data_root, scale, name):
    raw_dir = f"{data_root}/{scale}"
    if not os.path.isdir(raw_dir):
        pytest.skip(f"no {scale} tables")
    sql, keys = reference_sql_without_keys()[name]
    con = duck_for(raw_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, raw_dir)
    rows = df.drop(*keys)
    assert rows.columns == cols
    assert_same_rows(rows.collect(), expected, label=f"{name}@{scale}")
    for key in keys:
        values = [r[0] for r in df.select(key).collect()]
        assert None not in values
        if key == df.columns[0]:
            assert sorted(values) == list(range(1, len(values) + 1))
