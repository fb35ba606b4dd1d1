"""Table order of raw tables spread over several files."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mercadia.operators import first_per_key
from mercadia.sources.raw import POS, with_table_order


def test_first_row_follows_file_names_then_rows(spark, tmp_path):
    folder = str(tmp_path / "multi")
    df = spark.range(0, 300).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    df.repartition(5).write.parquet(folder)
    ordered = with_table_order(spark.read.parquet(folder))
    firsts = {r.k: r.v for r in first_per_key(ordered, ["k"], POS).collect()}
    expected = {}
    for path in sorted(glob.glob(f"{folder}/*.parquet"), key=os.path.basename):
        for k, v in zip(*pq.read_table(path).to_pydict().values()):
            expected.setdefault(k, v)
    assert firsts == expected
    positions = [r[0] for r in ordered.select(POS).collect()]
    assert len(set(positions)) == len(positions) == 300


def test_jdbc_reader_checks_arguments(spark):
    import pytest

    from mercadia.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://x", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://x")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://x", table="t", split_column="id", num_slices=4)
