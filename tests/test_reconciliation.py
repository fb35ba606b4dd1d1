"""Every sold item is accounted for."""

import pytest
from pyspark.sql import functions as F

from mercadia.plans import jobs, storage


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_add_up(spark, data_root, scale):
    raw = f"{data_root}/{scale}"
    found = {r.outcome: r for r in jobs.revenue_reconciliation(spark, raw).collect()}
    assert len(found) == 7

    def totals(items):
        zero = F.lit(0).cast("decimal(20,2)")
        return tuple(items.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), zero) for c in ("price", "freight_value")]).first())

    def summed(rows):
        return tuple(sum(r[c] for r in rows) for c in ("item_rows", "total_price", "total_freight"))

    assert summed(found.values()) == totals(jobs.ingest_order_items(spark, raw))
    assert summed([found["loaded"]]) == totals(jobs.fct_order_items(spark, raw))
    lost = storage.stored(spark, f"{jobs.job_root(spark, raw)}/quarantine", "order_items")
    kept = {r.outcome: r["count"] for r in lost.groupBy("outcome").count().collect()}
    assert kept == {name: r.item_rows for name, r in found.items() if r.item_rows and name != "loaded"}
