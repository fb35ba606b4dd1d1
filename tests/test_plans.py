"""Plan shape of the main queries: no cartesian product, no Python, pruned scans."""

import os

import pytest

from mercadia.plans import jobs
from mercadia.plans.context import REVIEW_SCORE_COLUMNS, Warehouse

QUERIES = [
    "fct_orders",
    "fct_order_items",
    "mv_sales_by_month",
    "mv_executive_dashboard",
    "mv_customer_recurrence",
    "business_kpis",
    "top_customers",
    "cohort_revenue",
    "check_constraints",
    "v_order_items_detail",
    "dim_geolocation",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.fixture(scope="module")
def raw_dir(data_root):
    path = f"{data_root}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python(spark, raw_dir, name):
    plan = getattr(jobs, name)(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark, raw_dir):
    plan = jobs.load_history(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    assert "error_message" not in plan.split("ReadSchema")[1]


def test_ingest_filter_free_scan_keeps_position(spark, raw_dir):
    plan = jobs.ingest_customers(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    assert "row_index" in plan and "partial_min" in plan


def test_stars_share_review_scores_without_texts(spark, raw_dir):
    whole = Warehouse(spark, raw_dir)
    scores, reviews = whole.star_sources["order_reviews"], whole.clean["order_reviews"].select(*REVIEW_SCORE_COLUMNS)
    assert "review_comment" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(scores.collect(), key=str) == sorted(reviews.collect(), key=str) != []
    whole.release()
