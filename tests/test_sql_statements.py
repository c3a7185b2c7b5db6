"""Every job with a reference SQL statement returns the same rows as that statement in DuckDB."""

import pytest

from stockwright.jobs import JOBS
from stockwright.plans.statements import sql_statements
from tests.tables import assert_same_rows, run_reference_sql

# Jobs that switch execution strategy when a group exceeds its size threshold.
SKEW_AWARE_JOBS = [
    "audit_status_transitions",
    "backfill_creation_history",
    "customer_orders",
    "customer_value",
    "daily_order_backlog",
    "frequent_product_sets",
    "ingest_customers",
    "ingest_orders",
    "order_history",
    "price_history",
    "products_bought_together",
    "record_direct_status_changes",
    "stock_movement_ledger",
    "time_in_status",
]


def assert_matches_sql(result, job_name, data_dir):
    expected = run_reference_sql(job_name, data_dir)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job_name", sql_statements())
def test_job_matches_reference_sql(result_of, data_dir, job_name):
    assert_matches_sql(result_of(job_name, data_dir), job_name, data_dir)


@pytest.mark.parametrize("job_name", SKEW_AWARE_JOBS)
def test_job_matches_reference_sql_when_groups_are_split(
    spark, messy_dir, tiny_limits, job_name
):
    assert_matches_sql(JOBS[job_name](spark, messy_dir), job_name, messy_dir)


@pytest.mark.parametrize(
    "job_name",
    ["monthly_category_best_sellers", "product_abc_classes", "typical_customer"],
)
def test_ranking_matches_reference_sql_when_split(
    spark, sample_dir, tiny_limits, job_name
):
    assert_matches_sql(JOBS[job_name](spark, sample_dir), job_name, sample_dir)
