"""Tests that every job handles empty tables."""

import pytest

from stockwright.errors import RequestRejectedError
from stockwright.jobs import JOBS
from tests.tables import write_tables

# Expected row counts for jobs that report on the tables or constraints themselves.
FIXED_ROW_COUNTS = {
    "approx_column_statistics": 44,
    "audit_summary": 80,
    "dataset_profile": 8,
    "reload_dataset": 8,
    "run_trading_week": 8,
}
GENERATOR_JOBS = ["generate_large_dataset", "grow_existing_store"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job_name", sorted(JOBS.keys() - GENERATOR_JOBS))
def test_job_runs_on_empty_store(result_of, empty_dir, job_name):
    assert result_of(job_name, empty_dir).count() == FIXED_ROW_COUNTS.get(job_name, 0)


@pytest.mark.parametrize("name", GENERATOR_JOBS)
def test_generator_requires_category_and_warehouse(spark, empty_dir, name):
    with pytest.raises(RequestRejectedError, match="one category and one warehouse"):
        JOBS[name](spark, empty_dir)
