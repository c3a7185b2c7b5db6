import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from stockwright.jobs import JOBS
from stockwright.session import BASKET_WIDTH, QUEUE_ROWS, SLICE_ROWS, build_session
from stockwright.sources.scratch import materialize
from tests.messy import generate_messy_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to verify that results do not depend on the session time zone."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Parametrize over the shared sample and a small dataset made up mostly of edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Look up a job's result for an input directory, in tests parametrized by `job_name`.

    Small jobs spend most of their time waiting, so the jobs for all selected tests in a module run
    concurrently.
    """
    job_names = {
        test.callspec.params["job_name"]
        for test in request.session.items
        if test.module is request.module and "result_of" in test.fixturenames
    }

    def run_job(name, input_dir):
        return materialize(JOBS[name](spark, input_dir))

    @cache
    def run_all_jobs(input_dir):
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_job, name, input_dir)
                for name in sorted(job_names)
            }

    return lambda name, input_dir: run_all_jobs(input_dir)[name].result()


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def make_store(tmp_path):
    """Write the given tables, create all others empty, and return their directory."""
    return lambda **tables: write_tables(tmp_path / "input", **tables)


@pytest.fixture
def configure(spark):
    """Override session options and restore them after the test."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_limits(configure):
    """Lower the thresholds so that a few hundred rows exercise the hot-key code paths."""
    configure({SLICE_ROWS.key: 16, QUEUE_ROWS.key: 60, BASKET_WIDTH.key: 3})
