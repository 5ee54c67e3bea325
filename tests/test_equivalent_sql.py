"""Every job with an equivalent SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from corpuslab.equivalent_sql import equivalent_sql
from corpuslab.jobs import discover_jobs
from corpuslab.session import ROWS_PER_SLICE
from tests.support import assert_same_rows, get_executed_plan, run_equivalent_sql

JOBS = {name: job for name, job in discover_jobs().items() if equivalent_sql(name)}


def compare(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    plan = get_executed_plan(result_df)
    assert_same_rows(result_df, run_equivalent_sql(data_dir, name))
    assert not any(
        slow_op in plan for slow_op in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Return a future per selected test. They run concurrently, as small jobs are mostly idle."""
    all_hot_keys_session = spark.newSession()
    all_hot_keys_session.conf.set(ROWS_PER_SLICE.key, "5")
    inputs = {
        "sample_tables": (spark, data_dir),
        "odd_rows": (all_hot_keys_session, odd_dir),
    }
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                compare, *inputs[case["data"]], case["name"]
            )
            for case in (item.callspec.params for item in selected_tests)
        }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample_tables", "odd_rows"])
def test_job_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()
