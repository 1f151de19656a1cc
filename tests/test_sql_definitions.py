"""Check that every job with a SQL definition matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.plans.registry import discover_jobs
from matinee.plans.sql import load_sql_statements
from matinee.session import session_settings
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    collect_rows,
    sql,
    write_tables,
)

JOBS = discover_jobs()
STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    write_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def runs(spark, request):
    """Return the input directory and a future per job. Jobs are small, so they run concurrently."""
    input_dir = request.getfixturevalue(request.param)

    def run_job(name):
        session = spark.newSession()
        with session_settings(
            session, CLUSTER_LIKE_SETTINGS if request.param == "awkward_dir" else {}
        ):
            result = JOBS[name](session, input_dir)
            plan = result._jdf.queryExecution().executedPlan().toString()
            return result.columns, collect_rows(result), plan

    with ThreadPoolExecutor(4) as pool:
        return input_dir, {name: pool.submit(run_job, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_definition(runs, name):
    input_dir, futures = runs
    columns, rows, plan = futures[name].result()
    expected = sql(input_dir, STATEMENTS[name])
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
