"""Compare jobs with their reference SQL, where defined, on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldlens.jobs import JOBS
from fieldlens.sql import get_job_sql
from tests.support import assert_matches_sql, session_settings

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]

# Scenario name -> (source fixture name, Spark session config)
SCENARIOS = {
    "realistic": ("medium_dir", {}),
    "awkward": ("awkward_dir", {}),
    "salted": ("awkward_dir", {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Yield the source directory and a future per selected job, run concurrently to save time."""
    fixture_name, spark_conf = SCENARIOS[request.param]
    source_dir = request.getfixturevalue(fixture_name)
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in module_tests)

    def run_job(name):
        return JOBS[name](spark, source_dir).toArrow()

    with session_settings(spark, spark_conf), ThreadPoolExecutor(5) as pool:
        yield source_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(scenario, name):
    source_dir, futures = scenario
    assert_matches_sql(JOBS[name], futures[name].result(), source_dir)
