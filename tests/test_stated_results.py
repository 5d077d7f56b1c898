"""Compare each job with its reference SQL on sample data, edge-case rows and empty tables."""

import pytest

from hearthbook.jobs import JOBS
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    run_sql,
    require_sample_dir,
    settings,
    run_concurrently,
    get_reference_sql,
    broadcast_joins_disabled,
    write_tables,
)

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def run_all(spark, data_dir, job_names):
    return data_dir, run_concurrently(
        lambda job_name: JOBS[job_name](spark, data_dir).toArrow(), job_names
    )


def check(job_name, data_dir, futures):
    result = futures[job_name].result()
    if job_name in JOBS_WITH_SQL:
        assert_tables_equal(result, run_sql(get_reference_sql(job_name), data_dir))


@pytest.fixture(scope="module")
def sample_runs(spark):
    return run_all(spark, require_sample_dir("sf0.01"), JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def odd_runs(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return run_all(spark, data_dir, JOBS)


@pytest.fixture(scope="module")
def empty_runs(spark, tmp_path_factory):
    return run_all(spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_on_sample_data(sample_runs, name):
    check(name, *sample_runs)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_cases_without_broadcast_joins_in_non_utc_time_zone(odd_runs, name):
    check(name, *odd_runs)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_runs, name):
    check(name, *empty_runs)
