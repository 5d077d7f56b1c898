"""Tests that jobs resume correctly after the store is compacted and its unreferenced directories are deleted."""

import shutil

import pytest

from hearthbook.jobs import JOBS
from hearthbook.plans.maintenance import compact_store
from hearthbook.sources import catalog
from hearthbook.sources.store import Store
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    append_input_file,
    run_sql,
    run_concurrently,
    get_reference_sql,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "auto_flag_stream": "application_changes",
    "flag_request_stream": "flag_requests",
    "dq_monitor_stream": "application_changes",
    "search_index_stream": "policy_documents",
    "budget_enforcement_stream": "warehouse_metering",
    "load_loan_applications": "intake_lines",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("maintenance")


@pytest.fixture(scope="module")
def runs(spark, root):
    tables = build_edge_case_tables()

    def run_with_compaction(job_name: str):
        source_table = STREAM_SOURCE_TABLES[job_name]
        store_dir = root / job_name / "store"
        data_dir = write_tables(
            root / job_name / "data",
            **{**tables, source_table: tables[source_table][0::3]}
        )
        JOBS[job_name](spark, data_dir, store_dir=store_dir)
        append_input_file(data_dir, source_table, tables[source_table][1::3])
        JOBS[job_name](spark, data_dir, store_dir=store_dir)

        unreferenced_dirs = compact_store(spark, store_dir).collect()
        assert unreferenced_dirs
        for (path,) in unreferenced_dirs:
            shutil.rmtree(path.removeprefix("file:"))

        append_input_file(data_dir, source_table, tables[source_table][2::3])
        return JOBS[job_name](spark, data_dir, store_dir=store_dir).toArrow()

    return run_concurrently(run_with_compaction, STREAM_SOURCE_TABLES)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_result_matches_reference_sql_after_compaction_and_cleanup(runs, root, name):
    assert_tables_equal(
        runs[name].result(), run_sql(get_reference_sql(name), root / name / "data")
    )


def test_lines_are_not_reloaded_after_compaction(spark, runs, root):
    loaded_df = (
        Store(spark, root / "load_loan_applications" / "store")
        .table(catalog.LOAN_APPLICATIONS)
        .read()
    )
    assert loaded_df.count() == sum(
        runs["load_loan_applications"].result()["accepted"].to_pylist()
    )
