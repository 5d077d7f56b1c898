"""Test each stream with out-of-order input split across files and a failure injected before every commit."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from hearthbook.jobs import JOBS
from hearthbook.operators.loan_book import LoanBook
from hearthbook.operators.telemetry import SpanLayout
from hearthbook.plans.flagging_sql import (
    FLAG_STATUS_UPDATE,
    SUCCESSFUL_REQUESTS,
    in_review,
)
from hearthbook.plans.inputs import read_table, stream_table
from hearthbook.plans.shared_sql import INSERTS, LOAN_COLUMNS
from hearthbook.sources import catalog
from hearthbook.sources.store import Store
from hearthbook.streaming.lending import auto_flag_stream
from hearthbook.streaming.lending_sql import AUTO_FLAG_STREAM
from hearthbook.streaming.monitoring import alert_stream
from hearthbook.streaming.runner import TriggerConfig, start_stream
from tests.builders import EARLIER_TS, application_change, flag_request, loan, request
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    append_input_file,
    retry_on_injected_failure,
    sorted_rows,
    run_sql,
    run_concurrently,
    get_reference_sql,
    stopping_before_every_commit,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "auto_flag_stream": "application_changes",
    "dq_monitor_stream": "application_changes",
    "flag_request_stream": "flag_requests",
    "alert_stream": "agent_spans",
    "telemetry_ingest_stream": "agent_spans",
    "search_index_stream": "policy_documents",
    "health_check_stream": "agent_spans",
    "budget_enforcement_stream": "warehouse_metering",
    "compliance_breach_stream": "application_changes",
    "application_insert_stream": "application_changes",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def runs(spark, root):
    tables = build_edge_case_tables()
    write_tables(root / "whole", **tables)

    def run_stream_job(name: str):
        source_table = STREAM_SOURCE_TABLES[name]
        rows = tables[STREAM_SOURCE_TABLES[name]]
        data_dir = write_tables(
            root / name / "data", **{**tables, source_table: rows[0::2]}
        )
        append_input_file(data_dir, source_table, rows[1::2])
        options = {
            "store_dir": root / name / "store",
            "schedule": TriggerConfig(files_per_batch=1),
        }
        return retry_on_injected_failure(
            lambda: JOBS[name](spark, data_dir, **options)
        ).toArrow()

    with stopping_before_every_commit():
        return run_concurrently(run_stream_job, STREAM_SOURCE_TABLES)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_output_matches_batch_reference_sql(runs, root, name):
    assert_tables_equal(
        runs[name].result(), run_sql(get_reference_sql(name), root / "whole")
    )


def test_auto_flags_are_persisted_to_loan_book(spark, runs, root):
    store = Store(spark, root / "auto_flag_stream" / "store")
    loans_sql = f"(SELECT * FROM loan_applications UNION ALL SELECT {LOAN_COLUMNS} FROM {INSERTS})"
    expected = run_sql(in_review(loans_sql, f"({AUTO_FLAG_STREAM})"), root / "whole")
    assert_tables_equal(read_table(spark, store.folder, "loan_applications"), expected)
    assert_tables_equal(LoanBook(store).settle(), expected)
    scans = sorted_rows(store.table(catalog.SCAN_LOG).read(), "flagged_count")
    assert len(scans) == 2 and sum(count for (count,) in scans) == len(
        runs["auto_flag_stream"].result()
    )


def test_requested_flags_are_persisted_to_loan_book_and_audit_trail(spark, runs, root):
    loan_book = LoanBook(Store(spark, root / "flag_request_stream" / "store"))
    for loans_df in (loan_book.read(), loan_book.settle()):
        assert_tables_equal(loans_df, run_sql(FLAG_STATUS_UPDATE, root / "whole"))
    successful_request_ids = run_sql(
        f"SELECT request_id FROM {SUCCESSFUL_REQUESTS}", root / "whole"
    )
    assert_tables_equal(
        loan_book.audit.read().select("request_id"), successful_request_ids
    )


def test_spans_are_partitioned_by_date_or_quarantined_unchanged(spark, runs, root):
    store = Store(spark, root / "telemetry_ingest_stream" / "store")
    raw_spans = build_edge_case_tables()["agent_spans"]
    typed_df = store.table(catalog.TYPED_SPANS).read()
    quarantined_rows = store.table(catalog.SPAN_QUARANTINE).read().collect()
    assert typed_df.count() + len(quarantined_rows) == len(raw_spans)
    assert quarantined_rows and all(
        row.asDict() in raw_spans for row in quarantined_rows
    )
    assert all("/event_date=" in file for file in typed_df.inputFiles())


def test_monitoring_jobs_on_ingested_spans_match_reference_sql(spark, runs, root):
    layout = SpanLayout(landed_dir=root / "telemetry_ingest_stream" / "store")
    job_names = (
        "ops_monitoring_run",
        "health_check",
        "fleet_baseline_metrics",
        "telemetry_spans",
        "agent_daily_scorecard",
    )
    futures = run_concurrently(
        lambda name: JOBS[name](spark, root / "whole", layout=layout).toArrow(),
        job_names,
    )
    for name, future in futures.items():
        assert_tables_equal(
            future.result(), run_sql(get_reference_sql(name), root / "whole")
        )


def test_flagging_streams_can_write_concurrently_to_same_store(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        loan_applications=[loan("asked"), loan("left alone")],
        application_changes=[application_change(1, loan("detected", 950_000))],
        flag_requests=[flag_request(1, "asked")],
    )
    job_names = ("auto_flag_stream", "flag_request_stream")
    futures = run_concurrently(
        lambda name: JOBS[name](spark, data_dir, store_dir=store.folder), job_names
    )
    assert [future.result().count() for future in futures.values()] == [1, 1]
    assert dict(sorted_rows(LoanBook(store).read(), "application_id", "status")) == {
        "asked": "Exception Review",
        "detected": "Exception Review",
        "left alone": "Pending",
    }


def test_scan_logs_zero_flags_and_is_skipped_without_new_rows(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", application_changes=[application_change(1, loan())]
    )
    for _ in range(2):
        assert auto_flag_stream(spark, data_dir, store_dir=store.folder).isEmpty()
    scans = sorted_rows(
        store.table(catalog.SCAN_LOG).read(), "new_applications", "message"
    )
    assert scans == [(1, "LTV violation scan complete. Flagged 0 application(s).")]


def test_loan_book_is_written_incrementally_after_initial_load(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loan_applications=[loan(f"old {i}") for i in range(100)]
    )
    for start_id in (0, 10):
        append_input_file(
            data_dir,
            "application_changes",
            [
                application_change(n, loan(str(n), 950_000))
                for n in range(start_id, start_id + 10)
            ],
        )
        auto_flag_stream(spark, data_dir, store_dir=store.folder)
    loan_book = LoanBook(store)
    assert [
        loan_book.loans.read([commit]).count() for commit in loan_book.loans.commits()
    ] == [100, 10, 10]
    assert loan_book.read().filter("status = 'Exception Review'").count() == 20


def test_alert_stream_computes_baseline_once_history_arrives(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", agent_spans=[request(None)])
    assert alert_stream(spark, data_dir, store_dir=store.folder).isEmpty()
    append_input_file(
        data_dir, "agent_spans", [request(100, at=EARLIER_TS)] * 40 + [request(900)]
    )
    assert (
        sorted_rows(
            alert_stream(spark, data_dir, store_dir=store.folder),
            "observed",
            "threshold",
        )
        == [(900, 200)] * 2
    )


def test_late_requests_in_file_with_old_mtime_retract_alert(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", agent_spans=[request(agent_error=True), request(), request()]
    )
    assert alert_stream(spark, data_dir, store_dir=store.folder).count() == 2
    append_input_file(data_dir, "agent_spans", [request(delay=timedelta(days=90))] * 7)
    os.utime(max(Path(data_dir, "agent_spans.parquet").iterdir()), (1, 1))
    assert alert_stream(spark, data_dir, store_dir=store.folder).isEmpty()


def test_processing_time_trigger_picks_up_new_files(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", application_changes=[application_change(1, loan())]
    )
    processed_ids = []

    def process_batch(batch_df, label):
        processed_ids.extend(sorted_rows(batch_df, "change_id"))

    trigger = TriggerConfig(follow=True, every=timedelta(seconds=1))
    query = start_stream(
        stream_table(spark, data_dir, "application_changes"),
        process_batch,
        store,
        "watch",
        trigger,
    )
    try:
        query.processAllAvailable()
        append_input_file(
            data_dir, "application_changes", [application_change(2, loan())]
        )
        deadline = time.monotonic() + 60
        while len(processed_ids) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert processed_ids == [(1,), (2,)]
