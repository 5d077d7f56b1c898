from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from hearthbook.plans import release
from hearthbook.plans.inputs import SchemaError
from hearthbook.sources import catalog
from tests.builders import applicant, application_change, loan, exception_log
from tests.support import append_input_file, sorted_rows, write_tables

VIOLATION = application_change(1, loan("reused", 990_000))
TABLES = {
    "applicant_profiles": [applicant()],
    "loan_applications": [loan("old", 950_000), loan("reused", 950_000)],
    "application_changes": [
        VIOLATION,
        VIOLATION,
        application_change(2, loan("new")),
        application_change(3, loan(), "DELETE"),
    ],
    "exception_logs": [exception_log("1", "old")],
}


def test_failed_stage_stops_release_and_rerun_completes_it(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    with mock.patch.object(release, "breach_view", side_effect=OSError("disk full")):
        with pytest.raises(release.StageFailedError, match="stage 3"):
            release.lending_release_run(spark, data_dir, store_dir=store.folder)
    report_df = store.table(catalog.RELEASE_REPORT).read()
    assert sorted_rows(report_df, "stage_no", "error") == [
        (1, None),
        (2, None),
        (3, "disk full"),
    ]
    assert not Path(store.folder, "portfolio_risk_report").exists()

    assert sorted_rows(
        release.lending_release_run(spark, data_dir, store_dir=store.folder)
    ) == [
        (1, "governance", 4),
        (2, "auto_flag", 1),
        (3, "compliance", 1),
        (4, "risk_report", 3),
        (5, "quality", 1),
    ]
    assert store.table(catalog.EXCEPTION_LOGS).read().count() == 2


def test_nothing_is_written_under_a_restricted_role(spark, store, tmp_path):
    with pytest.raises(PermissionError):
        release.lending_release_run(
            spark, write_tables(tmp_path / "data"), store_dir=store.folder, role=None
        )
    assert not Path(store.folder).exists()


def test_nothing_is_written_on_input_schema_mismatch(spark, store, tmp_path):
    for name, rows in {**TABLES, "exception_logs": pa.table({"log_id": [1]})}.items():
        append_input_file(tmp_path / "data", name, rows)
    with pytest.raises(
        SchemaError, match="exception_logs.log_id is bigint.*logged_at is missing"
    ):
        release.lending_release_run(
            spark, str(tmp_path / "data"), store_dir=store.folder
        )
    assert not Path(store.folder).exists()


def test_downstream_stages_read_flagged_applications_without_joining_exception_logs(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    stage_spies = {
        name: mock.Mock(wraps=getattr(release, name))
        for name in ("breach_view", "risk_report")
    }
    with mock.patch.multiple(release, **stage_spies):
        release.lending_release_run(spark, data_dir, store_dir=store.folder)
    for spy in stage_spies.values():
        applications_df = spy.call_args.args[0]
        assert not any(
            "/exception_logs/" in file for file in applications_df.inputFiles()
        )
        assert sorted_rows(
            applications_df.filter("status = 'Exception Review'"), "application_id"
        ) == [("reused",), ("reused",)]
