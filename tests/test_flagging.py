from datetime import datetime
from pathlib import Path

import pytest

from hearthbook.operators.flagging import (
    find_audit_mismatches,
    validate_flag_requests,
    build_requested_flags,
)
from hearthbook.operators.loan_book import LoanBook
from hearthbook.plans import flagging
from hearthbook.plans.maintenance import compact_store
from hearthbook.plans.metrics import status_distribution
from tests.builders import (
    EARLIER_TS,
    application_change,
    flag_request,
    loan,
    exception_log,
)
from tests.support import (
    assert_tables_equal,
    retry_on_injected_failure,
    sorted_rows,
    stopping_before_every_commit,
    table,
    write_tables,
)

LOANS = [loan("A", status="Declined"), loan("A"), loan("B"), loan(None)]
REQUESTS = [
    *[flag_request(1, "A", "")] * 2,
    flag_request(2, "A", "100% sure"),
    flag_request(3, "B", role="LENDING_USER"),
    flag_request(4, "missing", role=None),
    flag_request(5, None),
    flag_request(6, "B", "x" * 2001),
]
FLAGGED_STATUSES = [
    ("A", "Exception Review"),
    ("A", "Exception Review"),
    ("B", "Pending"),
    (None, "Pending"),
]


@pytest.fixture
def data_dir(tmp_path):
    history = [exception_log("1", "B")]
    return write_tables(
        tmp_path / "data",
        loan_applications=LOANS,
        flag_requests=REQUESTS,
        exception_logs=history,
    )


@pytest.fixture
def flagged_book(spark, store):
    book = LoanBook(store, table(spark, "loan_applications", LOANS))
    book.settle()
    book.flag(
        build_requested_flags(
            validate_flag_requests(table(spark, "flag_requests", REQUESTS), book.read())
        ),
        "request_id",
    )
    return book


def statuses(loans_df):
    return sorted_rows(loans_df, "application_id", "status")


def test_each_request_gets_first_matching_outcome(spark, data_dir):
    assert sorted_rows(
        flagging.flag_outcomes(spark, data_dir), "request_id", "outcome", "message"
    ) == [
        (
            1,
            "flagged",
            "Application A successfully flagged for exception review. Reason: ",
        ),
        (
            2,
            "flagged",
            "Application A successfully flagged for exception review. Reason: 100% sure",
        ),
        (3, "denied", None),
        (4, "denied", None),
        (5, "not_found", "Error: Application None not found in LOAN_APPLICATIONS."),
        (6, "bad_reason", None),
    ]


def test_retries_and_replays_write_one_audit_row_per_request(spark, data_dir, store):
    def run_job():
        return flagging.flag_applications(spark, data_dir, store_dir=store.folder)

    with stopping_before_every_commit():
        outcomes_df = retry_on_injected_failure(run_job)
    assert_tables_equal(run_job(), outcomes_df)
    book = LoanBook(store)
    assert sorted_rows(book.audit.read(), "request_id") == [(1,), (2,)]
    assert statuses(book.loans.read()) == FLAGGED_STATUSES


def test_audit_log_is_append_only(spark, data_dir, store):
    first_run_df = flagging.flag_audit_log(spark, data_dir, store_dir=store.folder)
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(store.folder).rglob("*.parquet")
    }
    assert_tables_equal(
        flagging.flag_audit_log(spark, data_dir, store_dir=store.folder), first_run_df
    )
    assert first_run_df.count() == 3 and all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items()
    )
    assert (
        statuses(flagging.flag_status_update(spark, data_dir, store_dir=store.folder))
        == FLAGGED_STATUSES
    )


def test_status_is_consistent_with_audit_log(spark, store, flagged_book):
    assert statuses(flagged_book.read()) == FLAGGED_STATUSES
    assert find_audit_mismatches(
        flagged_book.read(), flagged_book.audit.read()
    ).isEmpty()
    assert ("Exception Review", 1) in sorted_rows(
        status_distribution(spark, store.folder)
    )


def test_later_update_permanently_overrides_flag(spark, store, flagged_book):
    changes_df = table(
        spark,
        "application_changes",
        [application_change(1, loan("A", status="Approved"), "UPDATE")],
    )
    merged_df = flagged_book.merge(changes_df)
    flagged_book.import_history(
        table(spark, "exception_logs", [exception_log("1", "B")])
    )
    assert not compact_store(spark, store.folder).isEmpty()
    assert statuses(flagged_book.read()) == [
        ("A", "Approved"),
        ("B", "Pending"),
        (None, "Pending"),
    ]
    assert_tables_equal(flagged_book.merge(changes_df), merged_df)


def test_replaying_change_feed_keeps_flags_and_ignores_stale_changes(spark, store):
    book = LoanBook(
        store,
        table(spark, "loan_applications", [loan("A", status="Declined"), loan("B")]),
    )
    changes = [
        application_change(5, loan("A"), "UPDATE"),
        application_change(6, loan("B"), "DELETE"),
    ]
    book.merge(table(spark, "application_changes", changes))
    book.carry_out(table(spark, "flag_requests", [flag_request(1, "A")]))
    stale_changes = [
        application_change(7, loan("A", status="Approved"), "UPDATE", EARLIER_TS),
        application_change(4, loan("B"), "UPDATE"),
    ]
    assert statuses(
        book.merge(table(spark, "application_changes", changes + stale_changes))
    ) == [("A", "Exception Review")]


def test_scan_summary_counts_each_insert_in_next_scan(spark, tmp_path):
    high_ltv_insert = application_change(
        1, loan(None, 900_050), at=datetime(2025, 3, 3, 9, 4, 59)
    )
    changes = [
        high_ltv_insert,
        high_ltv_insert,
        application_change(2, loan()),
        application_change(3, loan(amount=990_000), "UPDATE"),
    ]
    changes.append(
        application_change(
            4, loan(amount=990_000, status="Approved"), at=datetime(2025, 3, 3, 9, 5)
        )
    )
    assert sorted(
        sorted_rows(
            flagging.ltv_scan_summary(
                spark, write_tables(tmp_path, application_changes=changes)
            )
        )
    ) == [
        (
            datetime(2025, 3, 3, 9, 5),
            2,
            1,
            "LTV violation scan complete. Flagged 1 application(s).",
        ),
        (
            datetime(2025, 3, 3, 9, 10),
            1,
            0,
            "LTV violation scan complete. Flagged 0 application(s).",
        ),
    ]


def test_new_row_with_flagged_id_inherits_review_status(spark, flagged_book):
    flagged_book.settle()
    flagged_book.add(table(spark, "loan_applications", [loan("A", 1), loan("C", 1)]))
    assert statuses(flagged_book.read().filter("loan_amount = 1")) == [
        ("A", "Exception Review"),
        ("C", "Pending"),
    ]


def test_restricted_role_cannot_merge(spark, data_dir, store):
    with pytest.raises(PermissionError):
        flagging.merge_application_changes(
            spark, data_dir, store_dir=store.folder, role="LENDING_USER"
        )
    assert not Path(store.folder).exists()
