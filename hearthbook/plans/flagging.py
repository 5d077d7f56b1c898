"""Loan book update jobs: flag requests, automatic LTV violation detection and change feed merges."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import ADMIN_ROLE
from hearthbook.operators import flagging
from hearthbook.operators.applications import inserts
from hearthbook.operators.governance import require_write_access
from hearthbook.operators.loan_book import LoanBook
from hearthbook.plans.inputs import read_table
from hearthbook.sources.store import Store

_ANSWER = ("request_id", "application_id", "outcome", "message")


def _open_loan_book(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> LoanBook:
    return LoanBook(
        Store(spark, store_dir), read_table(spark, data_dir, "loan_applications")
    )


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the flag requests and return their outcomes without writing anything."""
    requests = read_table(spark, data_dir, "flag_requests")
    loans = read_table(spark, data_dir, "loan_applications")
    return flagging.validate_flag_requests(requests, loans).select(*_ANSWER)


def flag_applications(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply the flag requests: write audit rows and statuses, and return each request's outcome.

    Each request is authorized against its caller's role. Replaying requests is idempotent, and a loan
    book that is already stored is not rewritten.
    """
    loan_book = _open_loan_book(spark, data_dir, store_dir)
    outcomes = loan_book.carry_out(read_table(spark, data_dir, "flag_requests"))
    loan_book.open()
    return outcomes.select(*_ANSWER)


def flag_status_update(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Apply the flag requests and return the updated loan table."""
    loan_book = _open_loan_book(spark, data_dir, store_dir)
    loan_book.carry_out(read_table(spark, data_dir, "flag_requests"))
    return loan_book.settle()


def flag_audit_log(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append an audit row for each successful flag request and return the full audit log."""
    loan_book = _open_loan_book(spark, data_dir, store_dir)
    loan_book.import_history(read_table(spark, data_dir, "exception_logs"))
    loan_book.carry_out(read_table(spark, data_dir, "flag_requests"))
    return loan_book.audit.read().drop("change_id")


def detect_ltv_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan-to-value violations in the existing loan book, to cover loans that predate the stream."""
    violations = flagging.find_ltv_violations(
        read_table(spark, data_dir, "loan_applications")
    )
    return violations.select("application_id", "ltv_ratio", "flag_reason")


def ltv_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the run history of the five-minute violation scan from the change feed."""
    return flagging.build_scan_history(
        inserts(read_table(spark, data_dir, "application_changes"))
    )


def merge_application_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    role: str | None = ADMIN_ROLE
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored loan book, and return the result."""
    require_write_access(role)
    return _open_loan_book(spark, data_dir, store_dir).merge(
        read_table(spark, data_dir, "application_changes")
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications whose status is inconsistent with the audit log."""
    loans = read_table(spark, data_dir, "loan_applications")
    exception_logs = read_table(spark, data_dir, "exception_logs")
    return flagging.find_audit_mismatches(loans, exception_logs)
