import pytest
from pyspark.sql import functions as F

from hearthbook.operators.quality import (
    APPLICANTS,
    LOANS,
    RowCheck,
    get_checks_by_name,
    count_violations,
)
from hearthbook.plans.quality import (
    dq_duplicate_applications,
    dq_failed_loans,
    dq_report,
)
from hearthbook.sources.schemas import LOAN_FIELDS
from hearthbook.sources.store import TableSpec
from tests.builders import applicant, loan
from tests.support import assert_tables_equal, sorted_rows, table, write_tables

APPLICANT_ROWS = [
    applicant(),
    applicant(None, score=299),
    applicant("APL-2", score=851, employment="payg"),
]
LOAN_ROWS = [
    loan("clean", 1_000_000),
    loan("no value", value=0),
    *[loan(None)] * 2,
    *[loan("copied")] * 3,
    loan("zero", 0),
    loan("a cent over", "1000000.01"),
    loan("both negative", -3, -2),
    loan("padded", status="Pending "),
    loan("orphan", owner="APL-9"),
]
EXPECTED_VIOLATION_COUNTS = {
    "null_application_id": 2,
    "duplicate_application_id": 1,
    "negative_loan_amount": 2,
    "ltv_out_of_range": 2,
    "invalid_status": 1,
    "orphan_applicant": 1,
    "invalid_credit_score": 2,
    "invalid_employment_type": 1,
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        loan_applications=LOAN_ROWS,
        applicant_profiles=APPLICANT_ROWS,
    )


def test_report_counts_violations_for_all_checks(spark, data_dir):
    assert (
        dict(sorted_rows(dq_report(spark, data_dir), "metric", "violations"))
        == EXPECTED_VIOLATION_COUNTS
    )


@pytest.mark.parametrize("name", EXPECTED_VIOLATION_COUNTS)
def test_each_check_runs_in_isolation(spark, data_dir, name):
    assert sorted_rows(
        dq_report(spark, data_dir, checks=[name]), "metric", "violations"
    ) == [(name, EXPECTED_VIOLATION_COUNTS[name])]


def test_supports_custom_checks(spark):
    check = RowCheck(APPLICANTS, "missing_id", lambda: F.col("applicant_id").isNull())
    counts_df = count_violations(
        {APPLICANTS: table(spark, APPLICANTS, APPLICANT_ROWS)}, [check]
    )
    assert sorted_rows(counts_df) == [(APPLICANTS, "missing_id", 1)]
    with pytest.raises(ValueError, match="unknown checks"):
        get_checks_by_name(["missing_id"])


def test_union_of_quarantined_and_clean_rows_equals_input(spark, data_dir, store):
    failed_df = dq_failed_loans(spark, data_dir, store_dir=store.folder)
    clean_df = store.table(TableSpec("clean_loans", LOAN_FIELDS)).read()
    assert sorted_rows(clean_df, "application_id") == [("clean",), ("no value",)]
    assert_tables_equal(
        clean_df.unionByName(failed_df.drop("failed_checks")),
        table(spark, LOANS, LOAN_ROWS),
    )


def test_distinguishes_exact_duplicates_from_conflicting_records(spark, tmp_path):
    loans = [loan("copied"), loan(None), loan("torn")] * 2 + [
        loan("torn", status="Approved", owner="APL-2"),
        loan(),
    ]
    assert sorted_rows(
        dq_duplicate_applications(
            spark, write_tables(tmp_path, loan_applications=loans)
        )
    ) == [
        ("copied", 2, 1, 1, ["Pending"]),
        ("torn", 3, 2, 2, ["Approved", "Pending"]),
    ]
