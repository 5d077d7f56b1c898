"""Data quality jobs for the loan and applicant tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import quality
from hearthbook.operators.quality import APPLICANTS, LOANS
from hearthbook.plans.inputs import read_loans_and_applicants, read_table, read_tables
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store


def dq_report(
    spark: SparkSession, data_dir: str, *, checks: Sequence[str] = ()
) -> DataFrame:
    """Count violations for the named quality checks, or for all eight by default."""
    selected_checks = quality.get_checks_by_name(checks) if checks else quality.CHECKS
    return quality.count_violations(
        read_tables(spark, data_dir, LOANS, APPLICANTS), selected_checks
    )


def dq_failed_loans(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split loans into clean and quarantine tables, and return the quarantined rows with their failed checks."""
    store = Store(spark, store_dir)
    checked_df = materialize(
        quality.with_failed_checks(
            read_tables(spark, data_dir, LOANS, APPLICANTS), LOANS
        )
    )
    store.save_result(
        "clean_loans",
        checked_df.filter(~quality.has_failed_checks()).drop("failed_checks"),
    )
    return store.save_result(
        "quarantined_loans", checked_df.filter(quality.has_failed_checks())
    )


def dq_failed_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant rows that fail a check, with their open loan count and exposure."""
    return quality.find_invalid_applicants(*read_loans_and_applicants(spark, data_dir))


def dq_duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate application IDs, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_applications(read_table(spark, data_dir, LOANS))
