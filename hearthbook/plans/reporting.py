"""Portfolio risk reporting."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import reporting
from hearthbook.operators.rules import MAX_INCOME_MULTIPLE
from hearthbook.plans.inputs import read_loans_and_applicants, read_table


def portfolio_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exposure, loan-to-value, declines, credit score and exceptions by employment type and loan purpose."""
    exception_logs_df = read_table(spark, data_dir, "exception_logs")
    return reporting.risk_report(
        *read_loans_and_applicants(spark, data_dir), exception_logs_df
    )


def application_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged exceptions for each application."""
    loans_df = read_table(spark, data_dir, "loan_applications").select(
        "application_id", "applicant_id", "status"
    )
    return reporting.with_exception_count(
        loans_df, read_table(spark, data_dir, "exception_logs")
    )


def segment_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average credit score per employment type, as used in the risk report."""
    return reporting.average_credit_score_by_segment(
        read_table(spark, data_dir, "applicant_profiles")
    )


def exposure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loan book exposure with the risk report, breaking down the difference by data quality issue."""
    return reporting.build_exposure_bridge(*read_loans_and_applicants(spark, data_dir))


def applicant_exposure(
    spark: SparkSession, data_dir: str, *, income_multiple: int = MAX_INCOME_MULTIPLE
) -> DataFrame:
    """Sum each applicant's open loans and check the total against the income multiple limit."""
    return reporting.exposure_per_applicant(
        *read_loans_and_applicants(spark, data_dir), income_multiple
    )
