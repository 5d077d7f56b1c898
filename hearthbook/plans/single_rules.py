"""Jobs that run a single lending rule, access policy or quality check, for ad hoc use or independent scheduling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import USER_ROLE
from hearthbook.operators.applications import join_applicants, with_ltv
from hearthbook.operators.governance import apply_access_policy
from hearthbook.operators.quality import APPLICANTS, LOANS
from hearthbook.operators.rules import ALL_RULES, MEASURES, Rule, breaches_rule
from hearthbook.plans import quality
from hearthbook.plans.inputs import read_loans_and_applicants, read_table


def _evaluate_rule(
    spark: SparkSession, data_dir: str, rule_name: str, rules: Sequence[Rule]
) -> DataFrame:
    is_breach = breaches_rule(rule_name, rules).alias(f"{rule_name}_breach")
    loans_df, applicants_df = read_loans_and_applicants(spark, data_dir)
    applications_df = (
        with_ltv(loans_df)
        if rule_name == "ltv"
        else join_applicants(loans_df, applicants_df)
    )
    return applications_df.select(
        "application_id", "status", MEASURES[rule_name].column, is_breach
    )


def ltv_breach(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Check whether each loan's loan-to-value exceeds the limit for its purpose. Orphan loans are included."""
    return _evaluate_rule(spark, data_dir, "ltv", rules)


def dti_breach(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Check each loan-profile pair for debt-to-income above the limit. Orphan loans are excluded."""
    return _evaluate_rule(spark, data_dir, "dti", rules)


def credit_score_breach(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Check each loan-profile pair for a credit score below the minimum. Orphan loans are excluded."""
    return _evaluate_rule(spark, data_dir, "credit_score", rules)


def income_multiple_breach(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Check each loan-profile pair for a loan amount above the income multiple limit. Orphan loans are excluded."""
    return _evaluate_rule(spark, data_dir, "income_multiple", rules)


def _read_governed_columns(
    spark: SparkSession, data_dir: str, table: str, role: str | None, *columns: str
) -> DataFrame:
    return apply_access_policy(read_table(spark, data_dir, table), table, role).select(
        *columns
    )


def mask_full_name(
    spark: SparkSession, data_dir: str, *, role: str | None = USER_ROLE
) -> DataFrame:
    """Return each applicant's name, masked with a placeholder for unprivileged roles."""
    return _read_governed_columns(
        spark, data_dir, APPLICANTS, role, "applicant_id", "full_name"
    )


def mask_annual_income(
    spark: SparkSession, data_dir: str, *, role: str | None = USER_ROLE
) -> DataFrame:
    """Return each applicant's annual income, masked to null for unprivileged roles."""
    return _read_governed_columns(
        spark, data_dir, APPLICANTS, role, "applicant_id", "annual_income"
    )


def mask_credit_score(
    spark: SparkSession, data_dir: str, *, role: str | None = USER_ROLE
) -> DataFrame:
    """Return each applicant's credit score, bucketed into bands for unprivileged roles."""
    return _read_governed_columns(
        spark, data_dir, APPLICANTS, role, "applicant_id", "credit_score"
    )


def mask_monthly_debt(
    spark: SparkSession, data_dir: str, *, role: str | None = USER_ROLE
) -> DataFrame:
    """Return each applicant's monthly debt, masked to null for unprivileged roles."""
    return _read_governed_columns(
        spark, data_dir, APPLICANTS, role, "applicant_id", "monthly_debt_obligations"
    )


def row_access_filter(
    spark: SparkSession, data_dir: str, *, role: str | None = USER_ROLE
) -> DataFrame:
    """Return the applications visible to the role, with the two columns used by the row access policy."""
    return _read_governed_columns(
        spark, data_dir, LOANS, role, "application_id", "loan_purpose", "status"
    )


def dq_null_application_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with a null application ID."""
    return quality.dq_report(spark, data_dir, checks=["null_application_id"])


def dq_duplicate_application_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application IDs that occur more than once."""
    return quality.dq_report(spark, data_dir, checks=["duplicate_application_id"])


def dq_negative_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with a zero or negative amount."""
    return quality.dq_report(spark, data_dir, checks=["negative_loan_amount"])


def dq_ltv_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans whose amount exceeds the property value."""
    return quality.dq_report(spark, data_dir, checks=["ltv_out_of_range"])


def dq_invalid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with an invalid status."""
    return quality.dq_report(spark, data_dir, checks=["invalid_status"])


def dq_orphan_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with no matching applicant profile."""
    return quality.dq_report(spark, data_dir, checks=["orphan_applicant"])


def dq_invalid_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles with a credit score outside the range 300 to 850."""
    return quality.dq_report(spark, data_dir, checks=["invalid_credit_score"])


def dq_invalid_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles with an invalid employment type."""
    return quality.dq_report(spark, data_dir, checks=["invalid_employment_type"])
