"""Queries against the semantic model of loans and applicants."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import ADMIN_ROLE, OPEN_STATUSES
from hearthbook.operators import applications, reporting
from hearthbook.operators.governance import apply_access_policy
from hearthbook.operators.lending_model import LENDING_MODEL, load_model
from hearthbook.operators.semantic import Filter, answer
from hearthbook.plans.inputs import read_loans_and_applicants, read_table, read_tables
from hearthbook.sources.literals import create_local_df


def semantic_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = tuple(metric.name for metric in LENDING_MODEL.metrics),
    dimensions: Sequence[str] = ("employment_type", "loan_purpose"),
    filters: Sequence[Filter] = (Filter("status", "in", OPEN_STATUSES),),
    role: str | None = ADMIN_ROLE,
    model_file: str | None = None,
) -> DataFrame:
    """Aggregate metrics by dimensions. Defaults to all eight for open applications, by employment type and purpose."""
    model = load_model(model_file)
    tables = {
        name: apply_access_policy(read_table(spark, data_dir, name), name, role)
        for name in model.table_keys
    }
    return answer(model, tables, metrics, dimensions, filters)


def semantic_synonym_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("average FICO", "Mean Salary", "TOTAL LENDING"),
    dimensions: Sequence[str] = ("job type", "loan status"),
) -> DataFrame:
    """Run an unfiltered query that uses business synonyms instead of column names."""
    return semantic_query(
        spark, data_dir, metrics=metrics, dimensions=dimensions, filters=()
    )


def _query_single_table_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str], dimension: str
) -> DataFrame:
    tables = read_tables(spark, data_dir, LENDING_MODEL.field(dimension).table)
    return answer(LENDING_MODEL, tables, metrics, [dimension])


def applicant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant count, mean credit score and mean income per employment type, including applicants with no loans."""
    metrics = ("applicant_count", "avg_credit_score", "avg_annual_income")
    return _query_single_table_metrics(spark, data_dir, metrics, "employment_type")


def loan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report application and pending counts, total and mean amount, and mean loan-to-value per loan purpose."""
    metrics = (
        "application_count",
        "pending_count",
        "total_loan_amount",
        "avg_loan_amount",
        "avg_ltv_ratio",
    )
    return _query_single_table_metrics(spark, data_dir, metrics, "loan_purpose")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applications per status, for the status chart."""
    return _query_single_table_metrics(spark, data_dir, ["application_count"], "status")


def loan_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applications and applicants per purpose and status, for dashboards."""
    return reporting.estimate_distinct_counts(
        read_table(spark, data_dir, "loan_applications")
    )


def ltv_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loan with its loan-to-value ratio, including loans with no matching applicant."""
    return applications.with_ltv(read_table(spark, data_dir, "loan_applications"))


def dti_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every applicant with their debt-to-income ratio, including those with no applications."""
    applicants = applications.with_dti(
        read_table(spark, data_dir, "applicant_profiles")
    )
    return applicants.select(
        "applicant_id", "annual_income", "monthly_debt_obligations", "dti_ratio"
    )


def loan_applicant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join applications to applicant profiles, dropping loans with no matching profile."""
    return applications.join_applicants(*read_loans_and_applicants(spark, data_dir))


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every application with its LTV and DTI ratios and the amounts they are computed from."""
    fields = (
        "application_id",
        "applicant_id",
        "loan_purpose",
        "status",
        "employment_type",
        "loan_amount",
        "property_value",
        "annual_income",
        "monthly_debt_obligations",
        "ltv_ratio",
        "dti_ratio",
    )
    return semantic_query(spark, data_dir, metrics=(), dimensions=fields, filters=())


def high_ltv_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    above: Decimal = Decimal(80),
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """List applicants and their applications whose loan-to-value exceeds ``above`` (80% by default)."""
    return applications.filter_above_ltv(
        *read_loans_and_applicants(spark, data_dir, role), above
    )


def application_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    application_ids: Sequence[str] = (),
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Look up the five assessment fields for ``application_ids``, or by default for all applications with a flag request."""
    if application_ids:
        lookup_keys = create_local_df(
            spark,
            ([application_id] for application_id in application_ids),
            "application_id string",
        )
    else:
        lookup_keys = read_table(spark, data_dir, "flag_requests")
    return applications.look_up(
        *read_loans_and_applicants(spark, data_dir, role, application_ids), lookup_keys
    )
