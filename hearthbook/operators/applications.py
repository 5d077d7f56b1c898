"""Join loan applications to their applicants and apply the application change feed."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import LOAN_COLUMNS, OPEN_STATUSES
from hearthbook.functions.ratios import dti_ratio, ltv_ratio
from hearthbook.operators.scaling import latest_per_key, skew_aware_join, filter_by_keys

ASSESSMENT_COLUMNS = (
    "employment_type",
    "loan_purpose",
    "ltv_ratio",
    "dti_ratio",
    "credit_score",
)


def is_open() -> Column:
    """Return whether a loan is pending or approved."""
    return F.col("status").isin(*OPEN_STATUSES)


def with_ltv(loans: DataFrame) -> DataFrame:
    """Add ``ltv_ratio``."""
    return loans.withColumn("ltv_ratio", ltv_ratio())


def with_dti(applicants: DataFrame) -> DataFrame:
    """Add ``dti_ratio``."""
    return applicants.withColumn("dti_ratio", dti_ratio())


def join_applicants(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Join each loan to every profile of its applicant and add LTV and DTI. Unmatched loans are dropped.

    Uses a skew-aware join because a broker's house account can hold a large share of all loans.
    """
    return skew_aware_join(
        with_ltv(loans), with_dti(applicants), "applicant_id", lookup_repeats=True
    )


def join_distinct_applicants(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Like ``join_applicants``, for aggregations: profiles are deduplicated first and counted in ``copies``."""
    profile_columns = (
        "applicant_id",
        "employment_type",
        "annual_income",
        "credit_score",
        "monthly_debt_obligations",
    )
    profiles = applicants.groupBy(*profile_columns).agg(F.count("*").alias("copies"))
    return skew_aware_join(
        with_ltv(loans), with_dti(profiles), "applicant_id", lookup_repeats=True
    )


def filter_above_ltv(
    loans: DataFrame, applicants: DataFrame, limit: Decimal | int
) -> DataFrame:
    """Return loans whose rounded loan-to-value is strictly above ``limit``, joined to their applicants."""
    return join_applicants(loans.filter(ltv_ratio() > limit), applicants).select(
        "applicant_id",
        "full_name",
        "application_id",
        "loan_purpose",
        "status",
        "loan_amount",
        "property_value",
        "ltv_ratio",
    )


def look_up(
    loans: DataFrame, applicants: DataFrame, application_ids: DataFrame
) -> DataFrame:
    """Return the assessment columns for every ``application_id`` in ``application_ids``."""
    matched_loans = filter_by_keys(loans, application_ids, "application_id")
    return join_applicants(matched_loans, applicants).select(
        "application_id", "applicant_id", *ASSESSMENT_COLUMNS
    )


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return a change feed's inserts, including redelivered duplicates. Supports streaming DataFrames."""
    return changes.filter(F.col("change_type") == "INSERT").drop("change_type")


def inserts(changes: DataFrame) -> DataFrame:
    """Return a change feed's deduplicated inserts. Redeliveries are exact duplicates."""
    return filter_inserts(changes).distinct()


def _filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(
        F.col("application_id").isNotNull()
        & F.col("change_type").isin("INSERT", "UPDATE", "DELETE")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest insert, update or delete for each application."""
    return latest_per_key(
        _filter_valid_changes(changes), "application_id", "changed_at", "change_id"
    )


def merge_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to ``loans``. The latest change to an id replaces or deletes all of its rows."""
    unchanged = skew_aware_join(
        loans,
        _filter_valid_changes(changes).select("application_id").distinct(),
        "application_id",
        "left_anti",
    )
    upserts = get_latest_changes(changes).filter(F.col("change_type") != "DELETE")
    return unchanged.select(*LOAN_COLUMNS).unionByName(upserts.select(*LOAN_COLUMNS))
