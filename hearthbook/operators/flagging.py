"""Flag applications for exception review, either on request or by the automatic loan-to-value (LTV) rule."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import (
    EXCEPTION_REVIEW,
    MAX_REASON_LENGTH,
    PENDING,
    PRIVILEGED_ROLES,
)
from hearthbook.functions.labels import stable_uuid
from hearthbook.functions.times import period_end
from hearthbook.operators.applications import with_ltv
from hearthbook.operators.scaling import (
    find_existing_keys,
    union_by_name,
    with_membership_flag,
)

AUTO_FLAG_LTV_LIMIT = 90
SCAN_INTERVAL = timedelta(minutes=5)

FLAGGED = "flagged"
DENIED = "denied"
NOT_FOUND = "not_found"
BAD_REASON = "bad_reason"

# Callers and the audit trail depend on the exact text of these message templates.
FLAGGED_MESSAGE = "Application %s successfully flagged for exception review. Reason: %s"
NOT_FOUND_MESSAGE = "Error: Application %s not found in LOAN_APPLICATIONS."
AUTO_FLAG_REASON = (
    "Auto-detected LTV violation: LTV ratio %s%% exceeds %d%% policy limit"
)
SCAN_MESSAGE = "LTV violation scan complete. Flagged %d application(s)."


def validate_flag_requests(
    requests: DataFrame,
    loans: DataFrame,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
) -> DataFrame:
    """Deduplicate and validate flag requests, adding the ``outcome`` and the ``message`` for the caller."""
    is_authorized = F.coalesce(
        F.col("caller_role").isin(*privileged_roles), F.lit(False)
    )
    outcome = (
        F.when(~is_authorized, DENIED)
        .when(~F.col("_in_book"), NOT_FOUND)
        .when(F.length("reason") <= MAX_REASON_LENGTH, FLAGGED)
        .otherwise(BAD_REASON)
    )
    display_id = F.coalesce("application_id", F.lit("None"))
    message = F.when(
        F.col("outcome") == FLAGGED,
        F.format_string(FLAGGED_MESSAGE, display_id, "reason"),
    )
    message = message.when(
        F.col("outcome") == NOT_FOUND, F.format_string(NOT_FOUND_MESSAGE, display_id)
    )
    return (
        with_membership_flag(
            requests.distinct(),
            find_existing_keys(loans, requests, "application_id"),
            "_in_book",
        )
        .withColumn("outcome", outcome)
        .withColumn("message", message)
        .drop("_in_book")
    )


def build_requested_flags(validated_requests: DataFrame) -> DataFrame:
    """Build one audit row for each successful flag request."""
    return validated_requests.filter(F.col("outcome") == FLAGGED).select(
        stable_uuid("flag-request", "request_id").alias("log_id"),
        "request_id",
        F.lit(None).cast("bigint").alias("change_id"),
        "application_id",
        F.col("reason").alias("flag_reason"),
        F.col("requested_at").alias("logged_at"),
    )


def to_audit_history(logs: DataFrame) -> DataFrame:
    """Add null ``request_id`` and ``change_id`` columns to historical audit rows, which record neither."""
    return logs.withColumns(
        {name: F.lit(None).cast("bigint") for name in ("request_id", "change_id")}
    )


def mark_in_review(loans: DataFrame, flags: DataFrame) -> DataFrame:
    """Set every loan whose id appears in ``flags`` to exception review, regardless of its current status."""
    marked = with_membership_flag(
        loans, flags.select("application_id").distinct(), "_flagged"
    )
    status = F.when(F.col("_flagged"), EXCEPTION_REVIEW).otherwise(F.col("status"))
    return marked.withColumn("status", status).drop("_flagged")


def violates_ltv(limit: int = AUTO_FLAG_LTV_LIMIT) -> Column:
    """Check the auto-flag rule. Unlike the compliance limits, it ignores purpose and covers only pending loans."""
    return (
        (F.col("status") == PENDING)
        & (F.col("property_value") > 0)
        & (F.col("ltv_ratio") > limit)
    )


def find_ltv_violations(
    loans: DataFrame, limit: int = AUTO_FLAG_LTV_LIMIT
) -> DataFrame:
    """Return loans that violate the auto-flag rule, with ``ltv_ratio`` and ``flag_reason``."""
    reason = F.format_string(
        AUTO_FLAG_REASON, F.col("ltv_ratio").cast("string"), F.lit(limit)
    )
    return with_ltv(loans).filter(violates_ltv(limit)).withColumn("flag_reason", reason)


def build_automatic_flags(inserts: DataFrame) -> DataFrame:
    """Build one audit row for each violating insert, timestamped at the end of its scan interval."""
    return find_ltv_violations(
        inserts.filter(F.col("application_id").isNotNull())
    ).select(
        stable_uuid("application-change", "change_id").alias("log_id"),
        F.lit(None).cast("bigint").alias("request_id"),
        "change_id",
        "application_id",
        "flag_reason",
        period_end("changed_at", SCAN_INTERVAL).alias("logged_at"),
    )


def with_scan_message(scans: DataFrame) -> DataFrame:
    """Add a ``message`` column that reports each scan's ``flagged_count``."""
    return scans.withColumn("message", F.format_string(SCAN_MESSAGE, "flagged_count"))


def build_scan_history(
    inserts: DataFrame, interval: timedelta = SCAN_INTERVAL
) -> DataFrame:
    """Count new applications and flag attempts for each scheduled scan that had new applications."""
    return with_scan_message(
        with_ltv(inserts)
        .groupBy(period_end("changed_at", interval).alias("scan_ts"))
        .agg(
            F.count("*").alias("new_applications"),
            F.count_if(violates_ltv()).alias("flagged_count"),
        )
    )


def review_queue(audit_rows: DataFrame) -> DataFrame:
    """Summarise requested flags per application: count, first and last timestamps, and latest reason."""
    return (
        audit_rows.filter(F.col("request_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.count("*").alias("flag_count"),
            F.min("logged_at").alias("first_flagged_at"),
            F.max("logged_at").alias("last_flagged_at"),
            F.max_by("flag_reason", F.struct("logged_at", "request_id")).alias(
                "last_reason"
            ),
        )
    )


def find_audit_mismatches(loans: DataFrame, logs: DataFrame) -> DataFrame:
    """Return applications whose status and audit trail disagree, using one aggregation over both tables."""
    combined = union_by_name(
        [
            loans.select(
                "application_id",
                (F.col("status") == EXCEPTION_REVIEW).alias("in_review"),
            ),
            logs.select("application_id", "logged_at", F.lit(True).alias("is_log")),
        ]
    )
    in_review = F.col("in_review")
    has_audit_row = F.col("exception_count") > 0
    finding = (
        F.when(in_review.isNull(), "unknown_application")
        .when(in_review & ~has_audit_row, "missing_audit")
        .when(~in_review & has_audit_row, "not_in_review")
    )
    return (
        combined.filter(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.bool_or("in_review").alias("in_review"),
            F.count("is_log").alias("exception_count"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .select(
            "application_id",
            finding.alias("finding"),
            "exception_count",
            "last_logged_at",
        )
        .filter(F.col("finding").isNotNull())
    )
