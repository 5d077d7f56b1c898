"""Portfolio reports. Join inputs are pre-aggregated to one row per key wherever possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import DECLINED, STATUSES
from hearthbook.functions.ratios import EXPOSURE_TYPE, total_exposure, mean, safe_divide
from hearthbook.operators.applications import is_open, with_ltv
from hearthbook.operators.compliance import SEGMENT_COLUMNS
from hearthbook.operators.scaling import skew_aware_join, uncoalesced_join

# 2**14 registers give a standard error of 0.8% in a 16 kB HyperLogLog sketch.
SKETCH_PRECISION_BITS = 14


def count_exceptions(audit_logs: DataFrame) -> DataFrame:
    """Count the audit log rows for each flagged application."""
    return audit_logs.groupBy("application_id").agg(
        F.count("*").alias("exception_count")
    )


def with_exception_count(loans: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """Add ``exception_count`` to every loan, or null if the loan was never flagged."""
    return skew_aware_join(
        loans, count_exceptions(audit_logs), "application_id", "left"
    )


def average_credit_score_by_segment(applicants: DataFrame) -> DataFrame:
    """Return the mean credit score per employment type, including applicants without a loan."""
    return applicants.groupBy("employment_type").agg(
        mean("credit_score").alias("avg_credit_score")
    )


def risk_report(
    loans: DataFrame, applicants: DataFrame, audit_logs: DataFrame
) -> DataFrame:
    """Report exposure, loan-to-value, declines, credit score and exceptions per segment, highest decline ratio first.

    A loan counts once for every profile row of its applicant. Profile rows are pre-aggregated into
    a count that is used as a weight, so duplicate profiles do not fan out the join.

    Amounts and ratios are summed per segment right after the loan-profile join. Only IDs and
    weights are shuffled further, for the distinct count and the join to exception counts.
    """
    profile_weights = applicants.groupBy("applicant_id", "employment_type").agg(
        F.count("*").alias("weight")
    )
    status = F.col("status")
    weight = F.col("weight")
    ltv = F.col("ltv_ratio")
    reportable_loans = with_ltv(loans.filter(status.isin(*STATUSES))).withColumn(
        "is_declined", status == DECLINED
    )

    def subtotal(value: Column) -> Column:
        return F.sum(F.when(F.grouping("application_id") == 1, value))

    # Subtotal rows have a null ID and application rows have null amounts, so nothing is double counted.
    subtotals_and_applications = (
        skew_aware_join(reportable_loans, profile_weights, "applicant_id")
        .groupingSets(
            [[*SEGMENT_COLUMNS, "is_declined"], [*SEGMENT_COLUMNS, "application_id"]],
            *SEGMENT_COLUMNS,
            "is_declined",
            "application_id",
        )
        .agg(
            F.sum(weight).alias("weight"),
            subtotal(F.col("loan_amount") * weight).alias("amount"),
            subtotal(ltv * weight).alias("ltv_total"),
            subtotal(F.when(ltv.isNotNull(), weight)).alias("ltv_weight"),
        )
    )
    segment_metrics = (
        uncoalesced_join(
            subtotals_and_applications,
            count_exceptions(audit_logs),
            "application_id",
            "left",
        )
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("application_id").alias("total_applications"),
            total_exposure("amount").alias("total_exposure"),
            safe_divide(F.sum("ltv_total"), F.sum("ltv_weight")).alias("avg_ltv_ratio"),
            total_exposure(F.when(F.col("is_declined"), F.col("amount"))).alias(
                "declined_exposure"
            ),
            F.sum(F.col("exception_count") * weight).alias("total_exceptions"),
        )
    )
    return (
        segment_metrics.join(
            average_credit_score_by_segment(applicants), "employment_type", "left"
        )
        .select(
            *SEGMENT_COLUMNS,
            "total_applications",
            "total_exposure",
            "avg_ltv_ratio",
            "declined_exposure",
            safe_divide(
                100 * F.col("declined_exposure"), F.col("total_exposure")
            ).alias("decline_ratio_pct"),
            "avg_credit_score",
            "total_exceptions",
        )
        .orderBy(F.desc_nulls_last("decline_ratio_pct"), *SEGMENT_COLUMNS)
    )


def build_exposure_bridge(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Reconcile the loan book's total exposure to the exposure in the risk report, per loan purpose."""
    amount = F.col("loan_amount")
    has_valid_status = F.col("status").isin(*STATUSES)
    applicant_totals = loans.groupBy("applicant_id", "loan_purpose").agg(
        total_exposure(F.when(has_valid_status, amount)).alias("reportable"),
        total_exposure(F.when(~has_valid_status, amount)).alias("invalid"),
    )
    profile_counts = applicants.groupBy("applicant_id").agg(
        F.count("*").alias("profiles")
    )
    reportable_amount = F.col("reportable")
    profile_count = F.col("profiles")
    return (
        applicant_totals.join(profile_counts, "applicant_id", "left")
        .groupBy("loan_purpose")
        .agg(
            total_exposure(reportable_amount + F.col("invalid")).alias("book_exposure"),
            total_exposure("invalid").alias("invalid_status_exposure"),
            total_exposure(F.when(profile_count.isNull(), reportable_amount)).alias(
                "orphan_exposure"
            ),
            total_exposure(reportable_amount * (profile_count - 1)).alias(
                "double_counted_exposure"
            ),
            total_exposure(reportable_amount * profile_count).alias(
                "reported_exposure"
            ),
        )
    )


def exposure_per_applicant(
    loans: DataFrame, applicants: DataFrame, income_multiple: int
) -> DataFrame:
    """Return each applicant profile with its open loan total and whether that total exceeds the income multiple."""
    open_loan_totals = (
        with_ltv(loans.filter(is_open()))
        .groupBy("applicant_id")
        .agg(
            F.count_distinct("application_id").alias("application_count"),
            total_exposure().alias("total_loan_amount"),
            mean("ltv_ratio").alias("avg_ltv_ratio"),
        )
    )
    exceeds_multiple = F.col("total_loan_amount") > income_multiple * F.col(
        "annual_income"
    )
    incomes = applicants.select("applicant_id", "annual_income")
    return skew_aware_join(incomes, open_loan_totals, "applicant_id", "left").select(
        "applicant_id",
        "annual_income",
        F.coalesce("application_count", F.lit(0)).alias("application_count"),
        F.coalesce("total_loan_amount", F.lit(0))
        .cast(EXPOSURE_TYPE)
        .alias("total_loan_amount"),
        "avg_ltv_ratio",
        F.coalesce(exceeds_multiple, F.lit(False)).alias("over_income_multiple"),
    )


def estimate_distinct_counts(loans: DataFrame) -> DataFrame:
    """Return exact row counts and loan totals, plus approximate distinct ID counts, per purpose and status.

    Only HyperLogLog sketches are shuffled, whereas exact distinct counts would shuffle every ID.
    """

    def estimate_distinct(column_name: str):
        hashed = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_PRECISION_BITS))

    return loans.groupBy("loan_purpose", "status").agg(
        F.count("*").alias("loan_rows"),
        total_exposure().alias("total_loan_amount"),
        estimate_distinct("application_id").alias("application_count"),
        estimate_distinct("applicant_id").alias("applicant_count"),
    )
