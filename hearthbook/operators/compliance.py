"""Compliance checks of loan applications against lending limits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.labels import any_of, matching_condition_names
from hearthbook.functions.ratios import RATIO_TYPE, total_exposure, safe_divide
from hearthbook.functions.times import time_literal
from hearthbook.operators.applications import (
    is_open,
    join_applicants,
    join_distinct_applicants,
)
from hearthbook.operators.flagging import violates_ltv
from hearthbook.operators.rules import (
    ALL_RULES,
    RATIO_RULES,
    Rule,
    breach_conditions,
    is_minimum,
    observed_value,
    effective_threshold,
)
from hearthbook.operators.scaling import skew_aware_join

SEGMENT_COLUMNS = ("employment_type", "loan_purpose")
PASS, FAIL, UNKNOWN = "PASS", "FAIL", "UNKNOWN"


def find_breaching_applications(
    loans: DataFrame, applicants: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return open applications that breach a rule, with all their columns plus ``breach_flags``."""
    conditions = breach_conditions(rules)
    return (
        join_applicants(loans.filter(is_open()), applicants)
        .filter(any_of(conditions.values()))
        .withColumn("breach_flags", matching_condition_names(conditions))
    )


def breach_view(
    loans: DataFrame,
    applicants: DataFrame,
    as_of: datetime,
    rules: Sequence[Rule] = RATIO_RULES,
) -> DataFrame:
    """Build the compliance team's view of open applications that breach a limit."""
    return find_breaching_applications(loans, applicants, rules).select(
        "application_id",
        "applicant_id",
        "full_name",
        "loan_amount",
        "property_value",
        "loan_purpose",
        "status",
        "ltv_ratio",
        "dti_ratio",
        "credit_score",
        "employment_type",
        "breach_flags",
        time_literal(as_of).alias("flagged_at"),
    )


def breach_exposure(
    loans: DataFrame, applicants: DataFrame, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Aggregate breach counts and open exposure per segment and flag, with the segment's total exposure.

    Flags are kept as columns through both aggregations and unpivoted last, so the loans are joined
    once and never fanned out by the number of flags.
    """
    conditions = breach_conditions(rules)
    amount = F.col("loan_amount") * F.col("copies")
    per_application = (
        join_distinct_applicants(loans.filter(is_open()), applicants)
        .groupBy(*SEGMENT_COLUMNS, "application_id")
        .agg(
            F.sum(amount).alias("loan_amount"),
            *(
                F.sum(F.when(condition, amount)).alias(flag)
                for flag, condition in conditions.items()
            ),
        )
    )

    def aggregate_flag(flag: str) -> Column:
        return F.struct(
            F.lit(flag).alias("breach_flag"),
            F.count(F.when(F.col(flag).isNotNull(), F.col("application_id"))).alias(
                "breach_applications"
            ),
            total_exposure(flag).alias("breach_exposure"),
            (F.count(flag) > 0).alias("occurs"),
        )

    return (
        per_application.groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.array(*map(aggregate_flag, conditions)).alias("flags"),
            total_exposure().alias("segment_exposure"),
        )
        .select(*SEGMENT_COLUMNS, F.inline("flags"), "segment_exposure")
        .filter("occurs")
        .drop("occurs")
        .withColumn(
            "breach_share_pct",
            safe_divide(100 * F.col("breach_exposure"), F.col("segment_exposure")),
        )
    )


def find_unflagged_breaches(
    loans: DataFrame,
    applicants: DataFrame,
    logs: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Return breaching applications with no audit row, and whether the auto-flag rule would detect them."""
    conditions = breach_conditions(rules)
    return (
        join_distinct_applicants(
            loans.filter(is_open() & F.col("application_id").isNotNull()), applicants
        )
        .filter(any_of(conditions.values()))
        .groupBy("application_id")
        .agg(
            matching_condition_names(
                {flag: F.bool_or(condition) for flag, condition in conditions.items()}
            ).alias("breach_flags"),
            F.max("loan_amount").alias("loan_amount"),
            F.bool_or(violates_ltv()).alias("auto_detectable"),
        )
        .join(logs.select("application_id").distinct(), "application_id", "left_anti")
    )


def verdict(rule: Rule) -> Column:
    """Evaluate one rule for an application as PASS, FAIL or UNKNOWN."""
    exceeded = rule.is_exceeded()
    return F.when(exceeded, FAIL).when(~exceeded, PASS).otherwise(UNKNOWN)


def rule_verdict(observed: Column, threshold: Column) -> Column:
    """Evaluate ``observed`` against ``threshold`` under the row's rule as PASS, FAIL or UNKNOWN."""
    exceeded = F.when(is_minimum(), observed < threshold).otherwise(
        observed > threshold
    )
    return F.when(exceeded, FAIL).when(~exceeded, PASS).otherwise(UNKNOWN)


def failure_reason() -> Column:
    """Return the flag reason for a failed check, or null for any other verdict."""
    direction = F.when(
        F.col("observed") < F.col("threshold"), "below the minimum"
    ).otherwise("above the limit")
    reason = F.concat_ws(
        " ",
        F.lit("Rule"),
        "rule_name",
        F.lit("failed:"),
        "observed",
        F.lit("is"),
        direction,
        "threshold",
    )
    return F.when(F.col("verdict") == FAIL, reason)


def assess(applications: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Return one row per application and applicable rule, with its verdict and a proposed flag reason.

    ``applications`` is the output of ``join_applicants``; its columns are preserved.
    """
    if not rules:
        raise ValueError("an assessment needs at least one rule")
    checks = [
        F.struct(
            rule.applies().alias("applies"),
            F.lit(rule.rule_name).alias("rule_name"),
            F.lit(rule.limit).cast(RATIO_TYPE).alias("limit"),
            rule.observed().cast(RATIO_TYPE).alias("observed"),
            rule.threshold().cast(RATIO_TYPE).alias("threshold"),
            verdict(rule).alias("verdict"),
            F.lit(rule.doc_category).alias("doc_category"),
        )
        for rule in rules
    ]
    assessed = (
        applications.select("*", F.inline(F.array(*checks)))
        .filter("applies")
        .drop("applies")
    )
    return assessed.withColumn("proposed_reason", failure_reason())


def assess_with_rules_table(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Like ``assess``, but join on segment to a rules table of any size with the ``Rule`` fields as columns."""

    def scope_key(employment_type: Column, loan_purpose: Column) -> Column:
        return F.struct(employment_type, loan_purpose).cast(
            "struct<employment: string, purpose: string>"
        )

    employment, purpose = map(F.col, SEGMENT_COLUMNS)
    candidate_keys = [
        scope_key(emp_key, purpose_key)
        for emp_key in (employment, F.lit(None))
        for purpose_key in (purpose, F.lit(None))
    ]
    keyed_rules = rules.select(
        scope_key(employment, purpose).alias("scope"),
        "rule_name",
        "limit",
        "doc_category",
    ).distinct()
    keyed_applications = applications.withColumn(
        "scope", F.explode(F.array_distinct(F.array(*candidate_keys)))
    )
    checks = skew_aware_join(keyed_applications, keyed_rules, "scope")
    observed = observed_value()
    threshold = effective_threshold(F.col("limit"))
    result_columns = {
        "observed": observed,
        "threshold": threshold.cast(RATIO_TYPE),
        "verdict": rule_verdict(observed, threshold),
    }
    return (
        checks.drop("scope")
        .withColumns(result_columns)
        .withColumn("proposed_reason", failure_reason())
    )
