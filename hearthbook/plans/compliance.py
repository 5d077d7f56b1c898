"""Jobs that check applications for compliance with the lending limits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import ADMIN_ROLE, DEFAULT_AS_OF
from hearthbook.operators import compliance
from hearthbook.operators.applications import join_applicants
from hearthbook.operators.rules import ALL_RULES, RATIO_RULES, Rule
from hearthbook.plans.inputs import read_loans_and_applicants, read_table


def compliance_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Sequence[Rule] = RATIO_RULES,
    view: str = "compliance_breaches",
) -> DataFrame:
    """List open applications above the loan-to-value or debt-to-income limit, and register them as a temp view."""
    breaches = compliance.breach_view(
        *read_loans_and_applicants(spark, data_dir), as_of, rules
    )
    breaches.createOrReplaceTempView(view)
    return breaches


def compliance_breaches_all_rules(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List open applications that breach any limit, including minimum credit score and income multiple."""
    return compliance_breaches(
        spark,
        data_dir,
        as_of=as_of,
        rules=ALL_RULES,
        view="compliance_breaches_all_rules",
    )


def policy_assessment(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] = ALL_RULES,
    rule_table: str | None = None,
    application_ids: Sequence[str] = (),
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Evaluate the given applications (all by default) against each applicable rule, and propose flag reasons.

    ``rule_table`` is the path of a Parquet table of rules to use instead of ``rules``. Nothing is written.
    """
    applications = join_applicants(
        *read_loans_and_applicants(spark, data_dir, role, application_ids)
    )
    if rule_table:
        assessments = compliance.assess_with_rules_table(
            applications, spark.read.parquet(rule_table)
        )
    else:
        assessments = compliance.assess(applications, rules)
    return assessments.select(
        "application_id",
        "applicant_id",
        "rule_name",
        "observed",
        "threshold",
        "verdict",
        "doc_category",
        "proposed_reason",
    )


def breach_exposure_by_segment(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Aggregate the open loan exposure in breach of each limit, by employment type and loan purpose."""
    return compliance.breach_exposure(
        *read_loans_and_applicants(spark, data_dir), rules
    )


def unflagged_breaches(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Build the assessors' worklist of applications that breach a limit but have not been flagged."""
    exception_logs = read_table(spark, data_dir, "exception_logs")
    return compliance.find_unflagged_breaches(
        *read_loans_and_applicants(spark, data_dir), exception_logs, rules
    )
