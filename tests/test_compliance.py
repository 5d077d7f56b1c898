from decimal import Decimal

import pytest

from hearthbook.operators.applications import join_applicants
from hearthbook.operators.compliance import assess, assess_with_rules_table, breach_view
from hearthbook.operators.flagging import find_ltv_violations
from hearthbook.operators.rules import ALL_RULES, RATIO_RULES, Rule
from hearthbook.plans.compliance import compliance_breaches, policy_assessment
from hearthbook.plans.single_rules import ltv_breach
from hearthbook.sources.literals import create_local_df
from tests.builders import AS_OF, applicant, loan
from tests.support import sorted_rows, require_sample_dir, table, write_tables


def flags(spark, loans, applicants=(applicant(),), rules=RATIO_RULES):
    tables = table(spark, "loan_applications", loans), table(
        spark, "applicant_profiles", applicants
    )
    return dict(
        sorted_rows(
            breach_view(*tables, AS_OF, rules), "application_id", "breach_flags"
        )
    )


def test_ltv_breach_requires_rounded_ratio_above_purpose_limit(spark):
    loans = [
        loan("home at 90.00", "900049.99"),
        loan("home at 90.01", 900_050),
        loan("investment at 80", 800_000, purpose="Investment"),
        loan("investment at 85", 850_000, purpose="Investment"),
        loan("other purpose", 990_000, purpose="investment"),
        loan("no value", value=0),
        loan("declined", 1_200_000, status="Declined"),
    ]
    assert flags(spark, loans) == {
        "home at 90.01": ["LTV_BREACH"],
        "investment at 85": ["LTV_BREACH"],
    }
    violations_df = find_ltv_violations(table(spark, "loan_applications", loans))
    assert sorted_rows(violations_df, "application_id", "flag_reason") == [
        (
            "home at 90.01",
            "Auto-detected LTV violation: LTV ratio 90.01% exceeds 90% policy limit",
        ),
        (
            "other purpose",
            "Auto-detected LTV violation: LTV ratio 99.00% exceeds 90% policy limit",
        ),
    ]


def test_credit_score_and_income_rules_are_opt_in(spark):
    applicants = [
        applicant("dti 40.00", debt=4000),
        applicant("dti 40.01", debt="4000.50"),
        applicant("payg 619", score=619),
        applicant("payg 620", score=620),
        applicant("self 679", score=679, employment="Self-Employed"),
        applicant("self 680", score=680, employment="Self-Employed"),
        applicant("other 300", score=300, employment="Contractor"),
        applicant("no income", income=0),
        applicant("all", income=10_000, score=500),
    ]
    loans = [loan(row["applicant_id"], owner=row["applicant_id"]) for row in applicants]
    assert flags(spark, loans, applicants) == {
        "dti 40.01": ["DTI_BREACH"],
        "all": ["DTI_BREACH"],
    }
    assert flags(spark, loans, applicants, ALL_RULES) == {
        "dti 40.01": ["DTI_BREACH"],
        "payg 619": ["CREDIT_SCORE_BREACH"],
        "self 679": ["CREDIT_SCORE_BREACH"],
        "no income": ["INCOME_MULTIPLE_BREACH"],
        "all": ["DTI_BREACH", "CREDIT_SCORE_BREACH", "INCOME_MULTIPLE_BREACH"],
    }


def test_assessment_returns_one_verdict_per_applicable_rule(spark):
    applications_df = join_applicants(
        table(spark, "loan_applications", [loan(amount=800_000, value=0)]),
        table(spark, "applicant_profiles", [applicant(employment="Contractor")]),
    )
    assert sorted_rows(
        assess(applications_df), "rule_name", "threshold", "verdict", "proposed_reason"
    ) == [
        ("dti", 40, "PASS", None),
        (
            "income_multiple",
            720_000,
            "FAIL",
            "Rule income_multiple failed: 800000.00 is above the limit 720000.00",
        ),
        ("ltv", 90, "UNKNOWN", None),
    ]


def test_large_rules_table_is_applied_by_segment(spark):
    schema = "rule_name string, limit decimal(18,2), doc_category string, employment_type string, loan_purpose string"
    rules = [
        ("ltv", Decimal(step) / 4, "LTV Limits", "PAYG", None) for step in range(300)
    ]
    rules += [
        ("dti", Decimal(5), "", None, "Investment"),
        ("income_multiple", Decimal(4), "", None, None),
    ]
    tables = table(spark, "loan_applications", [loan()]), table(
        spark, "applicant_profiles", [applicant()]
    )
    assessed_df = assess_with_rules_table(
        join_applicants(*tables), create_local_df(spark, rules, schema)
    )
    assert sorted_rows(assessed_df.groupBy("rule_name", "verdict").count()) == [
        ("income_multiple", "FAIL", 1),
        ("ltv", "FAIL", 200),
        ("ltv", "PASS", 100),
    ]


def test_assessment_by_id_applies_role_row_filter_and_masking(spark, tmp_path):
    loans = [loan("home"), loan("hidden", purpose="Investment"), loan("other")]
    data_dir = write_tables(
        tmp_path, loan_applications=loans, applicant_profiles=[applicant(score=600)]
    )
    assessed_df = policy_assessment(
        spark, data_dir, application_ids=["home", "hidden"], role="LENDING_USER"
    )
    assert sorted_rows(
        assessed_df, "application_id", "rule_name", "observed", "verdict"
    ) == [
        ("home", "credit_score", 625, "PASS"),
        ("home", "dti", None, "UNKNOWN"),
        ("home", "income_multiple", 500_000, "UNKNOWN"),
        ("home", "ltv", 50, "PASS"),
    ]


def test_ltv_breach_returns_one_row_per_loan_with_missing_or_duplicate_profiles(
    spark, tmp_path
):
    loans = [loan("orphan", 950_000, owner="unknown"), loan("twice known")]
    data_dir = write_tables(
        tmp_path, loan_applications=loans, applicant_profiles=[applicant()] * 2
    )
    actual = sorted_rows(ltv_breach(spark, data_dir), "application_id", "ltv_breach")
    assert actual == [("orphan", True), ("twice known", False)]


def test_accepts_custom_rules_and_rejects_unknown_rule_names(spark):
    rules = [Rule("ltv", Decimal("49.99"), "LTV Limits", "PAYG")]
    assert flags(spark, [loan("half"), loan("less", 499_900)], rules=rules) == {
        "half": ["LTV_BREACH"]
    }
    with pytest.raises(ValueError, match="unknown rule"):
        Rule("age", 18, "Other")


def test_breaches_are_registered_as_view(spark):
    breaches_df = compliance_breaches(spark, require_sample_dir("sf0.001"))
    assert (
        spark.sql("SELECT count(*) FROM compliance_breaches").first()[0]
        == breaches_df.count()
        > 0
    )
