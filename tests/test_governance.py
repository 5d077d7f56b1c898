import pytest

from hearthbook.operators.governance import apply_access_policy
from hearthbook.plans import compliance, governance, reporting
from hearthbook.plans.metrics import semantic_query
from hearthbook.plans.views import run_statement
from tests.builders import applicant, loan
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    sorted_rows,
    require_sample_dir,
    table,
)


def test_masking_buckets_credit_scores_and_is_idempotent(spark):
    bands = {
        579: 450,
        580: 625,
        669: 625,
        670: 700,
        739: 700,
        740: 770,
        800: 825,
        850: 825,
        851: 450,
        None: 450,
    }
    profiles_df = table(
        spark,
        "applicant_profiles",
        [applicant(str(score), score=score) for score in bands],
    )
    masked_df = apply_access_policy(profiles_df, "applicant_profiles", "LENDING_USER")
    assert set(sorted_rows(masked_df)) == {
        (str(score), "***MASKED***", None, band, "PAYG", None)
        for score, band in bands.items()
    }
    assert masked_df.dtypes == profiles_df.dtypes
    assert_tables_equal(
        apply_access_policy(masked_df, "applicant_profiles", "LENDING_USER"), masked_df
    )


@pytest.mark.parametrize(
    "role, visible",
    [
        ("LENDING_ADMIN", 3),
        ("ACCOUNTADMIN", 3),
        ("lending_admin", 1),
        ("ADMIN", 1),
        ("", 1),
        (None, 1),
    ],
)
def test_full_row_access_requires_exact_privileged_role_match(spark, role, visible):
    loans_df = table(
        spark,
        "loan_applications",
        [loan(), loan(status="Declined"), loan(purpose="Investment")],
    )
    assert apply_access_policy(loans_df, "loan_applications", role).count() == visible


def test_privileged_roles_are_configurable(spark):
    loans_df = table(spark, "loan_applications", [loan(status="Declined")])
    assert (
        apply_access_policy(
            loans_df, "loan_applications", "AUDITOR", ["AUDITOR"]
        ).count()
        == 1
    )
    assert (
        apply_access_policy(
            loans_df, "loan_applications", "LENDING_ADMIN", ["AUDITOR"]
        ).count()
        == 0
    )


def test_governed_views_do_not_leak_restricted_values_through_predicates(spark):
    profiles_df = governance.governed_applicant_profiles(
        spark, require_sample_dir("sf0.001")
    )
    governance.governed_loan_applications(spark, require_sample_dir("sf0.001"))
    query = """SELECT * FROM governed_loan_applications JOIN governed_applicant_profiles USING (applicant_id)
        WHERE annual_income > 0 OR status = 'Declined' OR full_name <> '***MASKED***'"""
    assert spark.sql(query).isEmpty()
    assert "annual_income" not in get_executed_plan(profiles_df).split("FileScan")[1]


def test_semantic_query_applies_access_policy_for_restricted_role(spark):
    request = {"metrics": ["mean salary"], "dimensions": ["purpose"], "filters": []}
    result_df = semantic_query(
        spark, require_sample_dir("sf0.001"), role="LENDING_USER", **request
    )
    assert sorted_rows(result_df) == [("Owner-Occupier", None)]


def test_run_statement_exposes_tables_and_breach_view_with_access_policy(spark):
    statement = """SELECT count(annual_income) > 0, (SELECT bool_or(dti_ratio > 40) FROM compliance_breaches)
        FROM applicant_profiles JOIN loan_applications USING (applicant_id)
        JOIN exception_logs USING (application_id)"""
    data_dir = require_sample_dir("sf0.01")
    assert sorted_rows(run_statement(spark, data_dir, statement=statement)) == [
        (False, None)
    ]
    assert sorted_rows(
        run_statement(spark, data_dir, statement=statement, role="ACCOUNTADMIN")
    ) == [(True, True)]
    assert not spark.sql("SELECT request_id FROM agent_errors").isEmpty()


@pytest.mark.parametrize(
    "governed, plain",
    [
        (governance.governed_compliance_breaches, compliance.compliance_breaches),
        (governance.governed_risk_report, reporting.portfolio_risk_report),
    ],
)
def test_privileged_role_gets_unrestricted_report(spark, governed, plain):
    data_dir = require_sample_dir("sf0.001")
    assert_tables_equal(
        governed(spark, data_dir, role="ACCOUNTADMIN"), plain(spark, data_dir)
    )
