"""Tests for the assessment assistant jobs. All policy text is synthetic."""

from hearthbook.plans.assistant import (
    assessment_narratives,
    evaluate_applications,
    policy_limit_drift,
)
from hearthbook.plans.compliance_sql import with_breach_flags
from hearthbook.plans.documents import policy_rule_extraction
from hearthbook.plans.shared_sql import LOANS_WITH_APPLICANTS
from tests.builders import applicant, loan, revision
from tests.support import sorted_rows, run_sql, require_sample_dir, write_tables

LTV_TEXT = (
    "Valuations are kept on file. Section 4.2: the LTV must not exceed 80% for investment loans and 90%\n"
    "for owner-occupiers (see clause 7)."
)
DTI_TEXT = "DTI may not exceed 40%. Loans are limited to 6 times income."
LIBRARY = [
    revision(1, "ltv.pdf", LTV_TEXT, "Valuation Guide", "LTV Limits"),
    revision(
        2,
        "ltv-summary.pdf",
        "For investors the maximum loan-to-value ratio is 80 per cent.",
        None,
        "LTV Limits",
    ),
    revision(
        3, "ltv-draft.pdf", "LTV is capped at 85% for investors.", None, "LTV Limits"
    ),
    revision(4, "dti.pdf", "DTI may not exceed 55%.", "Debt Guide", "DTI Thresholds"),
    revision(5, "dti.pdf", DTI_TEXT, "Debt Guide", "DTI Thresholds"),
    revision(
        6,
        "score.pdf",
        "PAYG applicants need a credit score of at least 620. The self-employed need a minimum score of 680.",
        "Score Guide",
        "Credit Score Rules",
    ),
    revision(
        7,
        "other.pdf",
        "No credit score older than 12 weeks is above doubt. Where the rent moves by more than 9%, review the LTV. "
        "The LTV limit was reviewed in 2024. Where the DTI threshold moves by more than 7.5%, tell the office.",
    ),
    revision(8, "empty.pdf"),
]


def test_extracts_default_rules_from_policy_text(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, policy_documents=LIBRARY[:3], policy_manuals=LIBRARY[3:]
    )
    columns = (
        "doc_filename",
        "rule_name",
        "employment_type",
        "loan_purpose",
        "limit_value",
    )
    assert sorted_rows(policy_rule_extraction(spark, data_dir), *columns) == [
        ("dti.pdf", "dti", "Any", "Any", 40),
        ("dti.pdf", "income_multiple", "Any", "Any", 6),
        ("ltv-draft.pdf", "ltv", "Any", "Investment", 85),
        ("ltv-summary.pdf", "ltv", "Any", "Investment", 80),
        ("ltv.pdf", "ltv", "Any", "Investment", 80),
        ("ltv.pdf", "ltv", "Any", "Owner-Occupier", 90),
        ("score.pdf", "credit_score", "PAYG", "Any", 620),
        ("score.pdf", "credit_score", "Self-Employed", "Any", 680),
    ]


def test_narrative_reports_values_and_quotes_breached_policy(spark, tmp_path):
    loans = [
        loan("high", 475_000, 500_000),
        loan("fine"),
        loan(None, value=0),
        loan("done", status="Approved"),
    ]
    policy_docs = [LIBRARY[0], LIBRARY[4]]
    data_dir = write_tables(
        tmp_path,
        loan_applications=loans,
        applicant_profiles=[applicant()],
        policy_documents=policy_docs,
    )
    rows_by_id = {
        row.application_id: row
        for row in assessment_narratives(spark, data_dir).collect()
    }

    assert {
        application_id: row.recommendation for application_id, row in rows_by_id.items()
    } == {
        "high": "refer for exception review",
        "fine": "proceed",
        None: "assess by hand",
    }
    high_ltv = rows_by_id["high"]
    assert high_ltv.failed_rules == ["ltv"] and high_ltv.cited_documents == [
        "ltv.pdf",
        "dti.pdf",
    ]
    assert (
        "ratio of 95.00 exceeds the limit of 90 [LTV Limits, Valuation Guide]."
        in high_ltv.narrative
    )
    assert (
        'The policy says: "Section 4.2: the LTV must not exceed 80%'
        in high_ltv.narrative
    )
    assert (
        "The credit score of 700 meets the minimum of 620 [Credit Score Rules, standing limit]."
        in high_ltv.narrative
    )
    assert (
        "cannot be worked out" in rows_by_id[None].narrative
        and "policy says" not in rows_by_id["fine"].narrative
    )


def test_narratives_match_compliance_view_on_sample_data(spark):
    data_dir = require_sample_dir("sf0.001")
    pending_sql = f"SELECT application_id, breach_flags FROM {with_breach_flags(LOANS_WITH_APPLICANTS)} WHERE status = 'Pending'"
    actual_df = assessment_narratives(spark, data_dir).selectExpr(
        "application_id", "transform(failed_rules, name -> upper(name) || '_BREACH')"
    )
    assert sorted_rows(actual_df) == sorted_rows(run_sql(pending_sql, data_dir))


def test_document_without_limit_is_listed_as_related_not_cited(spark, tmp_path):
    policy_docs = [
        revision(
            1,
            "gearing.pdf",
            "Where the rent moves by 14%, review the LTV.",
            "Gearing",
            "LTV Limits",
        )
    ]
    data_dir = write_tables(
        tmp_path,
        loan_applications=[loan(amount=950_000)],
        applicant_profiles=[applicant()],
        policy_documents=policy_docs,
    )
    [row] = assessment_narratives(spark, data_dir).collect()
    assert (
        "limit of 90 [LTV Limits, standing limit]. Related text in Gearing"
        in row.narrative
    )
    assert (row.cited_documents, row.related_documents) == ([], ["gearing.pdf"])


def test_evaluation_uses_latest_then_strictest_extracted_limit(spark, tmp_path):
    manuals = [
        revision(1, "old.pdf", "The LTV must not exceed 60%."),
        revision(
            2,
            "new.pdf",
            "The LTV must not exceed 88%. The maximum LTV for PAYG borrowers is 84%.",
            "Manual",
        ),
        revision(
            3, "income.pdf", "The loan amount must not exceed 7.25 times annual income."
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        loan_applications=[loan(amount=850_000)],
        applicant_profiles=[applicant()],
        policy_manuals=manuals,
    )
    result = evaluate_applications(
        spark, data_dir, application_ids=["app-1", "APP-2"], reasons=True
    ).toArrow()
    assert sorted_rows(
        result,
        "application_id",
        "rule_name",
        "observed",
        "threshold",
        "verdict",
        "doc_filename",
    ) == [
        ("APP-1", "credit_score", 700, None, "NO_RULE", None),
        ("APP-1", "dti", 10, None, "NO_RULE", None),
        ("APP-1", "income_multiple", 850_000, 870_000, "PASS", "income.pdf"),
        ("APP-1", "ltv", 85, 84, "FAIL", "new.pdf"),
        ("APP-2", None, None, None, "NOT_FOUND", None),
    ]
    reasons = result["proposed_reason"].drop_null().to_pylist()
    assert reasons == [
        "Rule ltv failed: 85.00 is above the limit 84.0000 set in Manual, new.pdf"
    ]


def test_drift_counts_verdicts_changed_by_extracted_limits(spark, tmp_path):
    manual = revision(
        1,
        "manual.pdf",
        "The LTV must not exceed 85% and the credit score must be at least 600.",
    )
    loans = [
        loan("A", 880_000),
        loan("B", 850_000),
        loan("C", 950_000),
        loan("D", 880_000, status="Declined"),
    ]
    data_dir = write_tables(
        tmp_path,
        loan_applications=loans,
        applicant_profiles=[applicant(score=610)],
        policy_manuals=[manual],
    )
    assert sorted_rows(
        policy_limit_drift(spark, data_dir).drop(
            "employment_type", "loan_purpose", "doc_category"
        )
    ) == [
        ("credit_score", 620, 600, "manual.pdf", 3, 0, 3, 0),
        ("dti", 40, None, None, 3, 0, 0, 0),
        ("income_multiple", 6, None, None, 3, 0, 0, 0),
        ("ltv", 90, 85, "manual.pdf", 3, 1, 0, 880_000),
    ]
