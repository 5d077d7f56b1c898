from dataclasses import replace

import pytest

from hearthbook.operators.lending_model import LENDING_MODEL
from hearthbook.operators.semantic import Field, Filter, RequestError, answer
from tests.builders import applicant, loan
from tests.support import get_executed_plan, sorted_rows, table


@pytest.fixture
def tables(spark):
    applicants = [
        applicant("busy", score=600),
        applicant("quiet", score=800, debt=5000),
        applicant("idle", score=850),
    ]
    loans = [
        *(loan(f"B{number}", 100, 200, owner="busy") for number in range(3)),
        loan("Q", 900, 1000, status="Approved", owner="quiet"),
        loan("O", 50, 100, owner="nobody"),
    ]
    return {
        "applicant_profiles": table(spark, "applicant_profiles", applicants),
        "loan_applications": table(spark, "loan_applications", loans),
    }


def test_applicant_with_multiple_loans_is_counted_once(tables):
    result_df = answer(
        LENDING_MODEL,
        tables,
        ["avg_credit_score", "total_loan_amount"],
        ["loan_purpose"],
    )
    assert sorted_rows(result_df) == [("Owner-Occupier", 700.0, 1200)]


def test_single_table_request_does_not_join(tables):
    assert sorted_rows(
        answer(LENDING_MODEL, tables, ["avg_credit_score", "applicant_count"])
    ) == [(750.0, 3)]
    counts_df = answer(LENDING_MODEL, tables, ["application_count", "pending_count"])
    assert sorted_rows(counts_df) == [(5, 4)]
    assert "Join" not in get_executed_plan(
        counts_df
    ) and "Expand" not in get_executed_plan(counts_df)


def test_filter_on_one_table_applies_to_metrics_of_joined_table(tables):
    assert sorted_rows(
        answer(
            LENDING_MODEL, tables, ["average FICO"], filters=[Filter("LTV", ">", 80)]
        )
    ) == [(800.0,)]
    assert sorted_rows(
        answer(
            LENDING_MODEL, tables, ["total lending"], filters=[Filter("dti", "<=", 40)]
        )
    ) == [(300,)]


def test_cross_table_totals_return_one_row_when_no_rows_match(tables):
    metrics = ["applicant_count", "application_count", "avg_loan_amount"]
    assert sorted_rows(
        answer(LENDING_MODEL, tables, metrics, filters=[Filter("status", "=", "None")])
    ) == [(0, 0, None)]


def test_join_key_resolves_to_single_field(tables):
    result_df = answer(
        LENDING_MODEL,
        tables,
        ["applicant_count", "application_count"],
        ["Applicant Identifier"],
    )
    assert sorted_rows(result_df) == [("busy", 1, 3), ("quiet", 1, 1)]
    assert ("nobody", 1) in sorted_rows(
        answer(LENDING_MODEL, tables, ["application_count"], ["applicant_id"])
    )


def test_request_without_metrics_returns_unaggregated_rows(tables):
    assert sorted_rows(answer(LENDING_MODEL, tables, dimensions=["DTI"])) == [
        (10,),
        (10,),
        (10,),
        (50,),
    ]


def test_vocabulary_terms_are_unambiguous():
    assert all(
        len(definitions) == 1 for definitions in LENDING_MODEL.vocabulary().values()
    )
    assert LENDING_MODEL.field("Loan-to-Value  RATIO").name == "ltv_ratio"


@pytest.mark.parametrize(
    "parts",
    [
        {},
        {"metrics": ["profit"]},
        {"metrics": ["status"]},
        {"dimensions": ["total lending"]},
    ],
)
def test_rejects_empty_request_or_unknown_metric_or_dimension(tables, parts):
    with pytest.raises(RequestError):
        answer(LENDING_MODEL, tables, **parts)


def test_rejects_ambiguous_term_or_unknown_comparison_operator():
    model = replace(
        LENDING_MODEL,
        facts=(*LENDING_MODEL.facts, Field("rent", "loan_applications", ("income",))),
    )
    with pytest.raises(RequestError, match="ambiguous"):
        model.field("income")
    with pytest.raises(RequestError, match="comparison"):
        Filter("status", "like", "P%")
