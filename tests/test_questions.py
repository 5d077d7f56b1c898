"""Test assessor questions against hand-calculated answers. All questions and policy texts are synthetic."""

from unittest import mock

import pytest

from hearthbook.operators import questions
from hearthbook.operators.semantic import answer
from hearthbook.plans import assistant
from hearthbook.sources import catalog
from hearthbook.sources.scratch import SHUFFLE_CLEANUP_SETTING
from hearthbook.sources.store import Store, TableSpec
from tests.builders import applicant, user_question, loan, revision, span
from tests.support import sorted_rows, settings, table, write_tables

LENDING_TABLES = {
    "applicant_profiles": [
        applicant("APL-1", score=640),
        applicant("APL-2", 100_000, 700, "Self-Employed", 4_000, "Ines Marlow"),
        applicant("APL-3", score=800),
    ],
    "loan_applications": [
        loan("APP-1001", 850_000, purpose="Investment", owner="APL-2"),
        loan("APP-1002"),
        loan("APP-1003", 950_000, status="Approved"),
        loan("APP-1004", 600_000, purpose="Investment", status="Declined"),
    ],
}
LTV_RULE = "The maximum LTV for investment properties is 80%."
MANUALS = [
    revision(
        1,
        "ltv.pdf",
        f"Read with care. {LTV_RULE} The DTI must not exceed 50%.",
        "Gearing",
        "LTV Limits",
    ),
    revision(
        2, "unlabelled.pdf", "What is the maximum LTV ratio for investment properties?"
    ),
]
POLICY_QUESTION = "What is the bank's maximum LTV ratio for investment properties?"
ADMIN, USER = "LENDING_ADMIN", "LENDING_USER"
QUESTION_CASES = [
    ("How many loan applications are there?", ADMIN, ("metrics", "answered", 1)),
    (
        "What is the average credit score by employment type?",
        ADMIN,
        ("metrics", "answered", 2),
    ),
    (
        "How many applications are there and how many are pending?",
        ADMIN,
        ("metrics", "answered", 2),
    ),
    (
        "How many applications and borrowers are there?",
        USER,
        ("metrics", "answered", 2),
    ),
    (
        "WHAT IS THE  AVERAGE LTV FOR INVESTMENT LOANS",
        ADMIN,
        ("metrics", "answered", 1),
    ),
    (
        "Show me a chart of loan applications by status",
        ADMIN,
        ("metrics", "answered", 3),
    ),
    ("Show me applicants with LTV ratio above 80%", ADMIN, ("rows", "answered", 2)),
    ("Show me applicants with LTV ratio above 80%", USER, ("rows", "answered", 1)),
    ("List borrowers with annual income over $1", None, ("rows", "no_data", 0)),
    (POLICY_QUESTION, USER, ("policy", "answered", 1)),
    (
        "Evaluate application APP-1001 against lending policy",
        ADMIN,
        ("evaluate", "answered", 4),
    ),
    ("Please assess app-1001.", USER, ("evaluate", "no_data", 0)),
    (
        "Flag APP-1001 for exception review with reason: High LTV",
        ADMIN,
        ("flag", "awaiting_confirmation", 0),
    ),
    ("Flag application APP-1002 for exception review", USER, ("flag", "denied", 0)),
    ("Flag application APP-404 for exception review", ADMIN, ("flag", "not_found", 0)),
    ("What is the average LTV by postcode?", ADMIN, ("other", "not_understood", 0)),
    (None, ADMIN, ("other", "not_understood", 0)),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("answers"))


@pytest.fixture(scope="module")
def outcomes(spark, store, tmp_path_factory):
    question_rows = [
        user_question(question_id, text, role)
        for question_id, (text, role, _) in enumerate(QUESTION_CASES)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("asked"),
        assessor_questions=question_rows * 2,
        policy_manuals=MANUALS,
        **LENDING_TABLES,
    )
    return sorted(
        sorted_rows(
            assistant.assistant_question_run(spark, data_dir, store_dir=store.folder)
        )
    )


def read_stored_answers(store, route, *columns):
    def read_table(name):
        [commit] = store.table(TableSpec(name, "answer_key string")).live_commits()
        return store.spark.read.parquet(commit.folder)

    keys_df = (
        read_table("question_routes")
        .filter(f"route = '{route}'")
        .select("question_id", "answer_key")
    )
    answers_df = read_table(f"{route}_answers").drop("question_id")
    return sorted(
        sorted_rows(keys_df.join(answers_df, "answer_key"), "question_id", *columns)
    )


def test_every_question_gets_a_route_and_an_outcome(outcomes):
    assert outcomes == [
        (question_id, *expected)
        for question_id, (_, _, expected) in enumerate(QUESTION_CASES)
    ]


def test_metrics_route_returns_all_requested_measures(store, outcomes):
    assert read_stored_answers(
        store, "metrics", "measure", "dimension_values", "answer"
    ) == [
        (0, "application_count", [], "4"),
        (1, "avg_credit_score", ["PAYG"], "720.0"),
        (1, "avg_credit_score", ["Self-Employed"], "700.0"),
        (2, "application_count", [], "4"),
        (2, "pending_count", [], "2"),
        (3, "applicant_count", [], "1"),
        (3, "application_count", [], "2"),
        (4, "avg_ltv_ratio", [], "72.5"),
        (5, "application_count", ["Approved"], "1"),
        (5, "application_count", ["Declined"], "1"),
        (5, "application_count", ["Pending"], "2"),
    ]


def test_rows_and_evaluate_routes_enforce_row_filters_and_masking(store, outcomes):
    assert read_stored_answers(
        store, "rows", "application_id", "full_name", "observed"
    ) == [
        (6, "APP-1001", "Ines Marlow", 85),
        (6, "APP-1003", "Orla Venn", 95),
        (7, "APP-1003", "***MASKED***", 95),
    ]
    assert read_stored_answers(
        store, "evaluate", "rule_name", "observed", "threshold", "verdict"
    ) == [
        (10, "credit_score", 700, None, "NO_RULE"),
        (10, "dti", 48, 50, "PASS"),
        (10, "income_multiple", 850_000, None, "NO_RULE"),
        (10, "ltv", 85, 80, "FAIL"),
        (11, None, None, None, "NOT_FOUND"),
    ]


def test_flag_route_proposes_flag_without_applying_it(store, outcomes):
    proposed_flags_df = store.table(catalog.PROPOSED_FLAGS).read()
    assert sorted_rows(
        proposed_flags_df, "question_id", "application_id", "reason"
    ) == [(12, "APP-1001", "High LTV")]
    assert (
        not store.table(catalog.EXCEPTION_LOGS).exists()
        and not store.table(catalog.LOAN_APPLICATIONS).exists()
    )


def test_logged_and_open_policy_questions_are_answered_from_labelled_documents(
    spark, tmp_path
):
    spans = [
        span({"agent.messages": text})
        for text in (f"{POLICY_QUESTION.upper()} Thanks.", "What is the LTV?")
    ]
    question_rows = [user_question(1, POLICY_QUESTION)] * 2
    data_dir = write_tables(
        tmp_path,
        agent_spans=spans,
        assessor_questions=question_rows,
        policy_manuals=MANUALS,
    )
    assert sorted_rows(
        assistant.policy_question_answers(spark, data_dir).drop(
            "score", "doc_title", "doc_category"
        )
    ) == [
        (
            "what is the bank s maximum ltv ratio for investment properties",
            2,
            1,
            "ltv.pdf",
            LTV_RULE,
        )
    ]


def test_questions_to_metrics_reports_outcome_for_every_logged_question(
    spark, tmp_path
):
    logged_questions = [
        "How many pending loan applications are there?",
        "how many PENDING loan  applications are there?",
        "Plot open files by LTV, please.",
        "Show me the total lending per job type",
        "Summarise the loan to value ratio and the credit score for APP-1002.",
        "What is the LTV of APP-404?",
        "Which rule covers a disputed valuation?",
        "Plot open files by postcode, please.",
    ]
    data_dir = write_tables(
        tmp_path,
        agent_spans=[span({"agent.messages": text}) for text in logged_questions],
        **LENDING_TABLES,
    )
    columns = "outcome", "measure", "dimension_values", "answer", "ask_count"
    assert sorted_rows(assistant.questions_to_metrics(spark, data_dir), *columns) == [
        ("answered", "application_count", ["50 to under 60"], "1", 1),
        ("answered", "application_count", ["80 to under 90"], "1", 1),
        ("answered", "application_count", ["90 to under 100"], "1", 1),
        ("answered", "application_count", [], "2", 2),
        ("answered", "credit_score", ["APP-1002"], "640", 1),
        ("answered", "ltv_ratio", ["APP-1002"], "50.00", 1),
        ("answered", "total_loan_amount", ["PAYG"], "2050000.00", 1),
        ("answered", "total_loan_amount", ["Self-Employed"], "850000.00", 1),
        ("no_data", None, None, None, 1),
        ("not_understood", None, None, None, 1),
        ("routed_to_policy", None, None, None, 1),
    ]


def test_shuffle_cleanup_is_enabled_for_each_route(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        assessor_questions=[user_question(1, "How many loan applications are there?")],
        **LENDING_TABLES,
    )
    save_result = Store.save_result
    cleanup_by_table = {}

    def record_cleanup_setting(store, name, df):
        cleanup_by_table[name] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        return save_result(store, name, df)

    with settings(spark, {SHUFFLE_CLEANUP_SETTING: "false"}), mock.patch.object(
        Store, "save_result", record_cleanup_setting
    ):
        assert sorted_rows(assistant.assistant_question_run(spark, data_dir)) == [
            (1, "metrics", "answered", 1)
        ]
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    assert [
        cleanup_by_table[f"{route}_answers"]
        for route in ("evaluate", "policy", "rows", "metrics")
    ] == ["true"] * 4
