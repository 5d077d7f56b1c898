"""Tests for batched metric requests. All questions are synthetic."""

from contextlib import nullcontext, suppress
from itertools import combinations
from pathlib import Path
from unittest import mock

from hearthbook.operators import bulk_metrics, questions
from hearthbook.operators.lending_model import APPLICANTS, LENDING_MODEL, LOANS
from hearthbook.sources.demo_data import generate_applicants, generate_applications
from tests.builders import user_question
from tests.odd_tables import build_edge_case_tables
from tests.support import assert_tables_equal, table

DIMENSIONS = ("status", "purpose", "job type", "stage")
GROUPINGS = [
    " and ".join(names)
    for count in range(1, 5)
    for names in combinations(DIMENSIONS, count)
]


def answer_metric_questions(spark, texts, tables):
    questions_df = table(
        spark, "assessor_questions", [user_question(0, text) for text in texts]
    )
    return questions.answer_metrics(
        questions.route_questions(questions_df, LENDING_MODEL), LENDING_MODEL, tables
    ).toArrow()


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_loans_are_not_reshuffled_per_grouping(spark):
    num_loans, num_applicants = 40_000, 10_000
    tables = {
        LOANS: generate_applications(spark, num_loans, num_applicants),
        APPLICANTS: generate_applicants(spark, num_applicants),
    }
    texts = [f"What is the total lending by {grouping}?" for grouping in GROUPINGS]
    existing_files = get_shuffle_file_sizes(spark)
    with mock.patch.object(bulk_metrics, "releasing_shuffles", nullcontext):
        answers = answer_metric_questions(spark, texts, tables)
    assert len(answers["request"].unique()) == len(GROUPINGS)
    assert (
        sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )
        < 200 * num_loans
    )


def test_answers_are_independent_of_filter_bound_count(spark):
    filters = (
        "LTV above 80%",
        "LTV of at least 90%",
        "LTV under 57.5%",
        "FICO of at most 620",
        "FICO over 700",
    )
    texts = [
        f"What is the applicant count and the total lending with {condition} by purpose?"
        for condition in filters
    ]
    tables = {
        name: table(spark, name, build_edge_case_tables()[name])
        for name in (LOANS, APPLICANTS)
    }
    expected = answer_metric_questions(spark, texts, tables)
    assert len(expected["request"].unique()) == len(filters)
    with mock.patch.object(bulk_metrics, "_LISTED_BOUNDS", 1):
        assert_tables_equal(answer_metric_questions(spark, texts, tables), expected)
