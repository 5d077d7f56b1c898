"""Test the tiled keyword search used for large corpora. All questions and policy texts are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthbook.jobs import JOBS
from hearthbook.operators import keyword_search, max_score
from hearthbook.sources import scratch
from tests.builders import user_question, question, revision
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    sorted_rows,
    run_sql,
    settings,
    get_reference_sql,
    write_tables,
)

COPIES, WORDS = 150, "the limit of the loan"


@pytest.fixture
def tied_library(tmp_path) -> str:
    """Write documents with identical text, which no score bound can prune, and many queries that match them all."""
    documents = [
        revision(n, f"d{n}", WORDS, category="ab"[n % 2], embedding=[1.0, n % 3])
        for n in range(COPIES)
    ]
    queries = [
        question(n, WORDS, [None, "a"][n % 2], embedding=[1.0, 0.0]) for n in range(30)
    ]
    questions = [user_question(n, f"What is the limit of loan {n}?") for n in range(30)]
    return write_tables(
        tmp_path / "data",
        policy_documents=documents,
        search_requests=queries,
        assessor_questions=questions,
    )


@contextmanager
def storing_no_pairs(folder) -> Iterator[None]:
    with mock.patch.object(scratch, "_shared_root", return_value=str(folder)):
        with mock.patch.object(keyword_search, "PRUNE_FROM_UNITS", 0):
            yield
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))
        < 10 * COPIES
    )


def test_search_with_small_tiles_matches_reference_sql(spark, tmp_path):
    data_dir = write_tables(tmp_path, **build_edge_case_tables())
    job_name = "policy_search_filtered"
    with mock.patch.object(keyword_search, "PRUNE_FROM_UNITS", 0):
        with mock.patch.multiple(max_score, TILE_POSTINGS=60, TILE_TERMS=25):
            assert_tables_equal(
                JOBS[job_name](spark, data_dir),
                run_sql(get_reference_sql(job_name), data_dir),
            )


def test_filtered_search_with_tied_scores_does_not_materialize_pairs(
    spark, tmp_path, tied_library
):
    job_name = "policy_search_filtered"
    with storing_no_pairs(tmp_path / "scratch"):
        assert_tables_equal(
            JOBS[job_name](spark, tied_library),
            run_sql(get_reference_sql(job_name), tied_library),
        )


def test_hybrid_search_with_tied_scores_does_not_materialize_pairs(
    spark, tmp_path, tied_library
):
    job_name = "policy_search_hybrid"
    with storing_no_pairs(tmp_path / "scratch"):
        assert_tables_equal(
            JOBS[job_name](spark, tied_library),
            run_sql(get_reference_sql(job_name), tied_library),
        )


def test_hybrid_search_does_not_broadcast_corpus(spark, tied_library):
    with mock.patch.object(keyword_search, "PRUNE_FROM_UNITS", 0):
        assert "BroadcastExchange" not in get_executed_plan(
            JOBS["policy_search_hybrid"](spark, tied_library)
        )


def test_policy_answers_with_tied_scores_do_not_materialize_pairs(
    spark, tmp_path, tied_library
):
    unpruned = JOBS["policy_question_answers"](spark, tied_library).toArrow()
    assert len(unpruned) == 30 * 5
    with storing_no_pairs(tmp_path / "scratch"):
        assert_tables_equal(
            JOBS["policy_question_answers"](spark, tied_library), unpruned
        )


def get_policy_answer_plans(spark, data_dir: str) -> str:
    plans, original_write = [], scratch._written

    def record_plan_and_write(df, created):
        plans.append(get_executed_plan(df))
        return original_write(df, created)

    with mock.patch.object(scratch, "_written", record_plan_and_write):
        plans.append(
            get_executed_plan(JOBS["policy_question_answers"](spark, data_dir))
        )
    return "".join(plans)


def test_policy_answers_semi_join_each_collection_once_and_do_not_shuffle_postings(
    spark, tmp_path
):
    documents = [revision(n, f"d{n}", WORDS, category="a") for n in range(10)]
    questions = [user_question(1, "Which limit?")]
    data_dir = write_tables(
        tmp_path,
        policy_documents=documents,
        policy_manuals=documents,
        assessor_questions=questions,
    )
    with mock.patch.object(keyword_search, "PRUNE_FROM_UNITS", 0):
        plans = get_policy_answer_plans(spark, data_dir)
    assert plans.count("LeftSemi") == 2
    assert "MapInArrow" in plans and "REPARTITION" not in plans


def test_many_questions_on_small_corpus_use_tiled_search(spark, tmp_path):
    documents = [
        revision(n, f"d{n}", f"What is {WORDS}?", category="a") for n in range(1000)
    ]
    questions = [
        user_question(n, f"What is the limit of loan {n}?") for n in range(1000)
    ]
    plans = get_policy_answer_plans(
        spark,
        write_tables(
            tmp_path, policy_documents=documents, assessor_questions=questions
        ),
    )
    assert "MapInArrow" in plans and "REPARTITION" not in plans


@pytest.mark.parametrize("batch_size", [1, 2, 3])
def test_tiles_split_only_at_unit_boundaries(batch_size):
    postings = pa.table({"name": ["b"] * 7 + [None] * 5 + ["a"] * 4 + ["c"]})
    tiles = max_score._iter_unit_aligned_tiles(
        iter(postings.to_batches(batch_size)), ["name"], 2
    )
    assert [tile["name"].to_pylist() for tile in tiles] == [
        ["b"] * 7,
        [None] * 5,
        ["a"] * 4,
        ["c"],
    ]


def test_tiling_within_partitions_matches_reference_sql(spark, tmp_path):
    data_dir = write_tables(tmp_path, **build_edge_case_tables())
    job_name = "policy_search_hybrid"
    with mock.patch.object(keyword_search, "PRUNE_FROM_UNITS", 0), mock.patch.object(
        max_score, "TILE_POSTINGS", 10
    ):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
            assert_tables_equal(
                JOBS[job_name](spark, data_dir),
                run_sql(get_reference_sql(job_name), data_dir),
            )


def test_policy_answers_quote_current_revision_from_source_collection(spark, tmp_path):
    documents = [
        revision(1, "d", "Old limit.", category="a"),
        revision(2, "d", "New limit.", category="a"),
    ]
    manuals = [revision(2, "d", "Manual limit.", category="a")]
    questions = [user_question(1, "Which limit?")]
    data_dir = write_tables(
        tmp_path,
        policy_documents=documents,
        policy_manuals=manuals,
        assessor_questions=questions,
    )
    answers_df = JOBS["policy_question_answers"](spark, data_dir)
    assert sorted_rows(answers_df, "hit_rank", "excerpt") == [
        (1, "New limit."),
        (2, "Manual limit."),
    ]
