"""Tests for the corpus jobs and pipeline on the sample tables."""

import random
import zlib

import duckdb
import pytest

import corpus_pipeline
from hearthbook.cli import main
from hearthbook.llm import jobs, jobs_sql
from hearthbook.llm.tables import SCHEMAS
from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import random_text
from tests.support import assert_tables_equal, sorted_rows, require_sample_dir


@pytest.fixture(scope="module")
def data_dir():
    return require_sample_dir("sf0.01")


def query(data_dir, sql, result_df=None):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        if result_df is not None:
            connection.register("result", result_df.toArrow())
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.benchmark_contamination])
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_tables_equal(
        job(spark, data_dir), query(data_dir, getattr(jobs_sql, job.__name__.upper()))
    )


@pytest.mark.parametrize(
    ("job", "fold", "is_right", "least"),
    [
        (jobs.languages, (5, 0), "lang_pred = lang", 0.99),
        (jobs.toxicity_scores, (4, 2), "predicted = toxic", 0.9),
        (jobs.quality_scores, (3, 1), "predicted = quality", 0.97),
    ],
)
def test_held_out_accuracy(spark, data_dir, job, fold, is_right, least):
    from_clause = "result JOIN documents USING (doc_id) JOIN labels USING (doc_id)"
    sql = f"SELECT doc_id, held_out, {is_right} FROM {from_clause}"
    rows = sorted_rows(query(data_dir, sql, job(spark, data_dir)))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for doc_id, held_out, _ in rows
    )
    outcomes = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(outcomes) >= least * len(outcomes)


def test_job_accepts_cli_options(spark, tmp_path):
    rows = [(1, "one two three", "en", "web", 0), (2, "two three four", "en", "web", 0)]
    create_local_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "repeated_passages",
            str(tmp_path),
            "--min-bytes",
            "9",
            "--save",
            f"{tmp_path}/found",
        ],
        jobs.JOBS,
    )
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/found"), "doc_id", "n_removed"
    ) == [(1, 0), (2, 9)]


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_results(
    spark, tmp_path
):
    rng = random.Random(0)
    original = random_text(rng, 200)
    passage = random_text(rng, 60)
    benchmark_item = random_text(rng, 20)
    unique_text = random_text(rng, 100)
    contaminated_text = f"{random_text(rng, 50)} {benchmark_item}"
    texts = [
        "12 34",
        original,
        f"{original} more",
        f"({passage})",
        f"{unique_text}|{passage}|",
        contaminated_text,
        None,
    ]
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    create_local_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [(1, benchmark_item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    checkpoint_glob = Location(
        spark, f"{spark.conf.get('spark.checkpoint.dir')}/step-*"
    )
    count_before = len(checkpoint_glob.matches())
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [(1, original), (3, f"({passage})"), (4, f"{unique_text}||")]
    assert sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    assert len(checkpoint_glob.matches()) == count_before + 1


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_schema_on_empty_input(spark, data_dir, stage):
    docs_df = create_local_df(spark, [], SCHEMAS["documents"])
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
