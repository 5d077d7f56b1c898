import math
import random
from unittest import mock

import numpy as np
import pytest

from hearthbook.operators import keyword_search, vector_search
from hearthbook.operators.documents import get_current_documents
from hearthbook.operators.keyword_index import KeywordIndex
from hearthbook.operators.max_score import contenders
from hearthbook.operators.vector_index import VectorIndex
from hearthbook.plans import search
from hearthbook.plans.documents import policy_document_ingest
from hearthbook.plans.search_sql import (
    PASSAGE_SEARCH,
    POLICY_SEARCH,
    POLICY_SEARCH_FILTERED,
)
from hearthbook.sources import catalog
from hearthbook.sources.store import Store
from tests.builders import question, revision
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_tables_equal,
    append_input_file,
    sorted_rows,
    run_sql,
    require_sample_dir,
    sum_scan_metric,
    table,
    write_tables,
)


def test_bm25_score_matches_hand_calculation(spark, store):
    documents = [
        revision(1, "a", "ltv LTV", "Limit"),
        revision(2, "b", "dti"),
        revision(3, "wordless", "--"),
    ]
    index = KeywordIndex(store)
    index.rebuild(table(spark, "policy_documents", documents))
    queries_df = table(
        spark, "search_requests", [question(1, "LTV? ltv! unknown"), question(2, None)]
    )
    expected = (
        math.log(1 + 2.5 / 1.5) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (4 / 3)))
    )
    hits_df = keyword_search.search(index.corpus(), queries_df, 5)
    assert sorted_rows(hits_df, "query_id", "doc_filename", "score") == [
        (1, "a", round(expected, 6))
    ]
    with mock.patch.object(keyword_search, "MAX_PUSHED_TERMS", 1):
        assert_tables_equal(
            keyword_search.search(index.corpus(), queries_df, 5), hits_df
        )


def test_incremental_refresh_indexes_only_changes_and_matches_rebuild(spark, store):
    first_batch = [
        revision(1, "kept", "same"),
        revision(2, "edited", "old"),
        revision(3, "gone", "old"),
    ]
    tombstone = revision(6, "gone", title="Title", removed=True)
    second_batch = [
        revision(5, "edited", "new new"),
        tombstone,
        revision(7, "added", "x"),
    ]
    late_batch = [revision(4, "gone", "revived"), *second_batch]
    index = KeywordIndex(store)
    rebuilt_index = KeywordIndex(Store(spark))
    for revisions in (first_batch, second_batch, late_batch):
        index.refresh(table(spark, "policy_documents", revisions))
    rebuilt_index.rebuild(table(spark, "policy_documents", first_batch + late_batch))

    [_, refresh_commit] = index.entries.commits()
    assert set(sorted_rows(index.entries.read([refresh_commit]), "revision_id")) == {
        (5,),
        (6,),
        (7,),
    }
    assert sorted_rows(index.statistics.read()) == [(3, 4)]
    assert_tables_equal(index.postings(), rebuilt_index.postings())
    index.compact()
    index.refresh(table(spark, "policy_documents", late_batch))
    assert_tables_equal(index.postings(), rebuilt_index.postings())


def test_index_is_usable_after_statistics_write_fails(spark, store):
    index = KeywordIndex(store)
    index.refresh(table(spark, "policy_documents", [revision(1, "a", "one")]))
    with mock.patch.object(
        index.statistics, "replace", side_effect=OSError
    ), pytest.raises(OSError):
        index.refresh(table(spark, "policy_documents", [revision(2, "b", "two words")]))
    corpus = index.corpus()
    assert (corpus.size, corpus.total_length) == (2, 3)


def test_stored_index_and_single_pass_with_many_terms_match_reference_sql(
    spark, store, tmp_path
):
    tables = build_edge_case_tables()
    revisions = tables["policy_documents"]
    queries = tables["search_requests"]
    data_dir = write_tables(
        tmp_path / "data", search_requests=queries, policy_documents=revisions[:70]
    )
    search.search_index_build(spark, data_dir, store_dir=store.folder)
    append_input_file(data_dir, "policy_documents", revisions[70:])
    expected = run_sql(POLICY_SEARCH_FILTERED, data_dir)
    assert_tables_equal(
        search.policy_search_filtered(spark, data_dir, store_dir=store.folder), expected
    )
    with mock.patch.object(keyword_search, "MAX_PUSHED_TERMS", 1):
        assert_tables_equal(search.policy_search_filtered(spark, data_dir), expected)


def test_pruning_preserves_hits_and_reduces_candidate_pairs(spark, tmp_path):
    rng, candidate_dfs = random.Random(1), []

    def generate_text(length):
        return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(length))

    texts = [generate_text(rng.randint(5, 60)) for _ in range(900)]
    documents = [
        revision(n, f"d{n}", text, category=rng.choice("ab"))
        for n, text in enumerate(texts + texts[:100])
    ]
    queries = [
        question(
            n, generate_text(rng.randint(1, 8)), rng.choice([None, "a", "unknown"])
        )
        for n in range(60)
    ]
    data_dir = write_tables(
        tmp_path, policy_documents=documents, search_requests=queries
    )

    def capture_candidates(*args):
        candidate_dfs.append(contenders(*args))
        return candidate_dfs[0]

    with mock.patch.multiple(
        keyword_search, PRUNE_FROM_UNITS=0, contenders=capture_candidates
    ):
        assert_tables_equal(
            search.policy_search_filtered(spark, data_dir),
            run_sql(POLICY_SEARCH_FILTERED, data_dir),
        )
    unpruned_pair_count = sum(
        query["category_filter"] in (None, document["doc_category"])
        and not set(query["query_text"].split()).isdisjoint(
            document["doc_content"].split()
        )
        for query in queries
        for document in documents
    )
    assert candidate_dfs[0].count() < unpruned_pair_count / 3


def test_repeat_search_skips_document_content_and_prunes_index_files(
    spark, store, tmp_path
):
    documents = [revision(n, f"d{n}", f"limit {n} of term{n % 7}") for n in range(200)]
    queries = [question(1, "term3")]
    data_dir = write_tables(
        tmp_path / "data", policy_documents=documents, search_requests=queries
    )
    null_content_documents = [row | {"doc_content": None} for row in documents]
    null_content_dir = write_tables(
        tmp_path / "blank",
        policy_documents=null_content_documents,
        search_requests=queries,
    )
    for job, reference_sql in {
        search.policy_search: POLICY_SEARCH,
        search.passage_search: PASSAGE_SEARCH,
    }.items():
        for input_dir in (data_dir, null_content_dir):
            assert_tables_equal(
                job(spark, input_dir, store_dir=store.folder),
                run_sql(reference_sql, data_dir),
            )

    corpus = KeywordIndex(store).corpus()
    postings_df = keyword_search._get_postings(
        corpus, spark.sql("SELECT 'term3' AS term")
    )
    assert (
        sum_scan_metric(postings_df, "numFiles")
        <= sum_scan_metric(corpus.entries, "numFiles") / 8
    )


def test_reciprocal_rank_fusion_and_quality_metrics_match_hand_calculation(
    spark, tmp_path
):
    documents = [
        revision(1, "words", "ltv ltv", category="other", embedding=[0.0, 1.0]),
        revision(2, "both", "ltv rule", category="wanted", embedding=[1.0, 0.0]),
        revision(3, "meaning", "gearing", category="wanted", embedding=[1.0, 1.0]),
    ]
    queries = [
        question(1, "ltv", embedding=[1.0, 0.0]),
        question(2, "ltv", "wanted", embedding=[1.0, 0.0]),
    ]
    data_dir = write_tables(
        tmp_path, policy_documents=documents, search_requests=queries
    )
    assert sorted_rows(
        search.policy_search_hybrid(spark, data_dir).drop("doc_title", "doc_category")
    ) == [
        (1, 1, "both", round(1 / 62 + 1 / 61, 9), 2, 1),
        (1, 2, "words", round(1 / 61 + 1 / 63, 9), 1, 3),
        (1, 3, "meaning", round(1 / 62, 9), None, 2),
        (2, 1, "both", round(2 / 61, 9), 1, 1),
        (2, 2, "meaning", round(1 / 62, 9), None, 2),
    ]
    ideal_dcg = 1 + 1 / math.log2(3)
    assert sorted_rows(search.search_quality_report(spark, data_dir)) == [
        (2, "hybrid", 2, 3, 0.4, 1.0, pytest.approx(1.5 / ideal_dcg)),
        (2, "keyword", 2, 2, 0.2, 0.5, pytest.approx((ideal_dcg - 1) / ideal_dcg)),
        (2, "semantic", 2, 3, 0.4, 1.0, pytest.approx(1.0)),
    ]


def test_pdf_search_matches_search_over_ingested_text(spark, store, tmp_path):
    data_dir = require_sample_dir("sf0.01")
    ingested_df = policy_document_ingest(spark, data_dir, store_dir=store.folder)
    revisions = [
        revision(revision_id, *row)
        for revision_id, row in enumerate(sorted_rows(ingested_df))
    ]
    queries = run_sql("SELECT * FROM search_requests", data_dir).to_pylist()
    ingested_dir = write_tables(
        tmp_path, policy_documents=revisions, search_requests=queries
    )
    expected = run_sql(POLICY_SEARCH_FILTERED, ingested_dir)
    assert len(expected) > 0
    assert_tables_equal(search.policy_file_search(spark, data_dir), expected)
    assert_tables_equal(
        search.policy_file_search(spark, ingested_dir, store_dir=store.folder), expected
    )


def test_tiled_vector_search_matches_broadcast_search(spark):
    tables = build_edge_case_tables()
    documents_df = get_current_documents(
        table(spark, "policy_documents", tables["policy_documents"])
    )
    queries_df = table(spark, "search_requests", tables["search_requests"])
    expected = vector_search.search(documents_df, queries_df, 5).toArrow()
    with mock.patch.multiple(vector_search, MAX_BROADCAST_VALUES=10, TILE_VALUES=100):
        assert_tables_equal(vector_search.search(documents_df, queries_df, 5), expected)


def recall(approx_hits, exact_hits) -> float:
    """Return the fraction of hits scoring at least as high as their query's lowest exact hit. Hit counts must match."""
    assert sorted_rows(approx_hits, "query_id", "hit_rank") == sorted_rows(
        exact_hits, "query_id", "hit_rank"
    )
    assert len(set(sorted_rows(approx_hits, "query_id", "doc_filename"))) == len(
        approx_hits
    )
    min_scores = dict(
        sorted(sorted_rows(exact_hits, "query_id", "score"), reverse=True)
    )
    return np.mean(
        [
            score >= min_scores[query_id]
            for query_id, score in sorted_rows(approx_hits, "query_id", "score")
        ]
    )


def test_approximate_search_on_sample_data_reuses_index(spark, store):
    data_dir = require_sample_dir("sf0.1")
    approx_hits = search.policy_search_semantic_approx(
        spark, data_dir, store_dir=store.folder
    ).toArrow()
    assert (
        recall(approx_hits, search.policy_search_semantic(spark, data_dir).toArrow())
        >= 0.95
    )
    assert_tables_equal(
        search.policy_search_semantic_approx(spark, data_dir, store_dir=store.folder),
        approx_hits,
    )
    assert len(store.table(catalog.VECTOR_INDEX).commits()) == 1


@pytest.mark.parametrize("rank", [3, 6, 32])
def test_approximate_search_maintains_recall_on_unclustered_vectors(spark, store, rank):
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(3100, rank))
        @ np.linalg.qr(rng.normal(size=(32, 32)))[0][:rank]
    ).tolist()
    embeddings = [*vectors[100:], *[vectors[100]] * 1500, [1.0, 2.0], [2.0, 1.0], None]
    revisions_df = table(
        spark,
        "policy_documents",
        [revision(n, f"d{n}", embedding=e) for n, e in enumerate(embeddings)],
    )
    query_embeddings = [*vectors[:101], [1.0, 0.0], [1.0, 2.0, 3.0], [0.0] * 32]
    queries_df = table(
        spark,
        "search_requests",
        [question(n, embedding=e) for n, e in enumerate(query_embeddings)],
    )
    approx_hits = VectorIndex(store, revisions_df).search(queries_df, 5).toArrow()
    assert (
        recall(approx_hits, vector_search.search(revisions_df, queries_df, 5).toArrow())
        >= 0.95
    )
