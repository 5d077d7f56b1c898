"""Indexing and search jobs for the policy library.

When a store is given, searches use its indexes, refreshing them first if the library has changed.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.times import time_literal
from hearthbook.operators import keyword_search, search_quality, vector_search
from hearthbook.operators.documents import (
    DOCUMENT_KEY,
    LABEL_COLUMNS,
    extract_labelled_documents,
)
from hearthbook.operators.keyword_index import KeywordIndex, get_or_build_corpus
from hearthbook.operators.keyword_search import FILTERS, HITS_PER_QUERY
from hearthbook.operators.vector_index import VectorIndex
from hearthbook.plans.inputs import read_table
from hearthbook.plans.library import (
    read_current_documents,
    search_policy_documents,
    search_policy_passages,
    policy_files,
)
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store

_log = logging.getLogger(__name__)

_POSTING_COLUMNS = ("term", "doc_filename", "term_count", "doc_length", *LABEL_COLUMNS)


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_documents")


def _read_filtered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _read_unfiltered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_filtered_queries(spark, data_dir).drop(*FILTERS)


def search_index_build(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Create or replace the keyword index over titles and contents, and return its postings."""
    index = KeywordIndex(Store(spark, store_dir))
    index.rebuild(_read_revisions(spark, data_dir))
    return index.postings().select(*_POSTING_COLUMNS)


def search_index_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    since: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Merge revisions made at or after ``since`` into the keyword index, and return its postings.

    Earlier revisions are applied first. Only changed documents are reindexed.
    """
    index = KeywordIndex(Store(spark, store_dir))
    revisions_df = _read_revisions(spark, data_dir)
    is_new_revision = F.col("changed_at") >= time_literal(since)
    index.refresh(revisions_df.filter(~is_new_revision))
    index.refresh(revisions_df.filter(is_new_revision))
    return index.postings().select(
        *_POSTING_COLUMNS, "revision_id", is_new_revision.alias("refreshed")
    )


def policy_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Return the top ``k`` documents per query by keyword relevance, with title and category for citations."""
    return search_policy_documents(
        spark, data_dir, store_dir, _read_unfiltered_queries(spark, data_dir), k
    )


def policy_search_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Run keyword search, applying each query's category and title filters."""
    return search_policy_documents(
        spark, data_dir, store_dir, _read_filtered_queries(spark, data_dir), k
    )


def policy_file_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    policy_dir: str | None = None,
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Extract and search the uploaded PDFs in one job, applying each query's filters, and return citations.

    If the PDFs have already been ingested into the store, the stored index is used and no PDFs are read.
    """
    store = Store(spark, store_dir)
    queries_df = _read_filtered_queries(spark, data_dir)
    ingested_table = store.table(catalog.INGESTED_DOCUMENTS)
    if commits := ingested_table.live_commits():
        entries = keyword_search.build_document_entries(ingested_table.read(commits))
        corpus = get_or_build_corpus(
            store, "uploads", commits[-1].token, entries, DOCUMENT_KEY
        )
    else:
        corpus = keyword_search.build_temp_document_corpus(
            extract_labelled_documents(policy_files(spark, data_dir, policy_dir)),
            queries_df,
        )
    return keyword_search.search(corpus, queries_df, k)


def passage_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Return the top ``k`` passages per query, for quoting in answers."""
    return search_policy_passages(
        spark, data_dir, store_dir, _read_unfiltered_queries(spark, data_dir), k
    )


def policy_search_semantic(
    spark: SparkSession, data_dir: str, *, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` documents per query using exact nearest-neighbour search on the supplied embeddings."""
    return vector_search.search(
        read_current_documents(spark, data_dir),
        _read_unfiltered_queries(spark, data_dir),
        k,
    )


def policy_search_semantic_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY,
    thoroughness: float = 1.0,
) -> DataFrame:
    """Run approximate nearest-neighbour search on the stored vector index, trading a little recall for speed."""
    index = VectorIndex(Store(spark, store_dir), _read_revisions(spark, data_dir))
    return index.search(_read_unfiltered_queries(spark, data_dir), k, thoroughness)


def policy_search_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY,
) -> DataFrame:
    """Combine keyword and vector search with reciprocal rank fusion, applying each query's filters."""
    queries_df = _read_filtered_queries(spark, data_dir)
    fusion_depth = vector_search.FUSION_DEPTH
    keyword_hits_df = search_policy_documents(
        spark, data_dir, store_dir, queries_df, fusion_depth
    )
    vector_hits_df = vector_search.search(
        read_current_documents(spark, data_dir), queries_df, fusion_depth
    )
    return vector_search.reciprocal_rank_fusion(keyword_hits_df, vector_hits_df, k)


def search_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    judgements: str | None = None,
) -> DataFrame:
    """Compute ranking metrics for keyword, semantic and hybrid search, run without query filters.

    Relevance labels come from each query's filters, or from ``judgements``, the path to a Parquet table of
    ``query_id`` and ``doc_filename``. Mean metrics per method are logged and saved as ``search_quality_means``.
    """
    documents_df = read_current_documents(spark, data_dir)
    queries_df = _read_unfiltered_queries(spark, data_dir)
    keyword_hits_df = materialize(
        search_policy_documents(
            spark, data_dir, store_dir, queries_df, vector_search.FUSION_DEPTH
        )
    )
    vector_hits_df = materialize(
        vector_search.search(documents_df, queries_df, vector_search.FUSION_DEPTH)
    )
    hybrid_hits_df = vector_search.reciprocal_rank_fusion(
        keyword_hits_df, vector_hits_df, HITS_PER_QUERY
    )
    rankings = {
        "keyword": keyword_hits_df,
        "semantic": vector_hits_df,
        "hybrid": hybrid_hits_df,
    }
    hits_df = search_quality.union_rankings(rankings)
    if judgements:
        judged_df, relevant_df = search_quality.relevance_from_judgements(
            spark.read.parquet(judgements), hits_df
        )
    else:
        judged_df, relevant_df = search_quality.relevance_from_filters(
            _read_filtered_queries(spark, data_dir), documents_df, hits_df
        )

    store = Store(spark, store_dir)
    report_df = store.save_result(
        "search_quality",
        search_quality.compute_ranking_metrics(
            judged_df, list(rankings), hits_df, relevant_df
        ),
    )
    mean_metrics_df = report_df.groupBy("method").agg(
        *(F.avg(metric).alias(metric) for metric in search_quality.RANKING_METRICS)
    )
    for row in store.save_result("search_quality_means", mean_metrics_df).collect():
        _log.info("%s search: precision %.3f, reciprocal rank %.3f, nDCG %.3f", *row)
    return report_df
