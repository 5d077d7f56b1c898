"""Helpers for reading and searching the policy library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators import keyword_search
from hearthbook.operators.documents import (
    PASSAGE_KEY,
    get_current_documents,
    compute_library_version,
    passages,
)
from hearthbook.operators.keyword_index import KeywordIndex, get_or_build_corpus
from hearthbook.operators.keyword_search import (
    is_header,
    build_temp_corpus,
    build_temp_document_corpus,
    search,
)
from hearthbook.operators.rule_extraction import extract_policy_limits
from hearthbook.operators.scaling import union_by_name
from hearthbook.plans.inputs import read_optional_table, read_table
from hearthbook.sources.files import list_file_tree
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store


def policy_files(
    spark: SparkSession, data_dir: str, policy_dir: str | None
) -> DataFrame:
    """List the uploaded files under ``policy_dir`` if given, otherwise read the ``policy_files`` table."""
    return (
        list_file_tree(spark, policy_dir)
        if policy_dir
        else read_table(spark, data_dir, "policy_files")
    )


def read_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current policy documents."""
    return get_current_documents(read_table(spark, data_dir, "policy_documents"))


def _union_collections(documents: DataFrame, manuals: DataFrame) -> DataFrame:
    collections = {"documents": documents.drop("embedding"), "manuals": manuals}
    return union_by_name(
        [df.withColumn("collection", F.lit(name)) for name, df in collections.items()]
    )


def read_policy_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current documents and any current lending manuals, tagged with a ``collection`` column."""
    manuals = get_current_documents(
        read_optional_table(spark, data_dir, "policy_manuals")
    )
    return _union_collections(read_current_documents(spark, data_dir), manuals)


def read_policy_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the texts from ``read_policy_texts`` plus all earlier revisions. Requires no join."""
    manuals = read_optional_table(spark, data_dir, "policy_manuals")
    return _union_collections(
        read_table(spark, data_dir, "policy_documents"), manuals
    ).filter(~F.col("is_removed"))


def read_policy_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and materialize the policy limits from ``read_policy_texts``."""
    return materialize(extract_policy_limits(read_policy_texts(spark, data_dir)))


def search_policy_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Search documents by keyword. Refresh and use the stored index if ``store_dir`` is given, otherwise scan once."""
    if store_dir is None:
        return search(
            build_temp_document_corpus(
                read_current_documents(spark, data_dir), queries
            ),
            queries,
            k,
        )
    index = KeywordIndex(Store(spark, store_dir))
    index.catch_up(read_table(spark, data_dir, "policy_documents"))
    return search(index.corpus(), queries, k)


def search_policy_passages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    queries: DataFrame,
    k: int,
) -> DataFrame:
    """Search passages by keyword, like ``search_policy_documents``, and include the text of each hit."""
    entries = keyword_search.build_passage_entries(
        passages(read_current_documents(spark, data_dir))
    )
    if store_dir is None:
        corpus = build_temp_corpus(entries, queries, PASSAGE_KEY)
    else:
        version = compute_library_version(
            read_table(spark, data_dir, "policy_documents")
        )
        corpus = get_or_build_corpus(
            Store(spark, store_dir), "passages", version, entries, PASSAGE_KEY
        )
    return keyword_search.with_passage_text(
        search(corpus, queries, k), corpus.entries.filter(is_header())
    )
