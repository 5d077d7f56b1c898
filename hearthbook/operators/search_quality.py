"""Relevance judgements and ranking metrics for evaluating search quality."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.keyword_search import FILTERS, HITS_PER_QUERY, passes_filters
from hearthbook.operators.scaling import skew_aware_join, union_by_name

RANKING_METRICS = ("precision_at_5", "reciprocal_rank", "ndcg_at_5")


def _filter_struct(category: Column, title: Column) -> Column:
    return F.struct(
        category.cast("string").alias("category"), title.cast("string").alias("title")
    )


def relevance_from_filters(
    requests: DataFrame, documents: DataFrame, hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each request's ``relevant_count`` and the relevant hits, treating documents that match its filters as relevant."""
    category = F.col("doc_category")
    title = F.col("doc_title")
    wildcard = F.lit(None)
    matching_filters = F.array_distinct(
        F.array(
            _filter_struct(category, title),
            _filter_struct(category, wildcard),
            _filter_struct(wildcard, title),
        )
    )
    relevant_counts = (
        documents.select(F.explode(matching_filters).alias("wish"))
        .groupBy("wish")
        .agg(F.count("*").alias("relevant_count"))
    )
    query_filters = requests.select("query_id", *FILTERS).dropna(
        "all", subset=list(FILTERS)
    )
    judged_queries = skew_aware_join(
        query_filters.withColumn("wish", _filter_struct(*map(F.col, FILTERS))),
        relevant_counts,
        "wish",
    )
    return judged_queries.select("query_id", "relevant_count"), hits.join(
        query_filters, "query_id"
    ).filter(passes_filters(query_filters))


def relevance_from_judgements(
    judgements: DataFrame, hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each query's ``relevant_count`` and the relevant hits, given relevant (``query_id``, ``doc_filename``) pairs."""
    relevant_pairs = judgements.select("query_id", "doc_filename").dropna().distinct()
    relevant_counts = relevant_pairs.groupBy("query_id").agg(
        F.count("*").alias("relevant_count")
    )
    return relevant_counts, hits.join(
        relevant_pairs, relevant_pairs.columns, "left_semi"
    )


def union_rankings(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the top ``HITS_PER_QUERY`` hits per query from each ranking, labelled with the ranking's ``method``."""
    all_hits = union_by_name(
        [hits.withColumn("method", F.lit(name)) for name, hits in rankings.items()]
    )
    return all_hits.filter(F.col("hit_rank") <= HITS_PER_QUERY)


def compute_ranking_metrics(
    judged_queries: DataFrame,
    methods: list[str],
    hits: DataFrame,
    relevant_hits: DataFrame,
) -> DataFrame:
    """Compute precision, reciprocal rank and NDCG for every judged query and method."""
    keys = ["query_id", "method"]
    hit_counts = hits.groupBy(keys).agg(F.count("*").cast("int").alias("hit_count"))
    relevance_scores = relevant_hits.groupBy(keys).agg(
        (F.count("*") / HITS_PER_QUERY).alias("precision_at_5"),
        (1 / F.min("hit_rank")).alias("reciprocal_rank"),
        F.sum(1 / F.log2(F.col("hit_rank") + 1)).alias("gain"),
    )
    ideal_dcg_by_count = F.lit(
        list(accumulate(1 / math.log2(rank + 2) for rank in range(HITS_PER_QUERY)))
    )
    ideal_dcg = ideal_dcg_by_count[
        F.least("relevant_count", F.lit(HITS_PER_QUERY)).cast("int") - 1
    ]
    query_methods = judged_queries.withColumn("method", F.explode(F.lit(methods)))
    metrics = (
        query_methods.join(hit_counts, keys, "left")
        .join(relevance_scores, keys, "left")
        .fillna(0)
    )
    return metrics.withColumn("ndcg_at_5", F.col("gain") / ideal_dcg).select(
        *keys, "relevant_count", "hit_count", *RANKING_METRICS
    )
