"""DuckDB SQL for indexing and exact search."""

from hearthbook.plans.documents_sql import DOCUMENT_CHUNK
from hearthbook.plans.shared_sql import CURRENT_DOCUMENTS, tokens

TOKENISED_DOCUMENTS = f"(SELECT *, {tokens('doc_title')} || {tokens('doc_content')} AS terms FROM {CURRENT_DOCUMENTS})"
FILTER_CONDITION = """(category_filter IS NULL OR category_filter = doc_category)
    AND (title_filter IS NULL OR title_filter = doc_title)"""

_DOCUMENT_COLUMNS = "doc_filename, doc_title, doc_category"


def _postings(texts: str, columns: str) -> str:
    return f"""(
        SELECT term, count(*) AS term_count, doc_length, {columns}
        FROM (SELECT unnest(terms) AS term, len(terms) AS doc_length, {columns} FROM {texts}) GROUP BY ALL)"""


def _top_k_sql(scores_sql: str, columns: str, k: int) -> str:
    return f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, {columns})::INTEGER AS hit_rank,
        * EXCLUDE (query_id)
    FROM ({scores_sql}) QUALIFY hit_rank <= {k}"""


def keyword_search_sql(
    queries_table: str,
    condition: str,
    k: int,
    texts: str = TOKENISED_DOCUMENTS,
    columns: str = _DOCUMENT_COLUMNS,
) -> str:
    """Build SQL that returns the top ``k`` texts per query by BM25 score."""
    scores_sql = f"""
        WITH texts AS MATERIALIZED {texts},
        weighted AS (
            SELECT *, count(*) OVER (PARTITION BY term) AS holders,
                ln(1 + ((SELECT count(*) FROM texts) - holders + 0.5) / (holders + 0.5)) * term_count * 2.2
                / (term_count + 1.2 * (0.25 + 0.75 * doc_length / (SELECT avg(len(terms)) FROM texts))) AS weight
            FROM {_postings("texts", columns)})
        SELECT query_id, {columns}, round(sum(weight), 6) AS score
        FROM (SELECT *, unnest(list_distinct({tokens("query_text")})) AS term FROM {queries_table})
        JOIN weighted USING (term) WHERE {condition} GROUP BY ALL"""
    return _top_k_sql(scores_sql, columns, k)


def _valid_vectors_sql(table: str, alias: str) -> str:
    return f"""(
        SELECT *, embedding::DOUBLE[] AS {alias} FROM {table}
        WHERE len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([1 FOR x IN embedding IF x <> 0]) > 0)"""


def _vector_search_sql(condition: str, k: int) -> str:
    scores_sql = f"""
        SELECT query_id, {_DOCUMENT_COLUMNS}, round(list_cosine_similarity(asked, held), 6) + 0 AS score
        FROM {_valid_vectors_sql("search_requests", "asked")}
        JOIN {_valid_vectors_sql(CURRENT_DOCUMENTS, "held")} ON len(asked) = len(held) WHERE {condition}"""
    return _top_k_sql(scores_sql, _DOCUMENT_COLUMNS, k)


def _hybrid_search_sql(condition: str) -> str:
    scores_sql = f"""
        SELECT query_id, {_DOCUMENT_COLUMNS}, round(sum(1 / (60 + hit_rank)), 9) AS score,
            max(hit_rank) FILTER (by_keywords) AS keyword_rank, max(hit_rank) FILTER (NOT by_keywords) AS vector_rank
        FROM (
            SELECT *, true AS by_keywords FROM ({keyword_search_sql("search_requests", condition, 50)})
            UNION ALL SELECT *, false FROM ({_vector_search_sql(condition, 50)}))
        GROUP BY ALL"""
    return _top_k_sql(scores_sql, _DOCUMENT_COLUMNS, 5)


SEARCH_INDEX_BUILD = f"""
    SELECT term, doc_filename, term_count, doc_length, doc_title, doc_category
    FROM {_postings(TOKENISED_DOCUMENTS, _DOCUMENT_COLUMNS)}"""

SEARCH_INDEX_REFRESH = f"""
    SELECT term, doc_filename, term_count, doc_length, doc_title, doc_category, revision_id,
        changed_at >= TIMESTAMP '2025-03-01' AS refreshed
    FROM {_postings(TOKENISED_DOCUMENTS, f"{_DOCUMENT_COLUMNS}, revision_id, changed_at")}"""

POLICY_SEARCH = keyword_search_sql("search_requests", "true", 5)

POLICY_SEARCH_FILTERED = keyword_search_sql("search_requests", FILTER_CONDITION, 5)

PASSAGE_SEARCH = keyword_search_sql(
    "search_requests",
    "true",
    5,
    texts=f"(SELECT *, {tokens('chunk_text')} AS terms FROM ({DOCUMENT_CHUNK}))",
    columns="doc_filename, chunk_no, chunk_text, doc_title, doc_category",
)

POLICY_SEARCH_SEMANTIC = _vector_search_sql("true", 5)

POLICY_SEARCH_HYBRID = _hybrid_search_sql(FILTER_CONDITION)

SEARCH_QUALITY_REPORT = f"""
    WITH relevant AS (
        SELECT query_id, doc_filename FROM search_requests JOIN {CURRENT_DOCUMENTS} ON {FILTER_CONDITION}
        WHERE coalesce(category_filter, title_filter) IS NOT NULL),
    judged AS (
        SELECT query_id, unnest(['keyword', 'semantic', 'hybrid']) AS method, count(*) AS relevant_count
        FROM relevant GROUP BY query_id),
    hits AS (
        SELECT *,
            if((query_id, doc_filename) IN (SELECT (query_id, doc_filename) FROM relevant), hit_rank, NULL) AS good
        FROM (
            SELECT query_id, 'keyword' AS method, hit_rank, doc_filename FROM ({POLICY_SEARCH})
            UNION ALL SELECT query_id, 'semantic', hit_rank, doc_filename FROM ({POLICY_SEARCH_SEMANTIC})
            UNION ALL SELECT query_id, 'hybrid', hit_rank, doc_filename FROM ({_hybrid_search_sql("true")})))
    SELECT query_id, method, relevant_count, count(hit_rank)::INTEGER AS hit_count, count(good) / 5 AS precision_at_5,
        coalesce(1 / min(good), 0) AS reciprocal_rank,
        coalesce(sum(1 / log2(good + 1)), 0)
        / list_sum([1 / log2(place + 2) FOR place IN range(least(relevant_count, 5))]) AS ndcg_at_5
    FROM judged LEFT JOIN hits USING (query_id, method) GROUP BY query_id, method, relevant_count"""
