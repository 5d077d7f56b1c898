"""DuckDB SQL for the expected output of the keyword index stream after all input is processed."""

from hearthbook.plans.search_sql import SEARCH_INDEX_BUILD

SEARCH_INDEX_STREAM = f"""
    SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count
    FROM ({SEARCH_INDEX_BUILD}) GROUP BY term"""
