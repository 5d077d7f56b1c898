"""DuckDB reference queries for the corpus jobs expressible in SQL, following their definitions rather than their algorithms."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_BLANK = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_NON_BLANK}) AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))]) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id, n_shingles, min(via) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links,
       min(via) = doc_id AS is_representative
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH
docs AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, {_ALPHANUMERIC}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASE}, {_ALPHANUMERIC}) AS w, least(len(w), 10) AS n FROM benchmark
),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN generate_series(1, len(w) - n + 1)]) AS wording
    FROM items WHERE n > 0
),
stretches AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - n + 1)) AS first_word,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN generate_series(1, len(w) - n + 1)]) AS wording
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + n)) AS word
    FROM stretches JOIN windows USING (wording)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
