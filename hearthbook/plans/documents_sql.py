"""DuckDB SQL for listing, labelling and chunking policy documents."""

from hearthbook.plans.shared_sql import CURRENT_DOCUMENTS

DOCUMENT_DIRECTORY_SCAN = """
    SELECT relative_path, octet_length(file_bytes) AS size_bytes, last_modified
    FROM policy_files WHERE ends_with(relative_path, '.pdf')"""

DOCUMENT_CATEGORIZE = """
    SELECT relative_path AS doc_filename, arg_max(title, place) AS doc_title, arg_max(category, place) AS doc_category
    FROM policy_files LEFT JOIN (VALUES
        (1, 'credit_score', 'Credit Score Requirements Policy', 'Credit Score Rules'),
        (2, 'loan_to_value', 'Loan-to-Value Ratio Policy', 'LTV Limits'),
        (3, 'debt_to_income', 'Debt-to-Income Ratio Policy', 'DTI Thresholds'),
        (4, 'employment_type', 'Employment Type Requirements Policy', 'Employment Type Requirements'),
        (5, 'loan_purpose', 'Loan Purpose Restrictions Policy', 'Loan Purpose Restrictions')
    ) AS label(place, pattern, title, category) ON relative_path LIKE '%' || pattern || '%'
    GROUP BY relative_path"""

DOCUMENT_CHUNK = rf"""
    SELECT doc_filename, (start // 160)::INTEGER AS chunk_no,
        array_to_string(words[start + 1:start + 200], ' ') AS chunk_text,
        least(200, len(words) - start)::INTEGER AS word_count, doc_title, doc_category
    FROM (
        SELECT *, unnest(range(0, len(words), 160)) AS start
        FROM (SELECT *, regexp_extract_all(doc_content, '[^ \t\n\v\f\r]+') AS words FROM {CURRENT_DOCUMENTS}))
    WHERE start = 0 OR start + 40 < len(words)"""
