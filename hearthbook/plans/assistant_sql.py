"""DuckDB SQL for the citations of failed policy checks and the answers to list questions."""

from hearthbook.plans.compliance_sql import VERDICTS
from hearthbook.plans.governance_sql import (
    GOVERNED_APPLICANT_PROFILES,
    GOVERNED_LOAN_APPLICATIONS,
)
from hearthbook.plans.search_sql import keyword_search_sql
from hearthbook.plans.shared_sql import LOANS_WITH_APPLICANTS, loan_applicant_join_sql

ASSESSMENT_CITATIONS = f"""
    WITH failures AS MATERIALIZED (
        SELECT *, row_number() OVER () AS query_id
        FROM (
            SELECT employment_type, loan_purpose, rule_name, count(*) AS failed_count, doc_category
            FROM {VERDICTS} WHERE verdict = 'FAIL' GROUP BY ALL)),
    questions AS (
        SELECT query_id, concat_ws(' ', doc_category, employment_type, loan_purpose) AS query_text,
            doc_category AS category_filter
        FROM failures)
    SELECT failures.* EXCLUDE (query_id), doc_filename, doc_title, score
    FROM failures LEFT JOIN ({keyword_search_sql("questions", "category_filter = doc_category", 1)}) USING (query_id)"""

_LIST_QUESTION_PATTERN = (
    r"^(?:show me|show|list) (?:applicants|borrowers|applications) with (?:an? )?(.+?) "
    r"(?:of )?(above|over|below|under|at least|at most) \$?([0-9,]+(?:\.[0-9]+)?)%?[ .?!]*$"
)

QUESTIONS_TO_ROWS = rf"""
    WITH parsed AS (
        SELECT DISTINCT question_id, coalesce(caller_role IN ('LENDING_ADMIN', 'ACCOUNTADMIN'), false) AS privileged,
            unnest(regexp_extract(trim(regexp_replace(lower(question_text), '[\s-]+', ' ', 'g')), '{_LIST_QUESTION_PATTERN}',
                ['named', 'side', 'figure']))
        FROM assessor_questions),
    requests AS (
        SELECT
            CASE WHEN named SIMILAR TO '(ltv|loan to value)( ratio)?' THEN 'ltv_ratio'
                WHEN named SIMILAR TO '(dti|debt to income)( ratio)?' THEN 'dti_ratio'
                WHEN named IN ('credit score', 'credit rating', 'fico', 'fico score') THEN 'credit_score'
                WHEN named IN ('annual income', 'income', 'yearly income', 'salary') THEN 'annual_income'
                WHEN named SIMILAR TO '(loan|requested|mortgage) amount|loan value|principal' THEN 'loan_amount'
            END AS field,
            CASE side WHEN 'at least' THEN '>=' WHEN 'at most' THEN '<='
                ELSE if(side IN ('above', 'over'), '>', '<') END AS comparison,
            TRY_CAST(replace(figure, ',', '') AS DECIMAL(18,2)) AS bound, privileged, count(*) AS ask_count
        FROM parsed GROUP BY ALL),
    figures AS (
        SELECT privileged, application_id, applicant_id, full_name,
            unnest(['ltv_ratio', 'dti_ratio', 'credit_score', 'annual_income', 'loan_amount']) AS field,
            unnest([ltv_ratio, dti_ratio, credit_score, annual_income, loan_amount])::DECIMAL(18,2) AS observed
        FROM (
            SELECT true AS privileged, * FROM {LOANS_WITH_APPLICANTS} UNION ALL BY NAME SELECT false AS privileged, *
            FROM {loan_applicant_join_sql(f"({GOVERNED_LOAN_APPLICATIONS})", f"({GOVERNED_APPLICANT_PROFILES})")}))
    SELECT requests.*, application_id, applicant_id, full_name, observed
    FROM requests JOIN figures USING (privileged, field)
    WHERE CASE comparison WHEN '>' THEN observed > bound WHEN '<' THEN observed < bound
        WHEN '>=' THEN observed >= bound ELSE observed <= bound END"""
