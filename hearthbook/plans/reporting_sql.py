"""DuckDB SQL for portfolio reporting."""

from hearthbook.plans.shared_sql import (
    IS_VALID_STATUS,
    LTV,
    IS_OPEN_STATUS,
    loan_applicant_join_sql,
)


def risk_report(loans_table: str, applicants_table: str, logs_table: str) -> str:
    """Build the risk report query over the given tables."""
    return f"""
    WITH scored AS (
        SELECT *, sum(credit_score) OVER segment::DOUBLE / count(*) OVER segment AS segment_score
        FROM {applicants_table} WINDOW segment AS (PARTITION BY employment_type)),
    counted AS (
        SELECT *, (SELECT count(*) FROM {logs_table} AS log WHERE log.application_id = pair.application_id) AS exceptions
        FROM {loan_applicant_join_sql(loans_table, "scored")} AS pair WHERE {IS_VALID_STATUS})
    SELECT employment_type, loan_purpose,
        count(DISTINCT application_id) AS total_applications,
        sum(loan_amount)::DECIMAL(24,2) AS total_exposure,
        sum(ltv_ratio)::DOUBLE / count(ltv_ratio) AS avg_ltv_ratio,
        coalesce(sum(loan_amount) FILTER (status = 'Declined'), 0)::DECIMAL(24,2) AS declined_exposure,
        (100 * declined_exposure)::DOUBLE / nullif(total_exposure, 0)::DOUBLE AS decline_ratio_pct,
        any_value(segment_score) AS avg_credit_score,
        nullif(sum(exceptions), 0)::BIGINT AS total_exceptions
    FROM counted
    GROUP BY employment_type, loan_purpose
    ORDER BY decline_ratio_pct DESC NULLS LAST, employment_type, loan_purpose"""


PORTFOLIO_RISK_REPORT = risk_report(
    "loan_applications", "applicant_profiles", "exception_logs"
)

APPLICATION_EXCEPTION_COUNTS = """
    SELECT application_id, applicant_id, status,
        (SELECT nullif(count(*), 0) FROM exception_logs AS log WHERE log.application_id = loan.application_id)
            AS exception_count
    FROM loan_applications AS loan"""

SEGMENT_CREDIT_SCORE = """
    SELECT employment_type, sum(credit_score)::DOUBLE / count(*) AS avg_credit_score
    FROM applicant_profiles GROUP BY ALL"""

EXPOSURE_RECONCILIATION = f"""
    SELECT loan_purpose,
        sum(loan_amount)::DECIMAL(24,2) AS book_exposure,
        sum(if(is_known, 0, loan_amount))::DECIMAL(24,2) AS invalid_status_exposure,
        sum(if(is_known AND profiles = 0, loan_amount, 0))::DECIMAL(24,2) AS orphan_exposure,
        sum(if(is_known AND profiles > 1, (profiles - 1) * loan_amount, 0))::DECIMAL(24,2) AS double_counted_exposure,
        sum(if(is_known, profiles * loan_amount, 0))::DECIMAL(24,2) AS reported_exposure
    FROM (
        SELECT *, {IS_VALID_STATUS} AS is_known,
            (SELECT count(*) FROM applicant_profiles AS profile WHERE profile.applicant_id = loan.applicant_id)
                AS profiles
        FROM loan_applications AS loan)
    GROUP BY ALL"""

APPLICANT_EXPOSURE = f"""
    SELECT profile.applicant_id, annual_income,
        count(DISTINCT application_id) AS application_count,
        coalesce(sum(loan_amount), 0)::DECIMAL(24,2) AS total_loan_amount,
        sum(ltv_ratio)::DOUBLE / count(ltv_ratio) AS avg_ltv_ratio,
        coalesce(sum(loan_amount) > 6 * annual_income, false) AS over_income_multiple
    FROM (SELECT *, row_number() OVER () AS profile_no FROM applicant_profiles) AS profile
    LEFT JOIN (SELECT *, {LTV} AS ltv_ratio FROM loan_applications WHERE {IS_OPEN_STATUS}) USING (applicant_id)
    GROUP BY profile_no, profile.applicant_id, annual_income"""
