"""DuckDB SQL for the semantic model queries."""

from hearthbook.plans.shared_sql import DTI, LTV, IS_OPEN_STATUS, LOANS_WITH_APPLICANTS

_APPLICANT_METRICS = """
    count(DISTINCT applicant_id) AS applicant_count,
    sum(credit_score)::DOUBLE / count(*) AS avg_credit_score,
    sum(annual_income)::DOUBLE / count(*) AS avg_annual_income"""

_LOAN_METRICS = """
    count(DISTINCT application_id) AS application_count,
    count(DISTINCT application_id) FILTER (status = 'Pending') AS pending_count,
    sum(loan_amount)::DECIMAL(24,2) AS total_loan_amount,
    sum(loan_amount)::DOUBLE / count(*) AS avg_loan_amount,
    sum(ltv_ratio)::DOUBLE / count(ltv_ratio) AS avg_ltv_ratio"""


def _native_grain_metrics_sql(
    metric_columns: str, group_columns: str, condition: str
) -> str:
    """Build a metrics query that deduplicates by source row number per group, so join fan-out does not double count."""
    return f"""
    WITH joined AS MATERIALIZED (
        SELECT *, {LTV} AS ltv_ratio
        FROM (SELECT *, row_number() OVER () AS loan_no FROM loan_applications)
        JOIN (SELECT *, row_number() OVER () AS profile_no FROM applicant_profiles) USING (applicant_id)
        WHERE {condition})
    SELECT {group_columns}, {metric_columns}
    FROM (SELECT {group_columns}, {_APPLICANT_METRICS}
          FROM (SELECT DISTINCT ON ({group_columns}, profile_no) * FROM joined) GROUP BY ALL)
    JOIN (SELECT {group_columns}, {_LOAN_METRICS}
          FROM (SELECT DISTINCT ON ({group_columns}, loan_no) * FROM joined) GROUP BY ALL) USING ({group_columns})"""


SEMANTIC_QUERY = _native_grain_metrics_sql(
    """avg_credit_score, avg_annual_income, applicant_count, application_count, avg_loan_amount,
    total_loan_amount, avg_ltv_ratio, pending_count""",
    "employment_type, loan_purpose",
    IS_OPEN_STATUS,
)

SEMANTIC_SYNONYM_QUERY = _native_grain_metrics_sql(
    "avg_credit_score, avg_annual_income, total_loan_amount",
    "employment_type, status",
    "true",
)

APPLICANT_METRICS = (
    f"SELECT employment_type, {_APPLICANT_METRICS} FROM applicant_profiles GROUP BY ALL"
)

LOAN_METRICS = f"""
    SELECT loan_purpose, {_LOAN_METRICS} FROM (SELECT *, {LTV} AS ltv_ratio FROM loan_applications) GROUP BY ALL"""

STATUS_DISTRIBUTION = """
    SELECT status, count(DISTINCT application_id) AS application_count FROM loan_applications GROUP BY ALL"""

LTV_RATIO = f"SELECT *, {LTV} AS ltv_ratio FROM loan_applications"

DTI_RATIO = f"SELECT applicant_id, annual_income, monthly_debt_obligations, {DTI} AS dti_ratio FROM applicant_profiles"

LOAN_APPLICANT_JOIN = f"""
    SELECT applicant_id, application_id, loan_amount, property_value, loan_purpose, status, ltv_ratio, full_name,
        annual_income, credit_score, employment_type, monthly_debt_obligations, dti_ratio
    FROM {LOANS_WITH_APPLICANTS}"""

APPLICATION_RATIOS = f"""
    SELECT application_id, applicant_id, loan_purpose, status, employment_type, loan_amount, property_value,
        annual_income, monthly_debt_obligations, ltv_ratio, dti_ratio
    FROM {LOANS_WITH_APPLICANTS}"""

HIGH_LTV_APPLICANTS = f"""
    SELECT applicant_id, full_name, application_id, loan_purpose, status, loan_amount, property_value, ltv_ratio
    FROM {LOANS_WITH_APPLICANTS} WHERE ltv_ratio > 80"""

APPLICATION_LOOKUP = f"""
    SELECT application_id, applicant_id, employment_type, loan_purpose, ltv_ratio, dti_ratio, credit_score
    FROM {LOANS_WITH_APPLICANTS} WHERE application_id IN (SELECT application_id FROM flag_requests)"""
