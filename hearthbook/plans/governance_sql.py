"""DuckDB SQL for the row-filtered and masked views served to restricted roles."""

from hearthbook.plans.compliance_sql import breach_view
from hearthbook.plans.reporting_sql import risk_report
from hearthbook.plans.shared_sql import IS_OPEN_STATUS, loan_applicant_join_sql

VISIBILITY_PREDICATE = f"{IS_OPEN_STATUS} AND loan_purpose = 'Owner-Occupier'"

GOVERNED_APPLICANT_PROFILES = """
    SELECT applicant_id, '***MASKED***' AS full_name, NULL::DECIMAL(12,2) AS annual_income,
        coalesce(shown, 450) AS credit_score, employment_type, NULL::DECIMAL(10,2) AS monthly_debt_obligations
    FROM applicant_profiles
    LEFT JOIN (VALUES (800, 850, 825), (740, 799, 770), (670, 739, 700), (580, 669, 625)) AS band(low, high, shown)
        ON credit_score BETWEEN low AND high"""

GOVERNED_LOAN_APPLICATIONS = (
    f"SELECT * FROM loan_applications WHERE {VISIBILITY_PREDICATE}"
)

GOVERNED_TABLES = f"""
    SELECT 'governed_loan_applications' AS view_name, count(*) AS visible_rows FROM ({GOVERNED_LOAN_APPLICATIONS})
    UNION ALL SELECT 'governed_applicant_profiles', count(*) FROM applicant_profiles
    UNION ALL SELECT 'governed_exception_logs', count(*) FROM exception_logs"""

_GOVERNED_SUBQUERIES = (
    f"({GOVERNED_LOAN_APPLICATIONS})",
    f"({GOVERNED_APPLICANT_PROFILES})",
)

GOVERNED_COMPLIANCE_BREACHES = breach_view(
    loan_applicant_join_sql(*_GOVERNED_SUBQUERIES)
)

GOVERNED_RISK_REPORT = risk_report(*_GOVERNED_SUBQUERIES, "exception_logs")
