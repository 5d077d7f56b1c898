"""DuckDB SQL for the data quality jobs."""

from hearthbook.plans.shared_sql import IS_VALID_STATUS, LOAN_COLUMNS, IS_OPEN_STATUS

LOAN_VIOLATION_CONDITIONS = {
    "null_application_id": "application_id IS NULL",
    "duplicate_application_id": "count(application_id) OVER (PARTITION BY application_id) > 1",
    "negative_loan_amount": "loan_amount <= 0",
    "ltv_out_of_range": "loan_amount / nullif(property_value, 0) > 1",
    "invalid_status": f"NOT {IS_VALID_STATUS}",
    "orphan_applicant": "(applicant_id IN (SELECT applicant_id FROM applicant_profiles)) IS NOT TRUE",
}
APPLICANT_VIOLATION_CONDITIONS = {
    "invalid_credit_score": "credit_score NOT BETWEEN 300 AND 850",
    "invalid_employment_type": "employment_type NOT IN ('PAYG', 'Self-Employed')",
}


def _failed_rows_sql(table: str, conditions: dict[str, str]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"""(
        SELECT *, [name FOR name IN names IF name IS NOT NULL] AS failed_checks
        FROM (SELECT *, [{case_exprs}] AS names FROM {table}) WHERE len(failed_checks) > 0)"""


def violation_counts_sql(loans_table: str) -> str:
    """Build the data quality report query using the given loan table."""
    return " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, '{name}' AS metric,
            count({"DISTINCT application_id" if name == "duplicate_application_id" else "*"}) AS violations
        FROM (SELECT *, {condition} AS fails FROM {table}) WHERE fails"""
        for table_name, table, conditions in (
            ("loan_applications", loans_table, LOAN_VIOLATION_CONDITIONS),
            (
                "applicant_profiles",
                "applicant_profiles",
                APPLICANT_VIOLATION_CONDITIONS,
            ),
        )
        for name, condition in conditions.items()
    )


DQ_REPORT = violation_counts_sql("loan_applications")

DQ_FAILED_LOANS = f"SELECT {LOAN_COLUMNS}, failed_checks FROM {_failed_rows_sql('loan_applications', LOAN_VIOLATION_CONDITIONS)}"

DQ_FAILED_APPLICANTS = f"""
    SELECT applicant_id, credit_score, employment_type, failed_checks, open_loans, open_exposure
    FROM {_failed_rows_sql("applicant_profiles", APPLICANT_VIOLATION_CONDITIONS)} AS profile, LATERAL (
        SELECT count(*) AS open_loans, coalesce(sum(loan_amount), 0)::DECIMAL(24,2) AS open_exposure
        FROM loan_applications AS loan WHERE loan.applicant_id = profile.applicant_id AND {IS_OPEN_STATUS})"""

DQ_DUPLICATE_APPLICATIONS = """
    SELECT application_id, count(*) AS row_count,
        count(DISTINCT (applicant_id, loan_amount, property_value, loan_purpose, status)) AS version_count,
        count(DISTINCT applicant_id) AS applicant_count, list_sort(list(DISTINCT status)) AS statuses
    FROM loan_applications WHERE application_id IS NOT NULL
    GROUP BY application_id HAVING count(*) > 1"""
