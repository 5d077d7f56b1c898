"""DuckDB SQL for individual lending rules, access policies and quality checks."""

from hearthbook.plans.compliance_sql import ALL_FLAGS
from hearthbook.plans.governance_sql import (
    GOVERNED_APPLICANT_PROFILES,
    GOVERNED_LOAN_APPLICATIONS,
)
from hearthbook.plans.quality_sql import DQ_REPORT
from hearthbook.plans.shared_sql import LTV, LOANS_WITH_APPLICANTS


def _rule_breach_sql(measure_column: str, flag: str) -> str:
    return f"""
    SELECT application_id, status, {measure_column}, list_contains([{ALL_FLAGS}], '{flag}') AS {flag.lower()} FROM {LOANS_WITH_APPLICANTS}"""


def _masked_column_sql(column: str) -> str:
    return f"SELECT applicant_id, {column} FROM ({GOVERNED_APPLICANT_PROFILES})"


def _dq_metric_sql(metric: str) -> str:
    return f"SELECT * FROM ({DQ_REPORT}) WHERE metric = '{metric}'"


LTV_BREACH = f"""
    SELECT application_id, status, {LTV} AS ltv_ratio,
        coalesce(ltv_ratio > CASE loan_purpose WHEN 'Investment' THEN 80 WHEN 'Owner-Occupier' THEN 90 END, false)
        AS ltv_breach
    FROM loan_applications"""
DTI_BREACH = _rule_breach_sql("dti_ratio", "DTI_BREACH")
CREDIT_SCORE_BREACH = _rule_breach_sql("credit_score", "CREDIT_SCORE_BREACH")
INCOME_MULTIPLE_BREACH = _rule_breach_sql("loan_amount", "INCOME_MULTIPLE_BREACH")

MASK_FULL_NAME = _masked_column_sql("full_name")
MASK_ANNUAL_INCOME = _masked_column_sql("annual_income")
MASK_CREDIT_SCORE = _masked_column_sql("credit_score")
MASK_MONTHLY_DEBT = _masked_column_sql("monthly_debt_obligations")
ROW_ACCESS_FILTER = (
    f"SELECT application_id, loan_purpose, status FROM ({GOVERNED_LOAN_APPLICATIONS})"
)

DQ_NULL_APPLICATION_ID = _dq_metric_sql("null_application_id")
DQ_DUPLICATE_APPLICATION_ID = _dq_metric_sql("duplicate_application_id")
DQ_NEGATIVE_LOAN_AMOUNT = _dq_metric_sql("negative_loan_amount")
DQ_LTV_OUT_OF_RANGE = _dq_metric_sql("ltv_out_of_range")
DQ_INVALID_STATUS = _dq_metric_sql("invalid_status")
DQ_ORPHAN_APPLICANT = _dq_metric_sql("orphan_applicant")
DQ_INVALID_CREDIT_SCORE = _dq_metric_sql("invalid_credit_score")
DQ_INVALID_EMPLOYMENT_TYPE = _dq_metric_sql("invalid_employment_type")
