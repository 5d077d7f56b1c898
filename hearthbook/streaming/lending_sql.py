"""DuckDB SQL for the expected output of the lending streams after all input is processed."""

from hearthbook.plans.compliance_sql import with_breach_flags
from hearthbook.plans.flagging_sql import (
    SUCCESSFUL_REQUESTS,
    LTV_VIOLATION_PREDICATE,
    VIOLATION_REASON,
    log_id,
)
from hearthbook.plans.quality_sql import LOAN_VIOLATION_CONDITIONS
from hearthbook.plans.shared_sql import INSERTS, loan_applicant_join_sql

APPLICATION_INSERT_STREAM = f"SELECT * FROM {INSERTS}"

AUTO_FLAG_STREAM = f"""
    SELECT change_id, {log_id("'application-change:' || change_id")} AS log_id, application_id,
        {VIOLATION_REASON} AS flag_reason, time_bucket(INTERVAL 5 MINUTE, changed_at) + INTERVAL 5 MINUTE AS logged_at
    FROM {INSERTS} WHERE application_id IS NOT NULL AND {LTV_VIOLATION_PREDICATE}"""

COMPLIANCE_BREACH_STREAM = f"""
    SELECT change_id, application_id, applicant_id, ltv_ratio, dti_ratio, breach_flags, changed_at AS flagged_at
    FROM {with_breach_flags(loan_applicant_join_sql(INSERTS))} WHERE len(breach_flags) > 0"""

DQ_MONITOR_STREAM = f"""
    SELECT changed_at::DATE AS insert_date, count(*) AS inserts,
        count(*) FILTER (application_id IS NULL) AS null_application_id,
        count(application_id) FILTER (
            change_id > first_change_id OR application_id IN (SELECT application_id FROM loan_applications)
        ) AS reused_application_id,
        count(*) FILTER ({LOAN_VIOLATION_CONDITIONS["negative_loan_amount"]}) AS negative_loan_amount,
        count(*) FILTER ({LOAN_VIOLATION_CONDITIONS["ltv_out_of_range"]}) AS ltv_out_of_range,
        count(*) FILTER ({LOAN_VIOLATION_CONDITIONS["invalid_status"]}) AS invalid_status,
        count(*) FILTER ({LOAN_VIOLATION_CONDITIONS["orphan_applicant"]}) AS orphan_applicant
    FROM (SELECT *, min(change_id) OVER (PARTITION BY application_id) AS first_change_id FROM {INSERTS})
    GROUP BY insert_date"""

FLAG_REQUEST_STREAM = f"""
    SELECT application_id, count(*) AS flag_count, min(requested_at) AS first_flagged_at,
        max(requested_at) AS last_flagged_at, last(reason ORDER BY requested_at, request_id) AS last_reason
    FROM {SUCCESSFUL_REQUESTS} GROUP BY application_id"""
