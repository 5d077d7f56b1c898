"""DuckDB SQL for the loan book update jobs."""

from hearthbook.plans.shared_sql import INSERTS, LOAN_COLUMNS, LTV

LTV_VIOLATION_PREDICATE = f"status = 'Pending' AND property_value > 0 AND {LTV} > 90"
VIOLATION_REASON = f"replace('Auto-detected LTV violation: LTV ratio ?% exceeds 90% policy limit', '?', {LTV}::VARCHAR)"


def log_id(key_expr: str) -> str:
    """Return a SQL expression that formats the MD5 digest of ``key_expr`` as a UUID."""
    return rf"regexp_replace(md5({key_expr}), '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '\1-\2-3\3-8\4-\5')"


_VALIDATED_REQUESTS = """(
    SELECT DISTINCT *, CASE
        WHEN (caller_role IN ('LENDING_ADMIN', 'ACCOUNTADMIN')) IS NOT TRUE THEN 'denied'
        WHEN (application_id IN (SELECT application_id FROM loan_applications)) IS NOT TRUE THEN 'not_found'
        WHEN reason IS NULL OR length(reason) > 2000 THEN 'bad_reason'
        ELSE 'flagged' END AS outcome
    FROM flag_requests)"""

SUCCESSFUL_REQUESTS = f"(SELECT * FROM {_VALIDATED_REQUESTS} WHERE outcome = 'flagged')"

FLAG_OUTCOMES = f"""
    SELECT request_id, application_id, outcome, CASE outcome
        WHEN 'flagged'
            THEN printf('Application %s successfully flagged for exception review. Reason: %s', application_id, reason)
        WHEN 'not_found'
            THEN printf('Error: Application %s not found in LOAN_APPLICATIONS.', coalesce(application_id, 'None'))
        END AS message
    FROM {_VALIDATED_REQUESTS}"""

FLAG_APPLICATIONS = FLAG_OUTCOMES


def in_review(loans: str, flags: str) -> str:
    """Return a query over ``loans`` with the status set to 'Exception Review' for applications in ``flags``."""
    return f"""
    SELECT * REPLACE (
        CASE WHEN application_id IN (SELECT application_id FROM {flags}) THEN 'Exception Review' ELSE status END
        AS status)
    FROM {loans}"""


FLAG_STATUS_UPDATE = in_review("loan_applications", SUCCESSFUL_REQUESTS)

FLAG_AUDIT_LOG = f"""
    SELECT log_id, NULL::BIGINT AS request_id, application_id, flag_reason, logged_at FROM exception_logs
    UNION ALL
    SELECT {log_id("'flag-request:' || request_id")}, request_id, application_id, reason, requested_at
    FROM {SUCCESSFUL_REQUESTS}"""

DETECT_LTV_VIOLATIONS = f"""
    SELECT application_id, {LTV} AS ltv_ratio, {VIOLATION_REASON} AS flag_reason
    FROM loan_applications WHERE {LTV_VIOLATION_PREDICATE}"""

LTV_SCAN_SUMMARY = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, changed_at) + INTERVAL 5 MINUTE AS scan_ts,
        count(*) AS new_applications, count(*) FILTER ({LTV_VIOLATION_PREDICATE}) AS flagged_count,
        printf('LTV violation scan complete. Flagged %d application(s).', flagged_count) AS message
    FROM {INSERTS} GROUP BY scan_ts"""

MERGE_APPLICATION_CHANGES = f"""
    WITH last_change AS (
        SELECT DISTINCT ON (application_id) * FROM application_changes
        WHERE application_id IS NOT NULL AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
        ORDER BY application_id, changed_at DESC, change_id DESC)
    SELECT {LOAN_COLUMNS} FROM loan_applications ANTI JOIN last_change USING (application_id)
    UNION ALL
    SELECT {LOAN_COLUMNS} FROM last_change WHERE change_type <> 'DELETE'"""

AUDIT_RECONCILIATION = """
    SELECT application_id, CASE
            WHEN logs IS NULL AND in_review THEN 'missing_audit'
            WHEN logs > 0 AND in_review IS NULL THEN 'unknown_application'
            WHEN logs > 0 AND NOT in_review THEN 'not_in_review' END AS finding,
        coalesce(logs, 0) AS exception_count, last_logged_at
    FROM (SELECT application_id, bool_or(status = 'Exception Review') AS in_review FROM loan_applications GROUP BY ALL)
    FULL JOIN (
        SELECT application_id, count(*) AS logs, max(logged_at) AS last_logged_at FROM exception_logs GROUP BY ALL
    ) USING (application_id)
    WHERE application_id IS NOT NULL AND finding IS NOT NULL"""
