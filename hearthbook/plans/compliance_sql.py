"""DuckDB SQL for the compliance jobs."""

from hearthbook.plans.shared_sql import AS_OF, IS_OPEN_STATUS, LOANS_WITH_APPLICANTS

RATIO_FLAGS = """
    CASE WHEN ltv_ratio > CASE loan_purpose WHEN 'Investment' THEN 80 WHEN 'Owner-Occupier' THEN 90 END
        THEN 'LTV_BREACH' END,
    CASE WHEN dti_ratio > 40 THEN 'DTI_BREACH' END"""

ALL_FLAGS = f"""{RATIO_FLAGS},
    CASE WHEN credit_score < CASE employment_type WHEN 'PAYG' THEN 620 WHEN 'Self-Employed' THEN 680 END
        THEN 'CREDIT_SCORE_BREACH' END,
    CASE WHEN loan_amount > 6 * annual_income THEN 'INCOME_MULTIPLE_BREACH' END"""


def with_breach_flags(applications: str, flags: str = ALL_FLAGS) -> str:
    """Return a subquery that filters to open applications and adds a ``breach_flags`` column."""
    return f"(SELECT *, [flag FOR flag IN [{flags}] IF flag IS NOT NULL] AS breach_flags FROM {applications} WHERE {IS_OPEN_STATUS})"


def breach_view(applications: str, flags: str = RATIO_FLAGS) -> str:
    """Return the compliance view query over ``applications``, a relation of loans joined to their applicants."""
    return f"""
    SELECT application_id, applicant_id, full_name, loan_amount, property_value, loan_purpose, status,
        ltv_ratio, dti_ratio, credit_score, employment_type, breach_flags, {AS_OF} AS flagged_at
    FROM {with_breach_flags(applications, flags)} WHERE len(breach_flags) > 0"""


COMPLIANCE_BREACHES = breach_view(LOANS_WITH_APPLICANTS)

COMPLIANCE_BREACHES_ALL_RULES = breach_view(LOANS_WITH_APPLICANTS, ALL_FLAGS)

VERDICTS = f"""(
    WITH pairs AS {LOANS_WITH_APPLICANTS},
    checks AS (
        SELECT *, 'ltv' AS rule_name, ltv_ratio AS observed, 'LTV Limits' AS doc_category,
            CASE loan_purpose WHEN 'Investment' THEN 80 WHEN 'Owner-Occupier' THEN 90 END::DECIMAL(18,2) AS threshold
        FROM pairs
        UNION ALL SELECT *, 'dti', dti_ratio, 'DTI Thresholds', 40 FROM pairs
        UNION ALL SELECT *, 'credit_score', credit_score, 'Credit Score Rules',
            CASE employment_type WHEN 'PAYG' THEN 620 WHEN 'Self-Employed' THEN 680 END FROM pairs
        UNION ALL SELECT *, 'income_multiple', loan_amount, 'DTI Thresholds', 6 * annual_income FROM pairs)
    SELECT *,
        CASE WHEN observed IS NULL THEN 'UNKNOWN'
            WHEN if(rule_name = 'credit_score', observed < threshold, observed > threshold) THEN 'FAIL'
            ELSE 'PASS' END AS verdict
    FROM checks WHERE threshold IS NOT NULL)"""

POLICY_ASSESSMENT = f"""
    SELECT application_id, applicant_id, rule_name, observed, threshold, verdict, doc_category,
        CASE WHEN verdict = 'FAIL' THEN concat_ws(' ', 'Rule', rule_name, 'failed:', observed, 'is',
            if(rule_name = 'credit_score', 'below the minimum', 'above the limit'), threshold) END AS proposed_reason
    FROM {VERDICTS}"""

BREACH_EXPOSURE_BY_SEGMENT = f"""
    WITH totals AS (
        SELECT *, sum(loan_amount) OVER (PARTITION BY employment_type, loan_purpose)::DECIMAL(24,2) AS segment_exposure
        FROM {with_breach_flags(LOANS_WITH_APPLICANTS)})
    SELECT employment_type, loan_purpose, breach_flag, count(DISTINCT application_id) AS breach_applications,
        sum(loan_amount)::DECIMAL(24,2) AS breach_exposure, segment_exposure,
        (100 * sum(loan_amount))::DOUBLE / nullif(segment_exposure, 0)::DOUBLE AS breach_share_pct
    FROM (SELECT *, unnest(breach_flags) AS breach_flag FROM totals)
    GROUP BY employment_type, loan_purpose, breach_flag, segment_exposure"""

UNFLAGGED_BREACHES = f"""
    SELECT application_id,
        [flag FOR flag IN ['LTV_BREACH', 'DTI_BREACH', 'CREDIT_SCORE_BREACH', 'INCOME_MULTIPLE_BREACH']
            IF list_contains(seen, flag)] AS breach_flags,
        loan_amount, auto_detectable
    FROM (
        SELECT application_id, flatten(list(breach_flags)) AS seen, max(loan_amount) AS loan_amount,
            count(*) FILTER (status = 'Pending' AND property_value > 0 AND ltv_ratio > 90) > 0 AS auto_detectable
        FROM {with_breach_flags(LOANS_WITH_APPLICANTS)} ANTI JOIN exception_logs USING (application_id)
        WHERE len(breach_flags) > 0 AND application_id IS NOT NULL
        GROUP BY application_id)"""
