"""DuckDB SQL for the control totals of the lending release."""

from hearthbook.plans.compliance_sql import breach_view
from hearthbook.plans.flagging_sql import in_review
from hearthbook.plans.governance_sql import VISIBILITY_PREDICATE
from hearthbook.plans.quality_sql import violation_counts_sql
from hearthbook.plans.reporting_sql import risk_report
from hearthbook.plans.shared_sql import INSERTS, LOAN_COLUMNS, loan_applicant_join_sql
from hearthbook.streaming.lending_sql import AUTO_FLAG_STREAM

LENDING_RELEASE_RUN = f"""
    WITH book AS (SELECT * FROM loan_applications UNION ALL SELECT {LOAN_COLUMNS} FROM {INSERTS}),
    flags AS ({AUTO_FLAG_STREAM}),
    flagged_book AS ({in_review("book", "flags")}),
    audit AS (SELECT application_id FROM exception_logs UNION ALL SELECT application_id FROM flags)
    SELECT 1 AS stage_no, 'governance' AS stage, count(*) AS total FROM book WHERE {VISIBILITY_PREDICATE}
    UNION ALL SELECT 2, 'auto_flag', count(*) FROM flags
    UNION ALL SELECT 3, 'compliance', count(*) FROM ({breach_view(loan_applicant_join_sql("flagged_book"))})
    UNION ALL SELECT 4, 'risk_report', coalesce(sum(total_exceptions), 0)::BIGINT
        FROM ({risk_report("flagged_book", "applicant_profiles", "audit")})
    UNION ALL SELECT 5, 'quality', sum(violations)::BIGINT FROM ({violation_counts_sql("flagged_book")})"""
