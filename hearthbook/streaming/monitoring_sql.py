"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from hearthbook.plans.budgets_sql import BUDGET_THRESHOLDS
from hearthbook.plans.monitoring_sql import ALERT_BACKFILL, HEALTH_CHECK_WINDOWS
from hearthbook.plans.shared_sql import ALL_SPANS

TELEMETRY_INGEST_STREAM = f"""
    SELECT event_ts::DATE AS event_date, agent_name, count(*) AS spans, count(*) FILTER (is_request) AS requests,
        count(*) FILTER (received_at > event_ts + INTERVAL 10 MINUTE) AS late_spans,
        count(*) FILTER (
            json_type(CASE WHEN json_valid(record_attributes) THEN record_attributes END) IS DISTINCT FROM 'OBJECT'
        ) AS broken_spans
    FROM {ALL_SPANS} GROUP BY ALL"""

HEALTH_CHECK_STREAM = HEALTH_CHECK_WINDOWS

ALERT_STREAM = (
    f"SELECT * FROM ({ALERT_BACKFILL}) WHERE alert_name <> 'ALERT_COST_SPIKE'"
)

BUDGET_ENFORCEMENT_STREAM = BUDGET_THRESHOLDS
