"""DuckDB SQL for the baseline, the health checks and the alerts."""

from hearthbook.plans import telemetry_sql
from hearthbook.plans.shared_sql import (
    AS_OF,
    IS_AGENT_OR_TOOL_ERROR,
    METERING,
    REQUESTS,
    percentile_sql,
    rounded_quotient_sql,
)

_LAST_HOUR_FILTER = f"event_ts >= {AS_OF} - INTERVAL 1 HOUR AND event_ts < {AS_OF}"

_COST_BASELINE = f"""(
    SELECT {rounded_quotient_sql("sum(credits_used)", "count(credits_used)", 6, "DECIMAL(18,6)")}
    FROM {METERING} WHERE start_time >= {AS_OF} - INTERVAL 30 DAY AND start_time < {AS_OF})"""

BASELINE_METRICS = f"""
    SELECT {AS_OF} AS baseline_captured_at, 'LENDING_AGENT' AS agent_name, *, {_COST_BASELINE} AS avg_daily_credits
    FROM (
        SELECT {telemetry_sql.BASELINE_MEASURES}
        FROM {telemetry_sql.SPANS_WITH_REQUEST_DURATIONS} WHERE agent_name = 'LENDING_AGENT')"""

_HEALTH_MEASURES = f"""
    count(event_ts) AS requests_last_hour,
    CASE WHEN count(event_ts) > 0 THEN count(*) FILTER (status_desc = 'ERROR') END AS errors_last_hour,
    round({percentile_sql(0.5)})::BIGINT AS p50_ms_last_hour,
    round({percentile_sql(0.95)})::BIGINT AS p95_ms_last_hour,
    {rounded_quotient_sql("100 * errors_last_hour", "requests_last_hour", 2, "DECIMAL(5,2)")} AS error_rate_pct"""

HEALTH_CHECK = f"SELECT {AS_OF} AS check_ts, {_HEALTH_MEASURES} FROM {REQUESTS} WHERE {_LAST_HOUR_FILTER}"

HEALTH_CHECK_BACKFILL = f"""
    WITH requests AS (SELECT *, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS check_ts FROM {REQUESTS}),
    hours AS (SELECT unnest(generate_series(min(check_ts), max(check_ts), INTERVAL 1 HOUR)) AS check_ts FROM requests)
    SELECT check_ts, {_HEALTH_MEASURES} FROM hours LEFT JOIN requests USING (check_ts) GROUP BY check_ts"""

HEALTH_CHECK_WINDOWS = (
    f"SELECT * FROM ({HEALTH_CHECK_BACKFILL}) WHERE requests_last_hour > 0"
)

_WINDOWED_REQUESTS = f"""(
    SELECT *, time_bucket(INTERVAL 30 MINUTE, event_ts) + unnest([INTERVAL 30 MINUTE, INTERVAL 1 HOUR]) AS fired_at
    FROM {REQUESTS})"""

ALERT_WINDOWS = f"""
    SELECT *, coalesce(observed > threshold, false) AS fires FROM (
        SELECT 'ALERT_LATENCY_DEGRADATION' AS alert_name, fired_at, {percentile_sql(0.95)}::DOUBLE AS observed,
            (SELECT 2 * round({percentile_sql(0.95)}) FROM {REQUESTS})::DOUBLE AS threshold
        FROM {_WINDOWED_REQUESTS} GROUP BY fired_at
        UNION ALL
        SELECT 'ALERT_ERROR_SPIKE', fired_at,
            if(count(*) >= 3, {rounded_quotient_sql(f"100 * count(*) FILTER {IS_AGENT_OR_TOOL_ERROR}", "count(*)", 2, "DOUBLE")}, NULL), 10
        FROM {_WINDOWED_REQUESTS} GROUP BY fired_at
        UNION ALL
        SELECT 'ALERT_COST_SPIKE', (start_time::DATE + 1)::TIMESTAMP AS fired_at, sum(credits_used)::DOUBLE,
            (2 * {_COST_BASELINE})::DOUBLE
        FROM {METERING} GROUP BY fired_at)"""

ALERT_BACKFILL = f"SELECT * EXCLUDE (fires) FROM ({ALERT_WINDOWS}) WHERE fires"


def _alert_sql(alert_name: str, subject: str, message_template: str) -> str:
    return f"""
    SELECT *, '{subject}' AS subject, printf('{message_template}', observed::VARCHAR, threshold::VARCHAR) AS message
    FROM ({ALERT_BACKFILL}) WHERE alert_name = '{alert_name}' AND fired_at = {AS_OF}"""


ALERT_LATENCY = _alert_sql(
    "ALERT_LATENCY_DEGRADATION",
    "Assistant is slow",
    "The last hour''s p95 latency is %s ms; the limit is %s ms.",
)

ALERT_ERROR_SPIKE = _alert_sql(
    "ALERT_ERROR_SPIKE",
    "Assistant requests are failing",
    "%s%% of the last hour''s requests failed; the limit is %s%%.",
)

ALERT_COST_SPIKE = _alert_sql(
    "ALERT_COST_SPIKE",
    "Assistant spending is high",
    "The last day used %s credits; the limit is %s.",
)

OPS_MONITORING_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({statement})"
    for name, statement in {
        "agent_latency": telemetry_sql.AGENT_LATENCY,
        "agent_errors": telemetry_sql.AGENT_ERRORS,
        "agent_cost": telemetry_sql.AGENT_COST,
        "agent_tool_usage": telemetry_sql.AGENT_TOOL_USAGE,
        "agent_quality": telemetry_sql.AGENT_QUALITY,
        "baseline_metrics": BASELINE_METRICS,
        "health_check": HEALTH_CHECK,
        "alert_latency": ALERT_LATENCY,
        "alert_error_spike": ALERT_ERROR_SPIKE,
        "alert_cost_spike": ALERT_COST_SPIKE,
    }.items()
)
