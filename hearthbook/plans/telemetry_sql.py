"""DuckDB SQL for the telemetry and metering views."""

from hearthbook.plans.shared_sql import (
    ALL_SPANS,
    HAS_ANY_ERROR,
    IS_AGENT_OR_TOOL_ERROR,
    METERING,
    REQUESTS,
    SPANS,
    percentile_sql,
    rounded_quotient_sql,
)

BASELINE_MEASURES = f"""
    count(*) FILTER (is_request) AS total_requests,
    round({percentile_sql(0.5)})::BIGINT AS latency_p50_ms,
    round({percentile_sql(0.95)})::BIGINT AS latency_p95_ms,
    round({percentile_sql(0.99)})::BIGINT AS latency_p99_ms,
    {rounded_quotient_sql("sum(duration_ms)", "count(duration_ms)", 0, "BIGINT")} AS latency_avg_ms,
    count(*) FILTER {IS_AGENT_OR_TOOL_ERROR} AS error_count,
    {rounded_quotient_sql("100 * error_count", "total_requests", 2, "DECIMAL(12,2)")} AS error_rate_pct"""

SPANS_WITH_REQUEST_DURATIONS = f"(SELECT * REPLACE (if(is_request, duration_ms, NULL) AS duration_ms) FROM {ALL_SPANS})"

TELEMETRY_SPANS = f"""
    SELECT event_ts, span_name, span_type, request_id, duration_ms, status, status_code, status_desc,
        tool_name, tool_status, sql_status, user_name
    FROM {SPANS}"""

AGENT_LATENCY = f"""
    SELECT event_ts, request_id, duration_ms,
        {rounded_quotient_sql("duration_ms", "1000", 2, "DECIMAL(18,2)")} AS duration_sec,
        status, status_code, status_desc, question[:200] AS user_message_preview, user_name
    FROM {REQUESTS}"""

AGENT_ERRORS = f"""
    SELECT event_ts, request_id, tool_name, tool_status, tool_status_code, error_detail, sql_query,
        sql_error_detail, user_name
    FROM {SPANS} WHERE {HAS_ANY_ERROR}"""

AGENT_TOOL_USAGE = f"""
    SELECT event_ts::DATE AS event_date, span_name, count(*) AS call_count
    FROM {SPANS} WHERE starts_with(span_name, 'ToolCall-')
    GROUP BY ALL ORDER BY event_date DESC, call_count DESC, span_name"""

AGENT_QUALITY = f"""
    SELECT event_ts, request_id, status, status_desc, question[:200] AS user_message_preview,
        response[:500] AS response_preview
    FROM {REQUESTS} WHERE span_type = 'record_root'"""

REQUEST_TRACE_SUMMARY = f"""
    SELECT request_id, count(*) AS span_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
        count(*) FILTER (starts_with(span_name, 'ToolCall-')) AS tool_calls,
        coalesce(list_sort(list(DISTINCT span_name) FILTER (starts_with(span_name, 'ToolCall-'))), []) AS tools,
        count(*) FILTER {HAS_ANY_ERROR} AS error_spans, bool_or(is_request) AS finished,
        max(duration_ms) FILTER (is_request) AS duration_ms
    FROM {SPANS} WHERE request_id IS NOT NULL GROUP BY request_id"""

AGENT_DAILY_SCORECARD = f"""
    SELECT event_date, count(*) FILTER (is_request) AS requests,
        count(*) FILTER (is_request AND status_desc = 'ERROR') AS health_errors,
        count(*) FILTER (is_request AND {IS_AGENT_OR_TOOL_ERROR}) AS alert_errors,
        count(*) FILTER {IS_AGENT_OR_TOOL_ERROR} AS baseline_errors,
        count(*) FILTER {HAS_ANY_ERROR} AS all_errors,
        sum(credits_used)::DECIMAL(28,6) AS credits,
        credits::DOUBLE / nullif(requests, 0) AS credits_per_request
    FROM (
        SELECT *, event_ts::DATE AS event_date FROM {SPANS}
        UNION ALL BY NAME SELECT start_time::DATE AS event_date, credits_used FROM {METERING})
    GROUP BY event_date"""

FLEET_BASELINE_METRICS = f"""
    SELECT agent_name, {BASELINE_MEASURES}
    FROM {SPANS_WITH_REQUEST_DURATIONS} WHERE agent_name IS NOT NULL GROUP BY agent_name"""

AGENT_COST = f"""
    SELECT usage_date, warehouse_name, COLUMNS('^credits_used') FROM {METERING}
    ORDER BY (usage_date, start_time) DESC"""

DAILY_COST_SPIKES = f"""
    WITH days AS (
        SELECT warehouse_name, start_time::DATE AS spike_date, sum(credits_used)::DECIMAL(28,6) AS daily_credits
        FROM warehouse_metering WHERE credits_used IS NOT NULL GROUP BY ALL),
    usual AS (
        SELECT warehouse_name, {rounded_quotient_sql("sum(daily_credits)", "count(*)", 6, "DECIMAL(28,6)")} AS baseline
        FROM days WHERE spike_date >= DATE '2025-03-15' - 30 AND spike_date < DATE '2025-03-15'
        GROUP BY warehouse_name)
    SELECT warehouse_name, spike_date, daily_credits, (2 * baseline)::DECIMAL(28,6) AS threshold
    FROM days JOIN usual USING (warehouse_name) WHERE daily_credits > 2 * baseline"""
