"""DuckDB SQL for the budget jobs."""

ATTRIBUTED_METERING = """(
    SELECT budget, warehouse_name, start_time, date_trunc('month', start_time)::DATE AS month_start,
        coalesce(credits_used, 0) AS credits,
        sum(credits) OVER (PARTITION BY budget, month_start ORDER BY start_time)::DECIMAL(28,6) AS spend
    FROM warehouse_metering
    JOIN (SELECT DISTINCT resource_name, tag_value AS budget FROM resource_tags WHERE tag_name = 'AGENT_COST_CENTER')
        ON resource_name = warehouse_name AND budget IS NOT NULL)"""

BUDGET_THRESHOLDS = f"""
    SELECT budget, month_start, sum(credits)::DECIMAL(28,6) AS credits_spent,
        min(start_time) FILTER (spend >= 50) AS notified_at, min(start_time) FILTER (spend >= 100) AS revoked_at
    FROM {ATTRIBUTED_METERING} GROUP BY ALL"""

BUDGET_ATTRIBUTION = f"""
    SELECT budget, month_start, sum(credits)::DECIMAL(28,6) AS credits_spent,
        count(DISTINCT warehouse_name) AS resource_count, (100 - sum(credits))::DECIMAL(28,6) AS credits_left
    FROM {ATTRIBUTED_METERING} GROUP BY ALL"""

BUDGET_ENFORCEMENT = f"""
    SELECT budget, month_start, action, min(start_time) AS action_ts, arg_min(spend, start_time) AS credits_spent
    FROM {ATTRIBUTED_METERING} JOIN (VALUES ('notify', 50), ('revoke', 100)) AS step(action, threshold) ON spend >= threshold
    GROUP BY ALL"""

BUDGET_ACCESS_STATE = f"""
    WITH months AS (
        SELECT *, month_start::TIMESTAMP AS opens, month_start + INTERVAL 1 MONTH AS closes FROM ({BUDGET_THRESHOLDS}))
    SELECT budget, opens AS valid_from, coalesce(revoked_at, closes) AS valid_to, 'granted' AS access_state
    FROM months WHERE revoked_at IS DISTINCT FROM opens
    UNION ALL
    SELECT budget, revoked_at, closes, 'revoked' FROM months WHERE revoked_at IS NOT NULL"""
