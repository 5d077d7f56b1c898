"""Views over agent telemetry and warehouse metering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import AGENT, DEFAULT_AS_OF, WAREHOUSE
from hearthbook.operators import costs, service_levels, telemetry
from hearthbook.operators.telemetry import SpanLayout
from hearthbook.plans.inputs import read_metering, read_requests, read_spans, read_table


def telemetry_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Parse the agent's raw JSON spans into typed columns. Malformed values become null."""
    fields = (
        "span_name",
        "span_type",
        "request_id",
        "duration_ms",
        "status",
        "status_code",
        "status_desc",
        "tool_name",
        "tool_status",
        "sql_status",
        "user_name",
    )
    return read_spans(spark, data_dir, agent, layout, fields).select(
        "event_ts", *fields
    )


def agent_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Return the agent's requests with latency, status, user and a preview of the question."""
    return telemetry.latency_view(
        read_requests(spark, data_dir, agent, layout, telemetry.LATENCY_FIELDS)
    )


def agent_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Return the agent's spans that have a tool, SQL or agent error, with the error details."""
    spans_df = read_spans(
        spark,
        data_dir,
        agent,
        layout,
        telemetry.ERROR_FIELDS,
        telemetry.may_have_error(),
    )
    return telemetry.error_view(spans_df)


def agent_tool_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Count the agent's tool calls per day and tool."""
    spans_df = read_spans(
        spark, data_dir, agent, layout, ["span_name"], telemetry.may_be_tool_call()
    )
    return telemetry.tool_usage_view(spans_df)


def agent_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Return the questions and responses from the agent's root requests for manual review."""
    return telemetry.review_view(
        read_requests(spark, data_dir, agent, layout, telemetry.REVIEW_FIELDS)
    )


def request_trace_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Aggregate spans into a trace summary per request: tools used, duration and point of failure."""
    spans_df = read_spans(
        spark, data_dir, agent, layout, ("request_id", *telemetry.MEASURE_FIELDS)
    )
    return telemetry.build_request_traces(spans_df)


def agent_daily_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    warehouse: str = WAREHOUSE,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Report the agent's daily request count, four error counts and credits used per request."""
    spans_df = read_spans(spark, data_dir, agent, layout)
    return service_levels.build_daily_scorecard(
        spans_df, read_metering(spark, data_dir, warehouse)
    )


def fleet_baseline_metrics(
    spark: SparkSession, data_dir: str, *, layout: SpanLayout = SpanLayout()
) -> DataFrame:
    """Compute latency and error baselines for all agents."""
    return service_levels.compute_latency_baselines(
        read_spans(spark, data_dir, None, layout)
    )


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, *, layout: SpanLayout = SpanLayout()
) -> DataFrame:
    """Compute approximate daily latency percentiles for each agent."""
    return service_levels.estimate_latency_percentiles(
        read_requests(spark, data_dir, None, layout, ["duration_ms"])
    )


def agent_cost(
    spark: SparkSession, data_dir: str, *, warehouse: str = WAREHOUSE
) -> DataFrame:
    """Return the metering rows for the agent's warehouse, newest first."""
    return costs.cost_view(read_metering(spark, data_dir, warehouse))


def daily_cost_spikes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the days on which any warehouse used more than twice its baseline daily credits."""
    return costs.detect_cost_spikes(
        read_table(spark, data_dir, "warehouse_metering"), as_of
    )
