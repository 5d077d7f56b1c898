"""Parse raw JSON spans into typed rows and build monitoring views over them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.times import HOUR, day_of, filter_recent_rows
from hearthbook.operators.json_fields import may_contain_text, with_json_fields
from hearthbook.operators.scaling import ensure_parallelism, union_by_name

# Span names, values and attribute keys as the agents emit them.
REQUEST_SPAN = "AgentV2RequestResponseInfo"
TOOL_SPAN_PREFIX = "ToolCall-"
ROOT_SPAN_TYPE = "record_root"
ERROR = "ERROR"
USER_KEY = "user.name"
ATTRIBUTE_KEYS = {
    "agent_name": "object.name",
    "span_type": "span_type",
    "request_id": "agent.request_id",
    "duration_ms": "agent.duration",
    "status": "agent.status",
    "status_code": "agent.status.code",
    "status_desc": "agent.status.description",
    "question": "agent.messages",
    "response": "agent.response",
    "tool_name": "agent.tool.custom_tool.name",
    "tool_status": "agent.tool.custom_tool.status",
    "tool_status_code": "agent.tool.custom_tool.status.code",
    "error_detail": "agent.tool.custom_tool.status.description",
    "sql_query": "agent.tool.sql_execution.query",
    "sql_status": "agent.tool.sql_execution.status",
    "sql_error_detail": "agent.tool.sql_execution.status.description",
}

ALL_FIELDS = ("span_name", *ATTRIBUTE_KEYS, "user_name")
MEASURE_FIELDS = (
    "span_name",
    "duration_ms",
    "status_desc",
    "tool_status",
    "sql_status",
)
LATENCY_FIELDS = (
    "request_id",
    "duration_ms",
    "status",
    "status_code",
    "status_desc",
    "question",
    "user_name",
)
ERROR_DETAILS = (
    "request_id",
    "tool_name",
    "tool_status",
    "tool_status_code",
    "error_detail",
    "sql_query",
    "sql_error_detail",
    "user_name",
)
ERROR_FIELDS = (*ERROR_DETAILS, "status_desc", "sql_status")
REVIEW_FIELDS = (
    "span_type",
    "request_id",
    "status",
    "status_desc",
    "question",
    "response",
)

QUESTION_PREVIEW_LENGTH = 200
RESPONSE_PREVIEW_LENGTH = 500
LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)

_NUMERIC_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*\z"


@dataclass(frozen=True)
class SpanLayout:
    """Deployment-specific naming and storage settings for spans.

    ``landed_dir`` is the store directory of a running telemetry ingest. When it is set, batch jobs
    read the ingest's typed table with date pruning instead of reparsing the raw spans.
    """

    key_prefix: str = ""
    resource_key_prefix: str = ""
    request_span: str = REQUEST_SPAN
    landed_dir: str | None = None

    def may_be_request(self) -> Column:
        """Return a pre-filter on unparsed spans that matches every request, with possible false positives."""
        return may_contain_text("span_record", self.request_span)


def may_be_tool_call() -> Column:
    """Return a pre-filter on unparsed spans that matches every tool call, with possible false positives."""
    return may_contain_text("span_record", TOOL_SPAN_PREFIX)


def may_have_error() -> Column:
    """Return a pre-filter on unparsed spans that matches every error span, with possible false positives."""
    return may_contain_text("record_attributes", ERROR)


def parse_milliseconds(text: Column) -> Column:
    """Parse a number or numeric string as a bigint, rounding half up. Other values become null."""
    return F.when(
        text.rlike(_NUMERIC_PATTERN), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def typed_spans(
    raw_spans: DataFrame,
    agent: str | None,
    fields: Sequence[str] = ALL_FIELDS,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Parse ``fields`` into columns for one agent's spans, or for all rows if ``agent`` is ``None``.

    ``agent_name`` and ``is_readable`` are always added, and ``is_request`` is added with ``span_name``.
    Each JSON column is parsed once, and only if a field needs it. Malformed JSON yields nulls.
    """
    attribute_keys = {
        name: layout.key_prefix + key
        for name, key in ATTRIBUTE_KEYS.items()
        if name in ("agent_name", *fields)
    }
    candidates = (
        raw_spans
        if agent is None
        else raw_spans.filter(may_contain_text("record_attributes", agent))
    )
    spans = with_json_fields(
        ensure_parallelism(candidates),
        "record_attributes",
        attribute_keys,
        "is_readable",
    )
    if agent is not None:
        spans = spans.filter(F.col("agent_name") == agent)
    if "duration_ms" in fields:
        spans = spans.withColumn(
            "duration_ms", parse_milliseconds(F.col("duration_ms"))
        )
    if "span_name" in fields:
        spans = with_json_fields(spans, "span_record", {"span_name": "name"})
        spans = spans.withColumn(
            "is_request", F.col("span_name").eqNullSafe(layout.request_span)
        )
    if "user_name" in fields:
        spans = with_json_fields(
            spans,
            "resource_attributes",
            {"user_name": layout.resource_key_prefix + USER_KEY},
        )
    return spans


def parse_request_spans(
    raw_spans: DataFrame,
    agent: str | None,
    fields: Sequence[str] = MEASURE_FIELDS,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Return ``typed_spans`` for request spans only, pre-filtering to avoid parsing other spans."""
    return typed_spans(
        raw_spans.filter(layout.may_be_request()), agent, ("span_name", *fields), layout
    ).filter("is_request")


def filter_last_hour(spans: DataFrame, as_of: datetime) -> DataFrame:
    """Filter spans to the hour before ``as_of``, pruning partitions if the table is partitioned by date."""
    return filter_recent_rows(spans, "event_ts", "event_date", HOUR, as_of)


def agent_error() -> Column:
    """Return whether the agent itself reported an error."""
    return F.col("status_desc").eqNullSafe(ERROR)


def tool_error() -> Column:
    """Return whether a custom tool reported an error."""
    return F.col("tool_status").eqNullSafe(ERROR)


def has_any_error() -> Column:
    """Return whether a span has an agent, tool or SQL error."""
    return agent_error() | tool_error() | F.col("sql_status").eqNullSafe(ERROR)


def is_tool_call() -> Column:
    """Return whether a span is a tool call."""
    return F.col("span_name").startswith(TOOL_SPAN_PREFIX)


def latency_view(spans: DataFrame) -> DataFrame:
    """Return each request with its latency, status, user and a preview of the question."""
    return spans.filter("is_request").select(
        "event_ts",
        "request_id",
        "duration_ms",
        (F.col("duration_ms") * Decimal("0.001"))
        .cast("decimal(18,2)")
        .alias("duration_sec"),
        "status",
        "status_code",
        "status_desc",
        F.substring("question", 1, QUESTION_PREVIEW_LENGTH).alias(
            "user_message_preview"
        ),
        "user_name",
    )


def error_view(spans: DataFrame) -> DataFrame:
    """Return spans with any type of error, along with their diagnostic details."""
    return spans.filter(has_any_error()).select("event_ts", *ERROR_DETAILS)


def tool_usage_view(spans: DataFrame) -> DataFrame:
    """Count calls per day and tool, sorted by date and then call count, both descending."""
    return (
        spans.filter(is_tool_call())
        .groupBy(day_of("event_ts").alias("event_date"), "span_name")
        .agg(F.count("*").alias("call_count"))
        .orderBy(F.desc("event_date"), F.desc("call_count"), "span_name")
    )


def review_view(spans: DataFrame) -> DataFrame:
    """Return question and response previews of each root request for manual review."""
    return spans.filter(
        F.col("is_request") & (F.col("span_type") == ROOT_SPAN_TYPE)
    ).select(
        "event_ts",
        "request_id",
        "status",
        "status_desc",
        F.substring("question", 1, QUESTION_PREVIEW_LENGTH).alias(
            "user_message_preview"
        ),
        F.substring("response", 1, RESPONSE_PREVIEW_LENGTH).alias("response_preview"),
    )


def build_request_traces(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per request ID with its span count, tools, duration and error count."""
    return (
        spans.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count("*").alias("span_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_if(is_tool_call()).alias("tool_calls"),
            F.sort_array(
                F.collect_set(F.when(is_tool_call(), F.col("span_name")))
            ).alias("tools"),
            F.count_if(has_any_error()).alias("error_spans"),
            F.bool_or("is_request").alias("finished"),
            F.max(F.when(F.col("is_request"), F.col("duration_ms"))).alias(
                "duration_ms"
            ),
        )
    )


def compute_daily_volume(spans: DataFrame, *previous_volumes: DataFrame) -> DataFrame:
    """Count spans, requests, late spans and malformed spans per day and agent, adding any ``previous_volumes``."""
    count_conditions = {
        "spans": F.lit(True),
        "requests": F.col("is_request"),
        "late_spans": F.col("received_at") > F.col("event_ts") + LATE_ARRIVAL_THRESHOLD,
        "broken_spans": ~F.col("is_readable"),
    }
    span_flags = spans.select(
        day_of("event_ts").alias("event_date"),
        "agent_name",
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    totals = [F.sum(name).alias(name) for name in count_conditions]
    return (
        union_by_name([*previous_volumes, span_flags])
        .groupBy("event_date", "agent_name")
        .agg(*totals)
    )
