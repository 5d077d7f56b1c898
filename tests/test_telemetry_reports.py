"""Test span and metering reports on synthetic rows against hand-computed results."""

from datetime import timedelta

from hearthbook.plans import telemetry
from tests.builders import AS_OF, metering, request, span
from tests.support import sorted_rows, write_tables

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
TODAY = AS_OF.date()
YESTERDAY = (AS_OF - DAY).date()


def test_costs_are_ordered_newest_first(spark, tmp_path):
    metering_rows = [
        metering(2, AS_OF),
        metering(1, AS_OF - HOUR),
        metering(3, AS_OF + HOUR),
        metering(9, AS_OF, "OTHER_WH"),
    ]
    costs_df = telemetry.agent_cost(
        spark, write_tables(tmp_path, warehouse_metering=metering_rows)
    )
    assert [row.credits_used for row in costs_df.collect()] == [3, 2, 1]


def test_tool_usage_is_ordered_by_day_then_count_then_name(spark, tmp_path):
    spans = [span(name=f"ToolCall-{tool}") for tool in "bcac"] + [
        span(name="ToolCall-z", at=AS_OF),
        request(),
    ]
    assert telemetry.agent_tool_usage(
        spark, write_tables(tmp_path, agent_spans=spans)
    ).collect() == [
        (TODAY, "ToolCall-z", 1),
        (YESTERDAY, "ToolCall-c", 2),
        (YESTERDAY, "ToolCall-a", 1),
        (YESTERDAY, "ToolCall-b", 1),
    ]


def test_cost_spikes_flag_days_above_twice_the_baseline_mean(spark, tmp_path):
    baseline_rows = [
        metering(credits, AS_OF - DAY * days_ago)
        for credits, days_ago in [(1, 1), (1, 1), (4, 30), (None, 3)]
    ]
    candidate_rows = [
        metering(6, AS_OF),
        metering(7, AS_OF - DAY * 31),
        metering(99, AS_OF, "NEW_WH"),
    ]
    spikes_df = telemetry.daily_cost_spikes(
        spark, write_tables(tmp_path, warehouse_metering=baseline_rows + candidate_rows)
    )
    assert sorted_rows(spikes_df) == [("LENDING_WH", (AS_OF - DAY * 31).date(), 7, 6)]


def test_trace_summary_aggregates_spans_by_request_id(spark, tmp_path):
    first_attrs = {"agent.request_id": "first"}
    second_attrs = {"agent.request_id": "second"}
    spans = [
        span(
            first_attrs
            | {"agent.tool.sql_execution.status": "ERROR", "agent.duration": 99},
            "ToolCall-b",
            AS_OF,
        ),
        *[span(first_attrs, "ToolCall-a", AS_OF)] * 2,
        span(first_attrs | {"agent.duration": "12.5"}, at=AS_OF + HOUR),
        span(second_attrs, "Planning", AS_OF),
        request(),
    ]
    assert sorted_rows(
        telemetry.request_trace_summary(
            spark, write_tables(tmp_path, agent_spans=spans)
        )
    ) == [
        ("first", 4, AS_OF, AS_OF + HOUR, 3, ["ToolCall-a", "ToolCall-b"], 1, True, 13),
        ("second", 1, AS_OF, AS_OF, 0, [], 0, False, None),
    ]


def test_scorecard_reports_four_error_counts_separately(spark, tmp_path):
    spans = [
        request(agent_error=True),
        request(tool_error=True),
        request(tool_error=True, name="ToolCall-a"),
        span({"agent.tool.sql_execution.status": "ERROR"}, "ToolCall-b"),
    ]
    metering_rows = [metering(3, AS_OF - HOUR), metering(1, AS_OF)]
    data_dir = write_tables(
        tmp_path, agent_spans=spans, warehouse_metering=metering_rows
    )
    assert sorted_rows(telemetry.agent_daily_scorecard(spark, data_dir)) == [
        (YESTERDAY, 2, 1, 2, 3, 4, 3, 1.5),
        (TODAY, 0, 0, 0, 0, 0, 1, None),
    ]
