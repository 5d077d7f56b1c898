"""Tests for telemetry parsing, monitoring and alerts. Spans are synthetic, and some are intentionally malformed."""

import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from hearthbook.functions.times import day_of
from hearthbook.operators import alerts
from hearthbook.operators.monitor import Monitor
from hearthbook.operators.service_levels import (
    last_hour_service_levels,
    compute_service_levels,
    tally,
)
from hearthbook.operators.telemetry import SpanLayout, parse_request_spans, typed_spans
from hearthbook.plans import monitoring, telemetry
from hearthbook.plans.inputs import read_metering, read_requests
from hearthbook.streaming.monitoring import telemetry_ingest_stream
from tests.builders import AS_OF, EARLIER_TS, metering, request, span
from tests.support import (
    assert_tables_equal,
    sorted_rows,
    sum_scan_metric,
    table,
    write_tables,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def exact_percentile(durations, percent):
    ordered = sorted(durations)
    position = Fraction(percent, 100) * (len(ordered) - 1)
    lower = ordered[int(position)]
    upper = ordered[min(int(position) + 1, len(ordered) - 1)]
    return lower + (upper - lower) * (position - int(position))


def test_parses_only_top_level_keys_of_valid_json_objects(spark):
    payloads = [
        '{"object.name":"LENDING_AGENT","agent.duration":12.5,"agent.status.code":2.50,"agent.status":"1.0"}',
        '{"object.name":"LENDING\\u005fAGENT","agent.duration":"7","agent.status.code":1e2}',
        '{ "object.name" : "LENDING_AGENT", "agent": {"duration": 5}, "AGENT.DURATION": 6}',
        '{"object.name":"LENDING_AGENT","agent.duration":"5ms","agent.status.code":200}',
        '{"object.name":"LENDING_AGENT","agent.duration":5,"agent.status":"cu',
        '{"object":{"name":"LENDING_AGENT"}}',
    ]
    spans_df = typed_spans(
        table(spark, "agent_spans", [span(payload) for payload in payloads]),
        "LENDING_AGENT",
    )
    assert sorted_rows(spans_df, "duration_ms", "status_code", "status") == [
        (13, "2.50", "1.0"),
        (7, "1e2", None),
        (None, "200", None),
        (None, None, None),
    ]


def test_span_name_parsing_handles_json_variants_and_malformed_records(spark):
    expected_names = {
        '{"name":"plain"}': "plain",
        '{"name":""}': "",
        '{"name":"a\\u0062\\n"}': "ab\n",
        '{"kind":"x", "name": "later"}': "later",
        '{"name":"first","other":"x"}': "first",
        '{"name":1.50}': "1.50",
        '{"name":"}': None,
        '{"name":"cut"': None,
        '{"name":"raw\ttab"}': None,
        '{"name":"x"}{"name":"y"}': None,
    }
    raw_df = table(
        spark,
        "agent_spans",
        [{**span(), "span_record": record} for record in expected_names],
    )
    assert (
        dict(
            sorted_rows(
                typed_spans(raw_df, None, ["span_name"]), "span_record", "span_name"
            )
        )
        == expected_names
    )


def test_key_prefixes_and_span_names_are_configurable(spark):
    row = span('{"x.y.object.name":"A/B","x.y.agent.duration":3}', "Ask")
    row["resource_attributes"] = '{"x.user.name":"U"}'
    layout = SpanLayout(key_prefix="x.y.", resource_key_prefix="x.", request_span="Ask")
    requests_df = parse_request_spans(
        table(spark, "agent_spans", [row]), "A/B", ["duration_ms", "user_name"], layout
    )
    assert sorted_rows(requests_df, "duration_ms", "user_name") == [(3, "U")]


def test_percentiles_are_exact_across_buckets_and_ties(spark):
    rng = random.Random(5)
    durations = {
        "single": [7],
        "float trap": [0, 0, 0, 10],
        "wide": [
            rng.choice([-3, 100, rng.randrange(10**6), rng.randrange(10**17)])
            for _ in range(500)
        ],
    }
    spans = [
        request(ms, rng.random() < 0.3, agent=name)
        for name, series in durations.items()
        for ms in (*series, None)
    ]
    service_levels_df = compute_service_levels(
        tally(
            parse_request_spans(table(spark, "agent_spans", spans), None), "agent_name"
        ),
        ["agent_name"],
    )
    assert set(
        sorted_rows(service_levels_df, "agent_name", "p50_ms", "p95_ms", "p99_ms")
    ) == {
        (name, *(exact_percentile(series, percent) for percent in (50, 95, 99)))
        for name, series in durations.items()
    }


def test_approx_percentiles_have_rank_error_within_half_percent(spark, tmp_path):
    count = 6000
    spans = [
        request(ms) for ms in random.Random(2).sample(range(1, count + 1), count)
    ] + [request("n/a", agent="IDLE")]
    estimates = sorted_rows(
        telemetry.latency_percentiles_approx(
            spark, write_tables(tmp_path, agent_spans=spans)
        )
    )
    assert estimates[0][2:] == (1, 0, None, None, None) and estimates[1][2:4] == (
        count,
        count,
    )
    assert estimates[1][4:] == pytest.approx(
        [0.5 * count, 0.95 * count, 0.99 * count], abs=0.005 * count
    )


@pytest.mark.parametrize(
    "failed, requests, observed",
    [(2, 2, []), (1, 10, []), (1, 3, [(33.33,)]), (0, 0, [])],
)
def test_error_alert_requires_three_requests_and_error_rate_above_ten_percent(
    spark, failed, requests, observed
):
    spans = [request(tool_error=i < failed, at=AS_OF - HOUR) for i in range(requests)]
    spans += [
        request(agent_error=True, at=AS_OF),
        request(tool_error=True, name="ToolCall-x"),
    ]
    failure_counts_df = alerts.count_last_hour_failures(
        parse_request_spans(table(spark, "agent_spans", spans), "LENDING_AGENT"), AS_OF
    )
    assert (
        sorted_rows(
            alerts.filter_fired_alerts(
                alerts.evaluate(
                    failure_counts_df, [alerts.AlertThresholds().error_test()]
                )
            ),
            "observed",
        )
        == observed
    )


def test_latency_alert_uses_stored_baseline_and_is_sent_once(spark, store, tmp_path):
    baseline_dir = write_tables(tmp_path / "calm", agent_spans=[request(100)])
    high_latency_dir = write_tables(
        tmp_path / "slow", agent_spans=[request(201), request(200, at=AS_OF)]
    )
    assert monitoring.alert_latency(spark, high_latency_dir).isEmpty()

    monitoring.baseline_metrics(spark, baseline_dir, store_dir=store.folder)
    for _ in range(2):
        alert_df = monitoring.alert_latency(
            spark, high_latency_dir, store_dir=store.folder
        )
        assert sorted_rows(alert_df, "observed", "threshold") == [(201, 200)]
    assert monitoring.alert_latency(
        spark, high_latency_dir, store_dir=store.folder, as_of=AS_OF + HOUR
    ).isEmpty()
    assert Monitor(store).outbox.read().count() == 1


def test_cost_alert_fires_on_steady_usage_unless_baseline_is_daily(
    spark, store, tmp_path
):
    steady_usage = [
        metering(1, AS_OF - DAY * day + HOUR * hour)
        for day in (1, 2)
        for hour in range(3)
    ]
    data_dir = write_tables(tmp_path / "data", warehouse_metering=steady_usage)
    assert sorted_rows(
        monitoring.alert_cost_spike(spark, data_dir), "observed", "threshold"
    ) == [(3, 2)]
    monitoring.baseline_metrics(
        spark, data_dir, store_dir=store.folder, cost_per_day=True
    )
    assert monitoring.alert_cost_spike(
        spark, data_dir, store_dir=store.folder
    ).isEmpty()


def test_health_log_keeps_one_row_per_check_time(spark, store, tmp_path):
    spans = [
        request(100, agent_error=True),
        request(200, tool_error=True),
        request(300),
        request(1000),
    ]
    data_dir = write_tables(tmp_path / "data", agent_spans=spans)
    for as_of in (AS_OF, AS_OF + HOUR, AS_OF):
        monitoring.health_check(spark, data_dir, store_dir=store.folder, as_of=as_of)
    assert sorted_rows(Monitor(store).health_log.read()) == [
        (AS_OF, 4, 1, 250, 895, Decimal(25)),
        (AS_OF + HOUR, 0, None, None, None, None),
    ]


def test_monitoring_run_registers_views_and_is_idempotent(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", agent_spans=[request(agent_error=True)] * 3
    )
    first, second = (
        monitoring.ops_monitoring_run(spark, data_dir, store_dir=store.folder).toArrow()
        for _ in range(2)
    )
    assert_tables_equal(second, first)
    assert spark.table("agent_errors").count() == 3
    assert sorted_rows(Monitor(store).outbox.read(), "alert_name") == [
        (alerts.ERROR_ALERT,)
    ]


def test_alerts_fire_after_initial_run_on_empty_input(spark, store, tmp_path):
    empty_dir = write_tables(tmp_path / "empty")
    history_dir = write_tables(
        tmp_path / "history",
        agent_spans=[request(100, at=EARLIER_TS)] * 40 + [request(900)],
        warehouse_metering=[metering(1, AS_OF - HOUR)] * 3,
    )
    for alert_job, expected in {
        monitoring.alert_latency: (900, 200),
        monitoring.alert_cost_spike: (3, 2),
    }.items():
        assert alert_job(spark, empty_dir, store_dir=store.folder).isEmpty()
        assert sorted_rows(
            alert_job(spark, history_dir, store_dir=store.folder),
            "observed",
            "threshold",
        ) == [expected]
    assert monitoring.alert_latency(
        spark, history_dir, store_dir=store.folder, agent="NOBODY"
    ).isEmpty()


def test_last_hour_and_last_day_checks_prune_older_partitions(spark, store, tmp_path):
    timestamps = [AS_OF - HOUR - DAY * days_ago for days_ago in range(20)] * 3
    data_dir = write_tables(
        tmp_path / "data", agent_spans=[request(at=ts) for ts in timestamps]
    )
    telemetry_ingest_stream(spark, data_dir, store_dir=store.folder)
    requests_df = read_requests(
        spark, data_dir, "LENDING_AGENT", SpanLayout(landed_dir=store.folder)
    )
    assert sum_scan_metric(last_hour_service_levels(requests_df, AS_OF)) == 3
    assert (
        monitoring.health_check(spark, "no raw spans", store_dir=store.folder)
        .first()
        .requests_last_hour
        == 3
    )

    metering_df = table(
        spark, "warehouse_metering", [metering(1, ts) for ts in timestamps]
    )
    partitioned_writer = metering_df.withColumn(
        "start_date", day_of("start_time")
    ).write.partitionBy("start_date")
    partitioned_writer.parquet(f"{tmp_path}/warehouse_metering.parquet")
    assert (
        sum_scan_metric(
            alerts.sum_last_day_credits(
                read_metering(spark, str(tmp_path), "LENDING_WH"), AS_OF
            )
        )
        == 3
    )


def test_backfill_returns_every_window_that_triggers_an_alert(spark, tmp_path):
    spans = [request(100, at=EARLIER_TS)] * 60 + [
        request(900, tool_error=True),
        request(900),
        request(None),
    ]
    metering_rows = [
        metering(1, AS_OF - DAY * 5),
        metering(4, AS_OF - DAY * 2),
        metering(4, AS_OF - DAY * 2),
    ]
    data_dir = write_tables(
        tmp_path, agent_spans=spans, warehouse_metering=metering_rows
    )
    assert set(sorted_rows(monitoring.alert_backfill(spark, data_dir))) == {
        *(
            (alerts.LATENCY_ALERT, window_end, 900, 200)
            for window_end in (AS_OF, AS_OF + HOUR / 2)
        ),
        *(
            (alerts.ERROR_ALERT, window_end, 33.33, 10)
            for window_end in (AS_OF, AS_OF + HOUR / 2)
        ),
        (alerts.COST_ALERT, AS_OF - DAY, 8, 6),
    }
