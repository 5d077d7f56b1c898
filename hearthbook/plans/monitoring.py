"""Agent monitoring jobs: baselines, health checks and alerts.

If the telemetry stream writes to a job's store, the job reads the typed, date-partitioned spans from there.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import AGENT, DEFAULT_AS_OF, WAREHOUSE
from hearthbook.functions.times import time_literal
from hearthbook.operators import alerts, costs, service_levels, telemetry
from hearthbook.operators.alerts import AlertThresholds
from hearthbook.operators.monitor import Monitor, build_monitoring_views
from hearthbook.operators.scaling import combine_summaries, union_by_name
from hearthbook.operators.telemetry import SpanLayout, may_have_error
from hearthbook.plans.inputs import (
    check_schemas,
    read_metering,
    read_requests,
    read_spans,
)
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store


def _resolve_span_layout(store: Store, layout: SpanLayout) -> SpanLayout:
    use_stored_spans = (
        not layout.landed_dir and store.table(catalog.TYPED_SPANS).exists()
    )
    return replace(layout, landed_dir=store.folder) if use_stored_spans else layout


def _load_monitor_and_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    agent: str,
    layout: SpanLayout,
) -> tuple[Monitor, DataFrame]:
    store = Store(spark, store_dir)
    return Monitor(store, agent), read_requests(
        spark, data_dir, agent, _resolve_span_layout(store, layout)
    )


def baseline_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    warehouse: str = WAREHOUSE,
    as_of: datetime = DEFAULT_AS_OF,
    cost_per_day: bool = False,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Compute and store the latency, error and cost baseline that the alerts compare against."""
    store = Store(spark, store_dir)
    prefilter = layout.may_be_request() | may_have_error()
    spans = read_spans(
        spark,
        data_dir,
        agent,
        _resolve_span_layout(store, layout),
        worth_parsing=prefilter,
    )
    cost_baseline = costs.compute_cost_baseline(
        read_metering(spark, data_dir, warehouse), as_of, cost_per_day
    )
    return Monitor(store, agent, warehouse).keep_baseline(
        service_levels.compute_agent_baseline(spans, cost_baseline, agent, as_of)
    )


def health_check(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    as_of: datetime = DEFAULT_AS_OF,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Compute request, error and latency metrics for the last hour, and append them to the health log."""
    monitor, requests = _load_monitor_and_requests(
        spark, data_dir, store_dir, agent, layout
    )
    return monitor.log_health(service_levels.last_hour_service_levels(requests, as_of))


def health_check_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Compute health metrics for every hourly window that had requests, without writing to the health log."""
    histogram = service_levels.hourly_latency_histogram(
        read_requests(spark, data_dir, agent, layout)
    )
    return service_levels.to_health_checks(
        service_levels.compute_service_levels(histogram, ["window_end"])
    )


def health_check_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Backfill the hourly health log over the full history, including hours with no requests."""
    monitor, requests = _load_monitor_and_requests(
        spark, data_dir, store_dir, agent, layout
    )
    hourly_metrics = materialize(
        service_levels.compute_service_levels(
            service_levels.hourly_latency_histogram(requests), ["window_end"]
        )
    )
    return monitor.log_health(service_levels.fill_missing_hours(hourly_metrics))


def alert_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Alert when the last hour's p95 latency exceeds the threshold (by default, twice the stored baseline)."""
    monitor, requests = _load_monitor_and_requests(
        spark, data_dir, store_dir, agent, layout
    )
    rule = limits.latency_test(monitor.baseline_p95_ms(requests, as_of))
    monitor.send(
        alerts.evaluate(
            service_levels.last_hour_service_levels(requests, as_of), [rule]
        )
    )
    return monitor.sent(alerts.LATENCY_ALERT, as_of)


def alert_error_spike(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Alert when the last hour's error rate exceeds the threshold (by default, 10% with at least three requests)."""
    monitor, requests = _load_monitor_and_requests(
        spark, data_dir, store_dir, agent, layout
    )
    monitor.send(
        alerts.evaluate(
            alerts.count_last_hour_failures(requests, as_of), [limits.error_test()]
        )
    )
    return monitor.sent(alerts.ERROR_ALERT, as_of)


def alert_cost_spike(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    warehouse: str = WAREHOUSE,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Alert when the last day's warehouse credit usage exceeds the threshold (by default, twice the stored baseline)."""
    monitor = Monitor(Store(spark, store_dir), warehouse=warehouse)
    metering = read_metering(spark, data_dir, warehouse)
    rule = limits.cost_test(monitor.baseline_credits(metering, as_of))
    monitor.send(alerts.evaluate(alerts.sum_last_day_credits(metering, as_of), [rule]))
    return monitor.sent(alerts.COST_ALERT, as_of)


def alert_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    warehouse: str = WAREHOUSE,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Evaluate the three alerts for every scheduled window, firing or not, against the baseline at ``as_of``."""
    half_hour_histogram = materialize(
        alerts.aggregate_by_half_hour(read_requests(spark, data_dir, agent, layout))
    )
    metering = read_metering(spark, data_dir, warehouse)
    baseline = combine_summaries(
        [
            service_levels.baselines_from_histogram(half_hour_histogram),
            costs.compute_cost_baseline(metering, as_of),
        ]
    ).first()

    window_metrics = service_levels.compute_service_levels(
        alerts.to_sliding_hour_windows(half_hour_histogram), ["window_end"]
    )
    evaluations = [
        alerts.evaluate(
            window_metrics,
            [limits.latency_test(baseline.latency_p95_ms), limits.error_test()],
        ),
        alerts.evaluate(
            alerts.sum_daily_credits(metering),
            [limits.cost_test(baseline.avg_daily_credits)],
        ),
    ]
    return union_by_name(evaluations)


def alert_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    agent: str = AGENT,
    warehouse: str = WAREHOUSE,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Replay the three alerts on their schedules over the full history, to show when each would have fired."""
    return alerts.filter_fired_alerts(
        alert_windows(
            spark,
            data_dir,
            agent=agent,
            warehouse=warehouse,
            as_of=as_of,
            limits=limits,
            layout=layout,
        )
    )


def ops_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    warehouse: str = WAREHOUSE,
    as_of: datetime = DEFAULT_AS_OF,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
) -> DataFrame:
    """Set up monitoring: register five temp views, store the baseline, check health and run the three alerts.

    The raw JSON is parsed once and shared by all steps. Returns the row count of each output.
    """
    check_schemas(spark, data_dir, "warehouse_metering")
    store = Store(spark, store_dir)
    layout = _resolve_span_layout(store, layout)
    monitor = Monitor(store, agent, warehouse)
    metering = read_metering(spark, data_dir, warehouse)
    spans = read_spans(spark, data_dir, agent, layout, telemetry.ALL_FIELDS)
    if not layout.landed_dir:
        check_schemas(spark, data_dir, "agent_spans")
        spans = store.save_result(
            "monitored_spans",
            spans.select("event_ts", "is_request", *telemetry.ALL_FIELDS),
        )

    outputs = build_monitoring_views(spans, metering)
    for name, view in outputs.items():
        view.createOrReplaceTempView(name)

    baseline_df = monitor.keep_baseline(
        service_levels.compute_agent_baseline(
            spans, costs.compute_cost_baseline(metering, as_of), agent, as_of
        )
    )
    baseline = baseline_df.first()
    last_hour_metrics = materialize(
        service_levels.last_hour_service_levels(spans.filter("is_request"), as_of)
    )
    monitor.log_health(last_hour_metrics)
    evaluations = [
        alerts.evaluate(
            last_hour_metrics,
            [limits.latency_test(baseline.latency_p95_ms), limits.error_test()],
        ),
        alerts.evaluate(
            alerts.sum_last_day_credits(metering, as_of),
            [limits.cost_test(baseline.avg_daily_credits)],
        ),
    ]
    monitor.send(union_by_name(evaluations))

    outputs |= {
        "baseline_metrics": baseline_df,
        "health_check": monitor.health_log.read().filter(
            F.col("check_ts") == time_literal(as_of)
        ),
        "alert_latency": monitor.sent(alerts.LATENCY_ALERT, as_of),
        "alert_error_spike": monitor.sent(alerts.ERROR_ALERT, as_of),
        "alert_cost_spike": monitor.sent(alerts.COST_ALERT, as_of),
    }
    row_count = F.count("*").alias("row_count")
    return union_by_name(
        [
            df.agg(F.lit(name).alias("output_name"), row_count)
            for name, df in outputs.items()
        ]
    )
