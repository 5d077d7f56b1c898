"""Streaming jobs for telemetry and metering. Late-arriving rows update their window, with no lateness cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import AGENT
from hearthbook.functions.times import HALF_HOUR, HOUR, day_of
from hearthbook.operators import alerts, budgets, service_levels, telemetry
from hearthbook.operators.alerts import AlertThresholds
from hearthbook.operators.budgets import BudgetPolicy
from hearthbook.operators.incremental import accumulate_partial_sums
from hearthbook.operators.monitor import Monitor
from hearthbook.operators.telemetry import SpanLayout
from hearthbook.plans.inputs import read_requests, read_table, stream_table
from hearthbook.sources import catalog
from hearthbook.sources.scratch import cached
from hearthbook.sources.store import Store, StoredTable, owner_scoped_name
from hearthbook.streaming.runner import TriggerConfig, run_stream

_JSON_COLUMNS = ("span_record", "record_attributes", "resource_attributes")


def _read_span_stream(
    spark: SparkSession, data_dir: str, schedule: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "agent_spans", schedule.files_per_batch)


def _update_window_aggregates(
    aggregates_table: StoredTable, partials_df: DataFrame, batch_label: str
) -> DataFrame:
    """Store a batch's partial aggregates and return service levels for the affected windows, reading only their dates."""
    dated_df = partials_df.withColumn("window_date", day_of("window_end"))
    affected_df = accumulate_partial_sums(
        aggregates_table, dated_df, ["window_date", "window_end"], batch_label
    )
    return service_levels.compute_service_levels(affected_df, ["window_end"])


def telemetry_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    layout: SpanLayout = SpanLayout(),
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest raw spans into a typed table by date, quarantine malformed ones, and report volume and lateness."""
    store = Store(spark, store_dir)
    volume_table = store.table(catalog.SPAN_VOLUME)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        typed_df = telemetry.typed_spans(batch_df, None, layout=layout).withColumn(
            "event_date", day_of("event_ts")
        )
        is_malformed = ~F.col("is_readable")
        with cached(
            typed_df.withColumns(
                {name: F.when(is_malformed, F.col(name)) for name in _JSON_COLUMNS}
            )
        ) as parsed_df:
            # Rebalance to write few files per date and to split skewed dates that are too large for one task.
            valid_df = parsed_df.filter(~is_malformed).hint("rebalance", "event_date")
            store.table(catalog.TYPED_SPANS).append(
                valid_df, batch_label, read_back=False
            )
            store.table(catalog.SPAN_QUARANTINE).append(
                parsed_df.filter(is_malformed), batch_label, read_back=False
            )
            volume_table.rewrite(
                lambda previous_df: telemetry.compute_daily_volume(
                    parsed_df, previous_df
                ),
                batch_label,
            )

    run_stream(
        _read_span_stream(spark, data_dir, schedule),
        process_batch,
        store,
        "telemetry",
        schedule,
    )
    return volume_table.read()


def health_check_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    layout: SpanLayout = SpanLayout(),
    schedule: TriggerConfig = TriggerConfig(every=HOUR),
) -> DataFrame:
    """Update the hourly health log from the span stream."""
    store = Store(spark, store_dir)
    monitor = Monitor(store, agent)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partials_df = service_levels.hourly_latency_histogram(
            telemetry.parse_request_spans(batch_df, agent, layout=layout)
        )
        monitor.log_health(
            _update_window_aggregates(
                store.table(catalog.HOURLY_AGGREGATES.of(agent)),
                partials_df,
                batch_label,
            ),
            batch_label,
        )

    run_stream(
        _read_span_stream(spark, data_dir, schedule),
        process_batch,
        store,
        owner_scoped_name("health", agent),
        schedule,
    )
    return monitor.health_log.read()


def alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    agent: str = AGENT,
    limits: AlertThresholds = AlertThresholds(),
    layout: SpanLayout = SpanLayout(),
    schedule: TriggerConfig = TriggerConfig(every=HALF_HOUR),
) -> DataFrame:
    """Evaluate the latency and error alerts over one-hour windows of the span stream, sliding every half hour.

    The store keeps each window's latest evaluation, so late spans can fire or retract an alert.
    The baseline is reloaded for every batch. Returns the alerts whose latest evaluation fired.
    """
    store = Store(spark, store_dir)
    monitor = Monitor(store, agent)
    evaluations_table = store.table(catalog.ALERT_EVALUATIONS.of(agent))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partials_df = alerts.to_sliding_hour_windows(
            alerts.aggregate_by_half_hour(
                telemetry.parse_request_spans(batch_df, agent, layout=layout)
            )
        )
        windows_df = _update_window_aggregates(
            store.table(catalog.SLIDING_HOUR_AGGREGATES.of(agent)),
            partials_df,
            batch_label,
        )
        baseline = monitor.baseline_p95_ms(
            read_requests(spark, data_dir, agent, layout)
        )
        evaluations_table.append(
            alerts.evaluate(
                windows_df, [limits.latency_test(baseline), limits.error_test()]
            ),
            batch_label,
        )

    run_stream(
        _read_span_stream(spark, data_dir, schedule),
        process_batch,
        store,
        owner_scoped_name("alerts", agent),
        schedule,
    )
    return alerts.filter_fired_alerts(evaluations_table.read())


def budget_enforcement_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    policy: BudgetPolicy = BudgetPolicy(),
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each budget's monthly spend, warning time and revocation time as metering data arrives."""
    store = Store(spark, store_dir)
    state_table = store.table(catalog.BUDGET_STATE)
    tags_df = read_table(spark, data_dir, "resource_tags")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        partials_df = budgets.aggregate_spend(batch_df, tags_df, policy)
        spend_df = accumulate_partial_sums(
            store.table(catalog.BUDGET_SPENDING),
            partials_df,
            ["month_start", "budget"],
            batch_label,
        )
        state_table.append(budgets.compute_monthly_state(spend_df, policy), batch_label)

    metering_df = stream_table(
        spark, data_dir, "warehouse_metering", schedule.files_per_batch
    )
    run_stream(
        metering_df.select("warehouse_name", "start_time", "credits_used"),
        process_batch,
        store,
        "budgets",
        schedule,
    )
    return state_table.read()
