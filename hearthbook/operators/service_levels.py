"""Request counts, error rates and exact latency percentiles.

Spans are first aggregated into a histogram: span counts by group, duration in whole milliseconds
and error flags. Histograms reduce the data before any shuffle, can be merged across batches and
windows, and give exact percentiles without collecting a group's durations in a single task.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.ratios import (
    mean_half_up,
    percentage,
    safe_divide,
    integer_divide,
)
from hearthbook.functions.times import HOUR, day_of, period_end, time_literal
from hearthbook.operators.costs import daily_credits
from hearthbook.operators.scaling import combine_summaries, with_running_total
from hearthbook.operators.telemetry import (
    agent_error,
    has_any_error,
    filter_last_hour,
    tool_error,
)

PERCENTILES = (50, 95, 99)
# Durations are ranked in buckets of 2**16 ms, about a minute.
_BAND_BITS = 16
# The rank error of approximate percentiles is at most 1/2000 of a group's rows.
SKETCH_ACCURACY = 2000


def tally(spans: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Build a histogram of span counts by group, request duration and error type."""
    return spans.groupBy(
        *group_cols,
        "is_request",
        F.when(F.col("is_request"), F.col("duration_ms")).alias("duration_ms"),
        agent_error().alias("agent_error"),
        tool_error().alias("tool_error"),
    ).agg(F.count("*").alias("spans"))


def _percentile(percent: int) -> Column:
    """Return a percentile aggregate over a cumulative histogram, interpolated linearly in decimal to avoid float error."""
    position = (F.col("group_total") - 1) * percent
    rank = integer_divide(position, 100)

    def duration_at(zero_based_rank: Column) -> Column:
        return F.min(
            F.when(F.col("running_total") > zero_based_rank, F.col("duration_ms"))
        ).cast("decimal(19,0)")

    lower = duration_at(rank)
    upper = F.coalesce(duration_at(rank + 1), lower)
    fraction = F.max(position % 100).cast("decimal(2,0)") * Decimal("0.01")
    return lower + (upper - lower) * fraction


def compute_service_levels(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``requests``, ``agent_errors``, ``failures``, ``mean_ms`` and unrounded percentiles per group.

    Failures are agent or tool errors. Both error counts cover all spans in the histogram.
    """
    span_count = F.col("spans")
    duration = F.col("duration_ms")

    def span_count_if(condition: Column) -> Column:
        return F.when(condition, span_count).otherwise(0)

    timed_count = span_count_if(duration.isNotNull())
    cumulative = with_running_total(
        histogram,
        group_cols,
        "duration_ms",
        F.shiftright(duration, _BAND_BITS),
        timed_count,
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum(span_count_if(F.col("is_request"))).alias("requests"),
        F.sum(span_count_if(F.col("agent_error"))).alias("agent_errors"),
        F.sum(span_count_if(F.col("agent_error") | F.col("tool_error"))).alias(
            "failures"
        ),
        mean_half_up(
            F.sum(duration.cast("decimal(19,0)") * span_count), F.sum(timed_count)
        ).alias("mean_ms"),
        *(_percentile(percent).alias(f"p{percent}_ms") for percent in PERCENTILES),
    )


def _round_to_bigint(col_name: str) -> Column:
    return F.round(col_name).cast("bigint")


def compute_latency_baselines(spans: DataFrame) -> DataFrame:
    """Compute each agent's latency and error baseline over its full history."""
    return baselines_from_histogram(
        tally(spans.filter(F.col("agent_name").isNotNull()), "agent_name")
    )


def baselines_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute the result of ``compute_latency_baselines`` from a histogram.

    The error rate divides errors across all spans by the request count, so it can exceed 100%.
    """
    return compute_service_levels(histogram, ["agent_name"]).select(
        "agent_name",
        F.col("requests").alias("total_requests"),
        *(
            _round_to_bigint(f"p{percent}_ms").alias(f"latency_p{percent}_ms")
            for percent in PERCENTILES
        ),
        _round_to_bigint("mean_ms").alias("latency_avg_ms"),
        F.col("failures").alias("error_count"),
        percentage(F.col("failures"), F.col("requests"))
        .cast("decimal(12,2)")
        .alias("error_rate_pct"),
    )


def compute_agent_baseline(
    spans: DataFrame, cost_baseline: DataFrame, agent: str, as_of: datetime
) -> DataFrame:
    """Compute one agent's latency, error and cost baseline. Returns one row, even for empty input."""
    latency = compute_latency_baselines(
        spans.filter(F.col("agent_name") == agent)
    ).drop("agent_name")
    return (
        combine_summaries([latency, cost_baseline])
        .fillna(0, ["total_requests", "error_count"])
        .select(
            time_literal(as_of).alias("baseline_captured_at"),
            F.lit(agent).alias("agent_name"),
            "*",
        )
    )


def last_hour_service_levels(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute one agent's service levels for the hour before ``as_of``.

    Always returns one row, with ``window_end`` set to ``as_of``.
    """
    metrics = compute_service_levels(
        tally(filter_last_hour(requests, as_of), "agent_name"), ["agent_name"]
    ).drop("agent_name")
    return combine_summaries([metrics]).withColumn("window_end", time_literal(as_of))


def hourly_latency_histogram(requests: DataFrame) -> DataFrame:
    """Build a latency histogram for each clock hour, keyed by ``window_end``."""
    return tally(requests, period_end("event_ts", HOUR).alias("window_end"))


def to_health_checks(metrics: DataFrame) -> DataFrame:
    """Convert hourly service levels to health log rows. Only agent errors are counted."""
    return metrics.select(
        F.col("window_end").alias("check_ts"),
        F.coalesce("requests", F.lit(0)).alias("requests_last_hour"),
        F.col("agent_errors").alias("errors_last_hour"),
        _round_to_bigint("p50_ms").alias("p50_ms_last_hour"),
        _round_to_bigint("p95_ms").alias("p95_ms_last_hour"),
        percentage(F.col("agent_errors"), F.col("requests"))
        .cast("decimal(5,2)")
        .alias("error_rate_pct"),
    )


def fill_missing_hours(metrics: DataFrame) -> DataFrame:
    """Add a row of null metrics for each hour without requests between the first and last window."""
    bounds = metrics.agg(
        F.min("window_end").alias("first"), F.max("window_end").alias("last")
    )
    days = bounds.withColumn(
        "day", F.explode(F.sequence(day_of("first"), day_of("last")))
    )
    hours = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (
        hours.withColumn(
            "window_end",
            F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour"),
        )
        .filter(F.col("window_end").between(F.col("first"), F.col("last")))
        .select("window_end")
        .join(metrics, "window_end", "left")
    )


def build_daily_scorecard(spans: DataFrame, metering: DataFrame) -> DataFrame:
    """Compute daily requests, errors by each monitor's definition, and one warehouse's credits per request."""
    is_request = F.col("is_request")
    is_failure = agent_error() | tool_error()
    count_conditions = {
        "requests": is_request,
        "health_errors": is_request & agent_error(),
        "alert_errors": is_request & is_failure,
        "baseline_errors": is_failure,
        "all_errors": has_any_error(),
    }
    traffic = spans.groupBy(day_of("event_ts").alias("event_date")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    spend = daily_credits(metering).select(
        F.col("day").alias("event_date"), F.col("daily_credits").alias("credits")
    )
    return (
        combine_summaries([traffic, spend], ["event_date"])
        .fillna(0, list(count_conditions))
        .withColumn(
            "credits_per_request", safe_divide(F.col("credits"), F.col("requests"))
        )
    )


def estimate_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles per agent with fixed-size sketches, in a single shuffle."""
    estimates = F.percentile_approx(
        "duration_ms", [percent / 100 for percent in PERCENTILES], SKETCH_ACCURACY
    )
    return (
        requests.filter(F.col("agent_name").isNotNull())
        .groupBy("agent_name", day_of("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count("duration_ms").alias("timed_requests"),
            *(
                estimates[i].cast("double").alias(f"p{percent}_ms")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )
