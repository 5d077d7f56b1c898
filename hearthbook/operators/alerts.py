"""Latency, error and cost alerts, evaluated at a point in time or over every scheduled window.

An *evaluation* is a row of ``alert_name``, ``fired_at``, ``observed``, ``threshold`` and ``fires``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.ratios import percentage
from hearthbook.functions.times import (
    DAY,
    HALF_HOUR,
    period_end,
    filter_recent_rows,
    time_literal,
)
from hearthbook.operators.service_levels import tally
from hearthbook.operators.telemetry import agent_error, filter_last_hour, tool_error

LATENCY_ALERT = "ALERT_LATENCY_DEGRADATION"
ERROR_ALERT = "ALERT_ERROR_SPIKE"
COST_ALERT = "ALERT_COST_SPIKE"

# Subject and message template per alert; the template is formatted with the observed value and the threshold.
_ALERT_TEMPLATES = {
    LATENCY_ALERT: (
        "Assistant is slow",
        "The last hour's p95 latency is %s ms; the limit is %s ms.",
    ),
    ERROR_ALERT: (
        "Assistant requests are failing",
        "%s%% of the last hour's requests failed; the limit is %s%%.",
    ),
    COST_ALERT: (
        "Assistant spending is high",
        "The last day used %s credits; the limit is %s.",
    ),
}


@dataclass(frozen=True)
class AlertThresholds:
    """Alert threshold settings. Factors are multipliers of the stored baseline."""

    latency_factor: Decimal = Decimal(2)
    error_rate_pct: Decimal = Decimal(10)
    min_requests: int = 3
    cost_factor: Decimal = Decimal(2)

    def latency_test(self, baseline_p95_ms: int | None) -> Column:
        """Evaluate a window's ``p95_ms`` against the latency threshold."""
        return _evaluate_threshold(
            LATENCY_ALERT,
            F.col("p95_ms"),
            _scale_baseline(self.latency_factor, baseline_p95_ms),
        )

    def error_test(self) -> Column:
        """Evaluate a window's error rate; ``observed`` is null with fewer than ``min_requests`` requests."""
        error_rate = percentage(F.col("failures"), F.col("requests"))
        return _evaluate_threshold(
            ERROR_ALERT,
            F.when(F.col("requests") >= self.min_requests, error_rate),
            self.error_rate_pct,
        )

    def cost_test(self, baseline_credits: Decimal | None) -> Column:
        """Evaluate a window's ``credits`` against the cost threshold."""
        return _evaluate_threshold(
            COST_ALERT,
            F.col("credits"),
            _scale_baseline(self.cost_factor, baseline_credits),
        )


def _scale_baseline(factor: Decimal, baseline: Decimal | int | None) -> Decimal | None:
    return None if baseline is None else factor * baseline


def _evaluate_threshold(
    alert_name: str, observed: Column, threshold: Decimal | None
) -> Column:
    """Build an evaluation struct using a strict decimal comparison. Never fires if either side is null."""
    return F.struct(
        F.lit(alert_name).alias("alert_name"),
        F.col("window_end").alias("fired_at"),
        observed.cast("double").alias("observed"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.coalesce(observed > F.lit(threshold), F.lit(False)).alias("fires"),
    )


def evaluate(windows: DataFrame, checks: Sequence[Column]) -> DataFrame:
    """Return one evaluation row per window and check."""
    return windows.select(F.inline(F.array(*checks)))


def filter_fired_alerts(evaluations: DataFrame) -> DataFrame:
    """Keep the evaluations that fired and drop the ``fires`` flag."""
    return evaluations.filter("fires").drop("fires")


def with_alert_message(alerts: DataFrame) -> DataFrame:
    """Add the ``subject`` and ``message`` columns for email notifications."""
    format_args = F.col("observed").cast("string"), F.col("threshold").cast("string")
    content_cases = [
        F.when(
            F.col("alert_name") == name,
            F.array(F.lit(subject), F.format_string(template, *format_args)),
        )
        for name, (subject, template) in _ALERT_TEMPLATES.items()
    ]
    content = F.coalesce(*content_cases)
    return alerts.withColumns({"subject": content[0], "message": content[1]})


def aggregate_by_half_hour(requests: DataFrame) -> DataFrame:
    """Aggregate requests per assistant and half-hour slot, keyed by ``slot_end``."""
    return tally(
        requests, "agent_name", period_end("event_ts", HALF_HOUR).alias("slot_end")
    )


def to_sliding_hour_windows(slots: DataFrame) -> DataFrame:
    """Explode each half-hour aggregate into the two one-hour windows containing it, keyed by ``window_end``."""
    slot_end = F.col("slot_end")
    return slots.withColumn(
        "window_end", F.explode(F.array(slot_end, slot_end + HALF_HOUR))
    )


def count_last_hour_failures(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Count ``requests`` and ``failures`` in the hour before ``as_of``, which becomes ``window_end``."""
    return filter_last_hour(requests, as_of).agg(
        time_literal(as_of).alias("window_end"),
        F.count("*").alias("requests"),
        F.count_if(agent_error() | tool_error()).alias("failures"),
    )


def sum_last_day_credits(metering: DataFrame, as_of: datetime) -> DataFrame:
    """Sum ``credits`` over the day before ``as_of``, which becomes ``window_end``."""
    recent = filter_recent_rows(metering, "start_time", "start_date", DAY, as_of)
    return recent.agg(
        time_literal(as_of).alias("window_end"), F.sum("credits_used").alias("credits")
    )


def sum_daily_credits(metering: DataFrame) -> DataFrame:
    """Sum ``credits`` per day, with the midnight that ends the day as ``window_end``."""
    by_day = metering.groupBy(period_end("start_time", DAY).alias("window_end"))
    return by_day.agg(F.sum("credits_used").alias("credits"))
