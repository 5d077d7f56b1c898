"""Monitoring for a single assistant: views, stored baselines, health log and alert outbox."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.domain import AGENT, WAREHOUSE
from hearthbook.functions.labels import all_of
from hearthbook.functions.times import time_literal
from hearthbook.operators import alerts, telemetry
from hearthbook.operators.costs import compute_cost_baseline, cost_view
from hearthbook.operators.incremental import append_new_rows
from hearthbook.operators.service_levels import (
    to_health_checks,
    compute_latency_baselines,
)
from hearthbook.sources import catalog
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.store import Store


def build_monitoring_views(
    spans: DataFrame, metering: DataFrame
) -> dict[str, DataFrame]:
    """Build the five monitoring views, keyed by name, from an assistant's typed spans and warehouse metering."""
    return {
        "agent_latency": telemetry.latency_view(spans),
        "agent_errors": telemetry.error_view(spans),
        "agent_cost": cost_view(metering),
        "agent_tool_usage": telemetry.tool_usage_view(spans),
        "agent_quality": telemetry.review_view(spans),
    }


class Monitor:
    """Manages the monitoring tables for one assistant and its warehouse. Multiple monitors can share a store."""

    def __init__(self, store: Store, agent: str = AGENT, warehouse: str = WAREHOUSE):
        self.agent, self.warehouse = agent, warehouse
        self.baselines = store.table(catalog.BASELINE)
        self.health_log = store.table(catalog.HEALTH_LOG.of(agent))
        self.outbox = store.table(catalog.ALERT_OUTBOX)
        self._provisional = store.table(catalog.PROVISIONAL_BASELINES)

    def keep_baseline(self, baseline: DataFrame) -> DataFrame:
        """Upsert the assistant's baseline and return the stored result."""
        with_warehouse = baseline.withColumn("warehouse_name", F.lit(self.warehouse))
        return self.baselines.append(with_warehouse).drop("warehouse_name")

    def baseline_p95_ms(
        self, requests: DataFrame, as_of: datetime = datetime.max
    ) -> Decimal | int | None:
        """Return the stored latency baseline, or one from ``requests``, cached for ``as_of`` (by default, forever)."""
        agent_baselines = self.baselines.read().filter(
            F.col("agent_name") == self.agent
        )
        return self._figure(
            "latency_p95_ms",
            agent_baselines,
            self.agent,
            as_of,
            compute_latency_baselines(requests),
        )

    def baseline_credits(self, metering: DataFrame, as_of: datetime) -> Decimal | None:
        """Return the stored cost baseline, or one computed from ``metering`` and cached for ``as_of``."""
        warehouse_baselines = self.baselines.read().filter(
            F.col("warehouse_name") == self.warehouse
        )
        return self._figure(
            "avg_daily_credits",
            warehouse_baselines,
            self.warehouse,
            as_of,
            compute_cost_baseline(metering, as_of),
        )

    def log_health(self, service_levels: DataFrame, label: str = "") -> DataFrame:
        """Upsert hourly service levels into the health log, replacing checks with the same timestamp."""
        return self.health_log.append(to_health_checks(service_levels), label)

    def send(self, evaluations: DataFrame) -> None:
        """Append fired alerts to the outbox, skipping any that are already there."""
        fired_alerts = alerts.with_alert_message(
            alerts.filter_fired_alerts(evaluations)
        ).withColumn("monitored", self._monitored())
        append_new_rows(
            self.outbox, fired_alerts, ["monitored", "fired_at", "alert_name"]
        )

    def sent(self, alert_name: str, as_of: datetime) -> DataFrame:
        """Return the outbox row for an alert if it fired at ``as_of``."""
        matches_alert = (F.col("alert_name") == alert_name) & (
            F.col("fired_at") == time_literal(as_of)
        )
        return (
            self.outbox.read()
            .filter(matches_alert & (F.col("monitored") == self._monitored()))
            .drop("monitored")
        )

    def _monitored(self) -> Column:
        return F.when(
            F.col("alert_name") == alerts.COST_ALERT, self.warehouse
        ).otherwise(self.agent)

    def _figure(
        self,
        metric: str,
        stored: DataFrame,
        resource_name: str,
        as_of: datetime,
        computed: DataFrame,
    ):
        """Get or compute a baseline value. Nulls are never cached, so alerts work as soon as any history exists."""
        key = {
            "measure": F.lit(metric),
            "monitored": F.lit(resource_name),
            "as_of": time_literal(as_of),
        }
        provisional = self._provisional.read().filter(
            all_of(F.col(name) == value for name, value in key.items())
        )
        for source_df in (
            stored.orderBy(F.desc("baseline_captured_at")).select(metric),
            provisional.select("figure"),
        ):
            if row := source_df.dropna().first():
                return row[0]
        if row := computed.select(metric).dropna().first():
            baseline_df = create_local_df(
                stored.sparkSession, [row], "figure decimal(25,6)"
            )
            self._provisional.append(baseline_df.withColumns(key))
        return row[0] if row else None
