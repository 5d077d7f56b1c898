"""Expose the lending tables and reports as temporary views for Spark SQL queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.domain import (
    AGENT,
    DEFAULT_AS_OF,
    PRIVILEGED_ROLES,
    USER_ROLE,
    WAREHOUSE,
)
from hearthbook.operators.applications import join_applicants
from hearthbook.operators.compliance import breach_view
from hearthbook.operators.governance import apply_access_policy, is_privileged
from hearthbook.operators.monitor import build_monitoring_views
from hearthbook.operators.reporting import risk_report
from hearthbook.operators.telemetry import ALL_FIELDS, SpanLayout
from hearthbook.plans.inputs import (
    LENDING_TABLES,
    has_files,
    read_metering,
    read_spans,
    read_table,
)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    role: str | None,
    privileged_roles: Sequence[str] = PRIVILEGED_ROLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Register the three lending tables and their reports as temp views, with the access policy for ``role`` applied.

    If telemetry exists, the monitoring views are also registered, but only for privileged roles because
    they contain unmasked text.
    """
    tables = {
        name: apply_access_policy(
            read_table(spark, data_dir, name), name, role, privileged_roles
        )
        for name in LENDING_TABLES
    }
    loans_df, applicants_df, logs_df = tables.values()
    views = {
        **tables,
        "applications": join_applicants(loans_df, applicants_df),
        "compliance_breaches": breach_view(loans_df, applicants_df, as_of),
        "portfolio_risk_report": risk_report(loans_df, applicants_df, logs_df),
    }
    has_telemetry = all(
        has_files(spark, data_dir, name)
        for name in ("agent_spans", "warehouse_metering")
    )
    if has_telemetry and is_privileged(role, privileged_roles):
        spans_df = read_spans(spark, data_dir, AGENT, SpanLayout(), ALL_FIELDS)
        views |= build_monitoring_views(
            spans_df, read_metering(spark, data_dir, WAREHOUSE)
        )
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = "SHOW VIEWS",
    role: str | None = USER_ROLE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a Spark SQL statement against the lending tables and reports under the role's access policy."""
    publish_views(spark, data_dir, role, as_of=as_of)
    return spark.sql(statement)
