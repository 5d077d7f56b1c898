"""Monthly credit budgets for tagged warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators import budgets
from hearthbook.operators.budgets import BudgetPolicy
from hearthbook.operators.incremental import append_new_rows
from hearthbook.plans.inputs import read_table
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store


def _read_metering_and_tags(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "warehouse_metering"), read_table(
        spark, data_dir, "resource_tags"
    )


def _compute_monthly_state(
    spark: SparkSession, data_dir: str, policy: BudgetPolicy
) -> DataFrame:
    return budgets.compute_monthly_state(
        budgets.aggregate_spend(*_read_metering_and_tags(spark, data_dir), policy),
        policy,
    )


def budget_attribution(
    spark: SparkSession, data_dir: str, *, policy: BudgetPolicy = BudgetPolicy()
) -> DataFrame:
    """Attribute monthly credit usage to budgets by resource tag."""
    return budgets.compute_monthly_attribution(
        *_read_metering_and_tags(spark, data_dir), policy
    )


def budget_thresholds(
    spark: SparkSession, data_dir: str, *, policy: BudgetPolicy = BudgetPolicy()
) -> DataFrame:
    """Return each budget's monthly spend and when it reached the notify and revoke thresholds. Records no actions."""
    return _compute_monthly_state(spark, data_dir, policy).drop(
        "notified_spend", "revoked_spend"
    )


def budget_enforcement(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    policy: BudgetPolicy = BudgetPolicy()
) -> DataFrame:
    """Compute and return the notify and revoke actions for each budget.

    These actions, and the reinstatement that follows each revocation, are appended to the outbox idempotently.
    """
    actions = materialize(
        budgets.derive_budget_actions(_compute_monthly_state(spark, data_dir, policy))
    )
    outbox = Store(spark, store_dir).table(catalog.BUDGET_OUTBOX)
    append_new_rows(outbox, actions, ["month_start", "budget", "action"])
    return actions.filter(F.col("action") != "reinstate")


def budget_access_state(
    spark: SparkSession, data_dir: str, *, policy: BudgetPolicy = BudgetPolicy()
) -> DataFrame:
    """Return each budget's access timeline. Access is revoked at the monthly limit and restored the next month."""
    return budgets.build_access_timeline(
        _compute_monthly_state(spark, data_dir, policy)
    )
