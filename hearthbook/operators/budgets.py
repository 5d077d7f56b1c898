"""Monthly credit budgets: spend attribution and the notify, revoke and reinstate actions."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.times import day_of, month_of
from hearthbook.operators.costs import CREDITS_TYPE
from hearthbook.operators.scaling import skew_aware_join, with_running_total

BUDGET_MONTH_KEY = ("budget", "month_start")


@dataclass(frozen=True)
class BudgetPolicy:
    """Budget membership rules and the spending limit per calendar month.

    Each value of a tag in ``tag_names`` defines a budget. ``extra_tags`` holds additional (budget,
    tag name, tag value) mappings. A resource belongs to every budget it matches and counts once in each.
    """

    tag_names: tuple[str, ...] = ("AGENT_COST_CENTER",)
    extra_tags: tuple[tuple[str, str, str], ...] = ()
    monthly_limit: Decimal = Decimal(100)
    notify_pct: Decimal = Decimal(50)
    revoke_pct: Decimal = Decimal(100)

    def credits_at(self, percent: Decimal) -> Decimal:
        return Decimal(self.monthly_limit) * Decimal(percent) / 100


def get_budget_members(tags: DataFrame, policy: BudgetPolicy) -> DataFrame:
    """Return the distinct (``warehouse_name``, ``budget``) pairs."""
    name = F.col("tag_name")
    value = F.col("tag_value")
    budgets = F.array(
        F.when(name.isin(*policy.tag_names), value),
        *(
            F.when((name == tag_name) & (value == tag_value), budget)
            for budget, tag_name, tag_value in policy.extra_tags
        ),
    )
    members = tags.select(
        F.col("resource_name").alias("warehouse_name"),
        F.explode(budgets).alias("budget"),
    )
    return members.dropna().distinct()


def _sum_credits(credits_col: str) -> Column:
    return F.coalesce(F.sum(credits_col), F.lit(0)).cast(CREDITS_TYPE)


def compute_monthly_attribution(
    metering: DataFrame, tags: DataFrame, policy: BudgetPolicy
) -> DataFrame:
    """Compute credits spent, credits remaining and the resource count per budget and month."""
    per_warehouse = metering.groupBy(
        "warehouse_name", month_of("start_time").alias("month_start")
    )
    return (
        per_warehouse.agg(_sum_credits("credits_used").alias("credits"))
        .join(get_budget_members(tags, policy), "warehouse_name")
        .groupBy(*BUDGET_MONTH_KEY)
        .agg(
            _sum_credits("credits").alias("credits_spent"),
            F.count("*").alias("resource_count"),
        )
        .withColumn(
            "credits_left",
            (policy.monthly_limit - F.col("credits_spent")).cast(CREDITS_TYPE),
        )
    )


def aggregate_spend(
    metering: DataFrame, tags: DataFrame, policy: BudgetPolicy
) -> DataFrame:
    """Sum ``credits`` per budget, month and ``start_time``. Results are additive across batches."""
    return (
        skew_aware_join(metering, get_budget_members(tags, policy), "warehouse_name")
        .groupBy("budget", month_of("start_time").alias("month_start"), "start_time")
        .agg(_sum_credits("credits_used").alias("credits"))
    )


def compute_monthly_state(spend: DataFrame, policy: BudgetPolicy) -> DataFrame:
    """Compute total spend per budget and month, plus the time and spend at which each threshold was first reached."""
    running_totals = with_running_total(
        spend, BUDGET_MONTH_KEY, "start_time", day_of("start_time"), F.col("credits")
    )

    def threshold_aggregates(percent: Decimal, event: str) -> list[Column]:
        reached_at = F.when(
            F.col("running_total") >= policy.credits_at(percent), F.col("start_time")
        )
        return [
            F.min(reached_at).alias(f"{event}_at"),
            F.min_by("running_total", reached_at)
            .cast(CREDITS_TYPE)
            .alias(f"{event}_spend"),
        ]

    return running_totals.groupBy(*BUDGET_MONTH_KEY).agg(
        _sum_credits("credits").alias("credits_spent"),
        *threshold_aggregates(policy.notify_pct, "notified"),
        *threshold_aggregates(policy.revoke_pct, "revoked"),
    )


def _next_month() -> Column:
    return F.add_months("month_start", 1)


def derive_budget_actions(state: DataFrame) -> DataFrame:
    """Emit ``notify`` and ``revoke`` at their thresholds, and ``reinstate`` when the month after a revocation starts."""

    def build_action(
        name: str, month: Column, action_ts: Column, credits_spent: Column
    ) -> Column:
        return F.struct(
            month.alias("month_start"),
            F.lit(name).alias("action"),
            action_ts.cast("timestamp_ntz").alias("action_ts"),
            credits_spent.cast(CREDITS_TYPE).alias("credits_spent"),
        )

    month = F.col("month_start")
    candidate_actions = F.array(
        build_action("notify", month, F.col("notified_at"), F.col("notified_spend")),
        build_action("revoke", month, F.col("revoked_at"), F.col("revoked_spend")),
        build_action(
            "reinstate",
            _next_month(),
            F.when(F.col("revoked_at").isNotNull(), _next_month()),
            F.lit(0),
        ),
    )
    return state.select("budget", F.inline(candidate_actions)).filter(
        F.col("action_ts").isNotNull()
    )


def build_access_timeline(state: DataFrame) -> DataFrame:
    """Split each month at its revocation time into granted and revoked intervals, dropping empty ones."""
    month_start = F.col("month_start").cast("timestamp_ntz")
    month_end = _next_month().cast("timestamp_ntz")
    cutoff = F.coalesce("revoked_at", month_end)
    intervals = [
        F.struct(
            start.alias("valid_from"),
            end.alias("valid_to"),
            F.lit(access_state).alias("access_state"),
        )
        for start, end, access_state in (
            (month_start, cutoff, "granted"),
            (cutoff, month_end, "revoked"),
        )
    ]
    return state.select("budget", F.inline(F.array(*intervals))).filter(
        F.col("valid_from") < F.col("valid_to")
    )
