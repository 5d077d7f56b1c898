"""Warehouse credit usage. Aggregates ignore unsettled (null) credits but include refunds and duplicate rows."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.ratios import mean_half_up
from hearthbook.functions.times import day_of, filter_recent_rows

CREDITS_TYPE = "decimal(28,6)"
BASELINE_PERIOD = timedelta(days=30)
SPIKE_FACTOR = 2


def cost_view(metering: DataFrame) -> DataFrame:
    """Return the metering rows sorted newest first."""
    return metering.orderBy(F.desc("usage_date"), F.desc("start_time")).select(
        "usage_date",
        "warehouse_name",
        "credits_used",
        "credits_used_compute",
        "credits_used_cloud_services",
    )


def daily_credits(metering: DataFrame) -> DataFrame:
    """Sum credits per warehouse and ``day``. The total is null for a day with no settled credits."""
    grouped = metering.groupBy("warehouse_name", day_of("start_time").alias("day"))
    return grouped.agg(F.sum("credits_used").cast(CREDITS_TYPE).alias("daily_credits"))


def _average_credits(total: Column, count: Column) -> Column:
    return mean_half_up(total.cast(CREDITS_TYPE), count, places=6)


def compute_cost_baseline(
    metering: DataFrame, as_of: datetime, per_day: bool = False
) -> DataFrame:
    """Return a single row with a warehouse's ``avg_daily_credits`` over the 30 days before ``as_of``.

    By existing convention this is the mean per metering row, which a daily total nearly always exceeds.
    Set ``per_day`` to average daily totals instead, so the cost alert compares values at the same grain.
    """
    recent = filter_recent_rows(
        metering, "start_time", "start_date", BASELINE_PERIOD, as_of
    )
    df, credits_col = (
        (daily_credits(recent), "daily_credits")
        if per_day
        else (recent, "credits_used")
    )
    return df.agg(
        _average_credits(F.sum(credits_col), F.count(credits_col))
        .cast("decimal(18,6)")
        .alias("avg_daily_credits")
    )


def detect_cost_spikes(
    metering: DataFrame, as_of: datetime, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return days when a warehouse exceeded ``factor`` times its daily mean over the 30 days before ``as_of``."""
    warehouse_window = Window.partitionBy("warehouse_name")
    in_baseline = (F.col("day") >= (as_of - BASELINE_PERIOD).date()) & (
        F.col("day") < as_of.date()
    )
    baseline_credits = F.when(in_baseline, F.col("daily_credits"))
    threshold = factor * _average_credits(
        F.sum(baseline_credits).over(warehouse_window),
        F.count(baseline_credits).over(warehouse_window),
    )
    return (
        daily_credits(metering)
        .withColumn("threshold", threshold.cast(CREDITS_TYPE))
        .filter(F.col("daily_credits") > F.col("threshold"))
        .withColumnRenamed("day", "spike_date")
    )
