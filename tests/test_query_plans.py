"""Tests for physical plan properties that affect job scalability."""

import pytest
from pyspark.sql import functions as F

from hearthbook.jobs import JOBS
from hearthbook.operators.applications import join_distinct_applicants
from hearthbook.sources.demo_data import generate_applicants, generate_applications
from tests.support import (
    get_executed_plan,
    require_sample_dir,
    settings,
    broadcast_joins_disabled,
)


def get_job_plan(spark, job_name: str) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_executed_plan(JOBS[job_name](spark, require_sample_dir("sf0.001")))


def test_status_filter_is_pushed_down(spark):
    assert "In(status, [Approved,Pending])" in get_job_plan(
        spark, "compliance_breaches"
    )


def test_risk_report_prunes_pii_columns(spark):
    plan = get_job_plan(spark, "portfolio_risk_report")
    assert not any(
        column in plan for column in ("full_name", "annual_income", "flag_reason")
    )


def test_document_categorize_prunes_file_bytes_column(spark):
    assert "file_bytes" not in get_job_plan(spark, "document_categorize")


def test_percentiles_scan_and_parse_spans_once(spark):
    plan = get_job_plan(spark, "fleet_baseline_metrics")
    assert (
        plan.count("FileScan") == 1
        and "resource_attributes" not in plan
        and "SinglePartition" not in plan
    )


def test_cumulative_spend_scans_metering_once(spark):
    assert (
        get_job_plan(spark, "budget_access_state").count("warehouse_metering.parquet")
        == 1
    )


def test_skewed_applicant_join_key_is_salted(spark):
    skewed_id = F.when(
        F.pmod(F.hash("applicant_id"), F.lit(3)) == 0, "APL-0001"
    ).otherwise(F.col("applicant_id"))
    applicants_df = generate_applicants(spark, 60_000).withColumn(
        "applicant_id", skewed_id
    )
    loans_df = generate_applications(spark, 1, 1)
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        partition_counts_df = (
            join_distinct_applicants(loans_df, applicants_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_partition_rows, total_rows = partition_counts_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert total_rows > 15_000 and max_partition_rows < 0.7 * total_rows


def test_point_lookup_is_pushed_down_through_salted_view(spark):
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        [application_id] = (
            JOBS["compliance_breaches"](spark, require_sample_dir("sf0.01"))
            .agg(F.min("application_id"))
            .first()
        )
        plan = get_executed_plan(
            spark.sql(
                "SELECT * FROM compliance_breaches WHERE application_id = ?",
                [application_id],
            )
        )
    assert "_salt" in plan and f"EqualTo(application_id,{application_id})" in plan


@pytest.mark.parametrize(
    "name",
    [
        "policy_assessment",
        "semantic_query",
        "dq_report",
        "alert_backfill",
        "policy_search_hybrid",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_scalar_python_udf(
    spark, name
):
    with broadcast_joins_disabled(spark):
        plan = get_job_plan(spark, name)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
