from pyspark.sql import functions as F

from hearthbook.operators.citations import build_rule_topics
from hearthbook.operators.compliance import breach_exposure, find_unflagged_breaches
from hearthbook.operators.reporting import (
    estimate_distinct_counts,
    build_exposure_bridge,
    risk_report,
)
from hearthbook.operators.rules import ALL_RULES
from hearthbook.plans.reporting import applicant_exposure
from hearthbook.sources.demo_data import generate_applicants, generate_applications
from hearthbook.sources.scratch import materialize
from tests.builders import applicant, loan, exception_log
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    sorted_rows,
    sum_shuffle_metric,
    table,
    broadcast_joins_disabled,
    write_tables,
)


def test_risk_report_aggregates_each_metric_at_its_documented_grain(spark):
    applicants = [
        applicant("twice", score=600),
        applicant("twice", score=600),
        applicant("no loan", score=900),
    ]
    loans = [
        loan("A", 100, 200, owner="twice"),
        loan("B", 300, 0, status="Declined", owner="twice"),
        loan("C", 0, 100, purpose="Investment", owner="twice"),
        loan("orphan", owner="nobody"),
        loan("odd status", status="pending", owner="twice"),
    ]
    report_df = risk_report(
        table(spark, "loan_applications", loans),
        table(spark, "applicant_profiles", applicants),
        table(
            spark,
            "exception_logs",
            [
                exception_log("1", "A"),
                exception_log("2", "A"),
                exception_log("3", "orphan"),
            ],
        ),
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("PAYG", "Owner-Occupier", 2, 800, 50.0, 600, 75.0, 700.0, 4),
        ("PAYG", "Investment", 1, 0, 0.0, 0, None, 700.0, None),
    ]


def test_risk_report_preserves_nulls_and_counts_duplicate_ids_once_per_segment(spark):
    applicants = [
        applicant("two jobs", employment=employment_type)
        for employment_type in ("PAYG", "Casual")
    ]
    applicants += [applicant(), applicant("no job", employment=None), applicant(None)]
    loans = [
        loan("A", 100, 200),
        loan("A", 300, 300, status="Declined", owner="two jobs"),
        loan(None, 400, 0),
        loan("", 10, 100, purpose=None),
        {**loan(None, owner="no job"), "loan_amount": None},
        loan("no owner", owner=None),
        loan("no status", status=None),
    ]
    other_dfs = (
        table(spark, "applicant_profiles", applicants),
        table(
            spark,
            "exception_logs",
            [
                exception_log("1", "A"),
                exception_log("2", "A"),
                exception_log("3", None),
                exception_log("4", ""),
            ],
        ),
    )
    assert [
        tuple(row)
        for row in risk_report(
            table(spark, "loan_applications", loans), *other_dfs
        ).collect()
    ] == [
        ("Casual", "Owner-Occupier", 1, 300, 100.0, 300, 100.0, 700.0, 2),
        ("PAYG", "Owner-Occupier", 1, 800, 75.0, 300, 37.5, 700.0, 4),
        ("PAYG", None, 1, 10, 10.0, 0, 0.0, 700.0, 1),
        (None, "Owner-Occupier", 0, 0, None, 0, None, None, None),
    ]
    assert risk_report(table(spark, "loan_applications", []), *other_dfs).isEmpty()


def test_risk_report_does_not_shuffle_amounts_by_application_id(spark):
    varied_df = generate_applications(spark, 40_000, 10_000).coalesce(1)
    constant_df = varied_df.withColumns(
        {name: F.lit(loan()[name]) for name in ("loan_amount", "property_value")}
    )
    applicants_df = generate_applicants(spark, 10_000)
    logs_df = table(spark, "exception_logs", [exception_log("1", "A")])
    with broadcast_joins_disabled(spark):
        varied_bytes, constant_bytes = (
            sum_shuffle_metric(
                risk_report(materialize(loans_df), applicants_df, logs_df),
                "application_id",
                "shuffleBytesWritten",
            )
            for loans_df in (varied_df, constant_df)
        )
    assert 0 < varied_bytes < 1.05 * constant_bytes


def test_exposure_bridge_reconciles_loan_book_with_risk_report(spark):
    tables = build_edge_case_tables()
    loans_df, applicants_df, logs_df = (
        table(spark, name, tables[name])
        for name in ("loan_applications", "applicant_profiles", "exception_logs")
    )
    reported_exposure = dict(
        sorted_rows(
            risk_report(loans_df, applicants_df, logs_df)
            .groupBy("loan_purpose")
            .sum("total_exposure")
        )
    )
    for purpose, book_total, invalid, orphan, double_counted, total in sorted_rows(
        build_exposure_bridge(loans_df, applicants_df)
    ):
        assert (
            book_total - invalid - orphan + double_counted
            == total
            == reported_exposure[purpose]
        )


def test_aggregations_avoid_many_to_many_join_explosion(spark):
    def replicate_row(row):
        return spark.range(200_000).select(
            *(F.lit(value).alias(name) for name, value in row.items())
        )

    loans_df = materialize(replicate_row(loan(amount=1, value=1)))
    applicants_df = materialize(replicate_row(applicant()))
    logs_df = table(spark, "exception_logs", [])
    pair_count = 200_000**2
    assert sorted_rows(
        risk_report(loans_df, applicants_df, logs_df), "total_exposure"
    ) == [(pair_count,)]
    assert sorted_rows(breach_exposure(loans_df, applicants_df), "breach_exposure") == [
        (pair_count,)
    ]
    assert sorted_rows(
        find_unflagged_breaches(loans_df, applicants_df, logs_df), "breach_flags"
    ) == [(["LTV_BREACH"],)]
    assert ("ltv", pair_count) in sorted_rows(
        build_rule_topics(loans_df, applicants_df, ALL_RULES),
        "rule_name",
        "failed_count",
    )


def test_estimated_distinct_counts_are_within_five_percent(spark):
    edge_case_rows = [
        loan(None, status="only null"),
        loan("", status="only empty"),
        *build_edge_case_tables()["loan_applications"],
    ]
    loans_df = generate_applications(spark, 200_000, 30_000).unionByName(
        table(spark, "loan_applications", edge_case_rows)
    )
    exact_df = loans_df.groupBy("loan_purpose", "status").agg(
        F.count("*"),
        F.sum("loan_amount"),
        F.count_distinct("application_id"),
        F.count_distinct("applicant_id"),
    )
    for estimated_row, exact_row in zip(
        sorted_rows(estimate_distinct_counts(loans_df)),
        sorted_rows(exact_df),
        strict=True,
    ):
        assert estimated_row[:4] == exact_row[:4]
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(estimated_row[4:], exact_row[4:])
        )


def test_income_multiple_is_checked_against_total_open_exposure_per_applicant(
    spark, tmp_path
):
    loans = [
        loan("A", 400_000),
        loan("B", 320_001, status="Approved"),
        loan("C", status="Declined"),
    ]
    loans += [loan("D", 360_000, owner="APL-2")] * 2
    applicants = [applicant(), applicant("APL-2"), applicant("APL-3", income=-1)]
    data_dir = write_tables(
        tmp_path, loan_applications=loans, applicant_profiles=applicants
    )
    assert sorted_rows(applicant_exposure(spark, data_dir)) == [
        ("APL-1", 120_000, 2, 720_001, 36.0, True),
        ("APL-2", 120_000, 1, 720_000, 36.0, False),
        ("APL-3", -1, 0, 0, None, False),
    ]
