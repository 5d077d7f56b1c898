import pytest
from pyspark.sql import functions as F

from hearthbook.sources.demo_data import generate_applicants, generate_applications
from tests.support import assert_tables_equal, sorted_rows, settings


def test_ids_are_unique_beyond_four_digits_and_every_loan_has_an_applicant(spark):
    applicants_df = generate_applicants(spark, 12_000)
    loans_df = generate_applications(spark, 20_000, 12_000)
    assert sorted_rows(
        applicants_df.agg(
            F.count_distinct("applicant_id"),
            F.min("credit_score"),
            F.max("credit_score"),
        )
    ) == [(12_000, 520, 850)]
    assert (
        loans_df.join(applicants_df, "applicant_id")
        .select("application_id")
        .distinct()
        .count()
        == 20_000
    )
    status_shares = {
        status: count / 20_000
        for status, count in sorted_rows(loans_df.groupBy("status").count())
    }
    expected = {
        "Approved": 0.3,
        "Declined": 0.2,
        "Exception Review": 0.1,
        "Pending": 0.4,
    }
    assert status_shares == pytest.approx(expected, abs=0.02)


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    baseline = generate_applications(spark).toArrow()
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert_tables_equal(generate_applications(spark), baseline)
    assert sorted_rows(generate_applications(spark, seed=1)) != sorted_rows(baseline)
