"""Manual assessor actions on a single application."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.governance import require_write_access
from hearthbook.operators.loan_book import LoanBook
from hearthbook.plans.inputs import read_table
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.schemas import INPUT_SCHEMAS
from hearthbook.sources.store import Store


def flag_application(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str,
    application_id: str,
    reason: str,
    as_of: datetime,
    role: str,
) -> DataFrame:
    """Flag one application for exception review and return the outcome.

    The request ID is a hash of the request's content, so retrying with the same ``as_of`` is idempotent.
    """
    require_write_access(role)
    request = create_local_df(
        spark,
        [(None, as_of, role, application_id, reason)],
        INPUT_SCHEMAS["flag_requests"],
    )
    loan_book = LoanBook(
        Store(spark, store_dir), read_table(spark, data_dir, "loan_applications")
    )
    outcomes = loan_book.carry_out(
        request.withColumn("request_id", F.xxhash64(*request.columns))
    )
    loan_book.open()
    return outcomes.select("outcome", "message")
