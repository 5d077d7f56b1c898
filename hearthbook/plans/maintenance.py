"""Maintenance jobs: demo data generation and store compaction."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators.keyword_index import KeywordIndex
from hearthbook.operators.loan_book import LoanBook
from hearthbook.plans.inputs import read_table
from hearthbook.sources import catalog, demo_data
from hearthbook.sources.literals import empty_table, create_local_df
from hearthbook.sources.schemas import INPUT_SCHEMAS
from hearthbook.sources.store import Store


def generate_demo_data(
    spark: SparkSession,
    data_dir: str,
    *,
    applicants: int = 100,
    applications: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Populate a new data directory with synthetic applicants and applications, and an empty audit trail."""
    tables = {
        "applicant_profiles": demo_data.generate_applicants(spark, applicants, seed),
        "loan_applications": demo_data.generate_applications(
            spark, applications, applicants, seed
        ),
        "exception_logs": empty_table(spark, INPUT_SCHEMAS["exception_logs"]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return read_table(spark, data_dir, "loan_applications")


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact each table's small appends into one snapshot, and list the directories that are no longer needed.

    Run this after the store's jobs have finished and its streams have caught up and stopped. Nothing is
    deleted; that is left to a retention job.
    """
    store = Store(spark, store_dir)
    book = LoanBook(store)
    if book.loans.exists():
        book.settle()
        book.audit.compact()
        book.changes.compact()
    KeywordIndex(store).compact()
    for spec in catalog.APPEND_ONLY_TABLES:
        for table in store.tables_like(spec):
            table.compact()
    return create_local_df(
        spark, ([folder] for folder in store.unused_folders()), "unused_folder string"
    )
