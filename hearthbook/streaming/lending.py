"""Streaming jobs for new applications and flag requests.

The two flagging streams write the loan book once and then write only changes, which are immediately
visible to loan book readers. Compaction, or ``settle=True``, merges the statuses into the loan table's files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE
from hearthbook.operators import flagging, quality
from hearthbook.operators.applications import filter_inserts, is_open
from hearthbook.operators.compliance import find_breaching_applications
from hearthbook.operators.governance import require_write_access
from hearthbook.operators.incremental import append_new_rows
from hearthbook.operators.loan_book import LoanBook
from hearthbook.operators.rules import ALL_RULES, Rule
from hearthbook.operators.scaling import filter_by_keys, combine_summaries
from hearthbook.plans.inputs import read_table, read_tables, stream_table
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store
from hearthbook.streaming.runner import TriggerConfig, run_stream


def _read_insert_stream(
    spark: SparkSession, data_dir: str, schedule: TriggerConfig
) -> DataFrame:
    return filter_inserts(
        stream_table(spark, data_dir, "application_changes", schedule.files_per_batch)
    )


def application_insert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deliver each newly inserted application exactly once, ignoring updates and deletes."""
    store = Store(spark, store_dir)
    delivered_table = store.table(catalog.DELIVERED_INSERTS)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_new_rows(
            delivered_table, batch_df.distinct(), ["change_id"], batch_label
        )

    run_stream(
        _read_insert_stream(spark, data_dir, schedule),
        process_batch,
        store,
        "application_inserts",
        schedule,
    )
    return delivered_table.read()


def auto_flag_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
    settle: bool = False,
    schedule: TriggerConfig = TriggerConfig(every=flagging.SCAN_INTERVAL),
) -> DataFrame:
    """Add new applications to the stored loan book and flag the pending ones above 90% loan-to-value.

    Each micro-batch appends its counts to the scan log. Statuses are written to the store, never to
    the change feed, which prevents a feedback loop. Returns the audit rows written so far.
    """
    require_write_access(role)
    store = Store(spark, store_dir)
    loan_book = LoanBook(store, read_table(spark, data_dir, "loan_applications"))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_df = append_new_rows(
            store.table(catalog.SCANNED_INSERTS),
            batch_df.distinct(),
            ["change_id"],
            batch_label,
        )
        loan_book.add(new_df, batch_label)
        flags_df = loan_book.flag(
            flagging.build_automatic_flags(new_df), "change_id", batch_label
        )
        count_dfs = [
            new_df.agg(F.count("*").alias("new_applications")),
            flags_df.agg(F.count("*").alias("flagged_count")),
        ]
        report_df = flagging.with_scan_message(combine_summaries(count_dfs)).withColumn(
            "scan", F.lit(batch_label)
        )
        store.table(catalog.SCAN_LOG).append(report_df, batch_label)

    run_stream(
        _read_insert_stream(spark, data_dir, schedule),
        process_batch,
        store,
        "auto_flag",
        schedule,
    )
    if settle:
        loan_book.settle()
    audit_df = loan_book.audit.read().filter(F.col("change_id").isNotNull())
    return audit_df.select(
        "change_id", "log_id", "application_id", "flag_reason", "logged_at"
    )


def compliance_breach_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Sequence[Rule] = ALL_RULES,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Check each new application against all lending limits as it arrives, and store the breaches."""
    store = Store(spark, store_dir)
    breaches_table = store.table(catalog.INCOMING_BREACHES)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_df = materialize(batch_df.distinct())
        applicants_df = filter_by_keys(
            read_table(spark, data_dir, "applicant_profiles"), new_df, "applicant_id"
        )
        breaches_df = find_breaching_applications(
            new_df, applicants_df, rules
        ).withColumnRenamed("changed_at", "flagged_at")
        append_new_rows(breaches_table, breaches_df, ["change_id"], batch_label)

    run_stream(
        _read_insert_stream(spark, data_dir, schedule).filter(is_open()),
        process_batch,
        store,
        "breaches",
        schedule,
    )
    return breaches_table.read()


def dq_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily counts of data quality check failures for incoming applications."""
    store = Store(spark, store_dir)
    seen_table = store.table(catalog.MONITORED_INSERTS)
    daily_table = store.table(catalog.DAILY_QUALITY)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        new_df = append_new_rows(
            seen_table, batch_df.distinct(), ["change_id"], batch_label
        )
        tables = read_tables(spark, data_dir, quality.LOANS, quality.APPLICANTS)
        daily_table.rewrite(
            lambda counts_df: quality.update_daily_counts(
                counts_df, new_df, seen_table.read_before(batch_label), tables
            ),
            batch_label,
        )

    run_stream(
        _read_insert_stream(spark, data_dir, schedule),
        process_batch,
        store,
        "quality",
        schedule,
    )
    return daily_table.read()


def flag_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settle: bool = False,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply flag requests as they arrive, and maintain a review queue with one entry per application."""
    store = Store(spark, store_dir)
    loan_book = LoanBook(store, read_table(spark, data_dir, "loan_applications"))
    queue_table = store.table(catalog.REVIEW_QUEUE)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        loan_book.carry_out(batch_df, batch_label)
        queue_table.append(
            flagging.review_queue(
                filter_by_keys(loan_book.audit.read(), batch_df, "application_id")
            ),
            batch_label,
        )

    if schedule.follow or not settle:
        loan_book.open()
    requests_df = stream_table(
        spark, data_dir, "flag_requests", schedule.files_per_batch
    )
    run_stream(requests_df, process_batch, store, "flag_requests", schedule)
    if settle:
        loan_book.settle()
    return queue_table.read()
