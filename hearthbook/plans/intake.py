"""Jobs that ingest JSON Lines exports and Parquet extracts into the lending tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE, DEFAULT_AS_OF
from hearthbook.operators.flagging import to_audit_history
from hearthbook.operators.governance import require_write_access
from hearthbook.operators.incremental import append_new_rows
from hearthbook.operators.intake import conform_lines, conform_table, get_field_specs
from hearthbook.operators.loan_book import LoanBook
from hearthbook.operators.scaling import ensure_parallelism
from hearthbook.plans.inputs import read_table
from hearthbook.sources import catalog
from hearthbook.sources.files import read_json_lines
from hearthbook.sources.filesystem import Location
from hearthbook.sources.store import Store, TableSpec


def _read_raw_lines(
    spark: SparkSession, data_dir: str, export_dir: str | None, target: TableSpec
) -> DataFrame:
    if export_dir:
        return read_json_lines(spark, export_dir)
    lines = read_table(spark, data_dir, "intake_lines").filter(
        F.col("target_table") == target.name
    )
    return ensure_parallelism(
        lines.select("line_id", "file_name", "payload")
    ).withColumn("source", F.col("file_name"))


def _load_lines(
    store: Store, lines: DataFrame, target: TableSpec, as_of: datetime, role: str | None
) -> DataFrame:
    """Validate and journal new lines, then route each entry to the target table or the quarantine.

    Lines are deduplicated by full file path, line ID and payload hash, so new content under a reused
    file name is still loaded. Both downstream writes are labelled with the journal's commit token,
    which makes them idempotent: a rerun completes an interrupted load without writing duplicates.
    Each journal commit also gets a marker file, because labels are lost once a table is compacted and pruned.
    """
    require_write_access(role)
    digest = F.xxhash64("payload")
    validated = conform_lines(
        lines.withColumn("digest", digest), get_field_specs(target.name, as_of)
    )
    validated = validated.withColumn(
        "payload", F.when(~F.col("accepted"), F.col("payload"))
    )
    journal = store.table(TableSpec(f"intake_journal_{target.name}", validated.schema))
    append_new_rows(journal, validated, ["source", "line_id", "digest"])

    table = store.table(target)
    quarantine = store.table(catalog.INTAKE_QUARANTINE)
    for commit in journal.commits():
        marker_file = Location(store.spark, f"{commit.folder}/_DELIVERED")
        label = f"intake.{target.name}.{commit.token}"
        if not marker_file.exists():
            entries = journal.read([commit]).withColumn(
                "target_table", F.lit(target.name)
            )
            accepted = entries.filter("accepted")
            table.append(
                (
                    to_audit_history(accepted)
                    if target is catalog.EXCEPTION_LOGS
                    else accepted
                ),
                label,
            )
            quarantine.append(entries.filter(~F.col("accepted")), label)
            marker_file.write_text()
    return journal.read().drop("file_name", "payload", "source", "digest")


def load_applicant_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    export_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Load raw applicant records, quarantining those that fail a type, length or required-field check.

    Reads the JSON Lines files under ``export_dir`` if given, otherwise the ``intake_lines`` table.
    Returns every line loaded so far with its typed values and validation result.
    """
    target = catalog.APPLICANT_PROFILES
    return _load_lines(
        Store(spark, store_dir),
        _read_raw_lines(spark, data_dir, export_dir, target),
        target,
        DEFAULT_AS_OF,
        role,
    )


def load_loan_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    export_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Load raw applications, defaulting a missing status to pending and quarantining invalid records."""
    target = catalog.LOAN_APPLICATIONS
    return _load_lines(
        Store(spark, store_dir),
        _read_raw_lines(spark, data_dir, export_dir, target),
        target,
        DEFAULT_AS_OF,
        role,
    )


def load_exception_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    export_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load raw audit records, defaulting a missing timestamp to ``as_of`` and quarantining invalid records."""
    target = catalog.EXCEPTION_LOGS
    return _load_lines(
        Store(spark, store_dir),
        _read_raw_lines(spark, data_dir, export_dir, target),
        target,
        as_of,
        role,
    )


def table_conform(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "loan_applications",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate every row of an existing lending table against the field specs used for loading. Writes nothing."""
    return conform_table(
        read_table(spark, data_dir, table), get_field_specs(table, as_of)
    )


def table_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
) -> DataFrame:
    """Create or replace the store's applicant profiles from a full Parquet extract, and return them."""
    require_write_access(role)
    profiles = Store(spark, store_dir).table(catalog.APPLICANT_PROFILES)
    return profiles.replace(read_table(spark, data_dir, "applicant_profiles"))


def table_append(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    role: str | None = ADMIN_ROLE,
    delivery: str = "",
) -> DataFrame:
    """Append a Parquet batch of loans and return the loan book. ``delivery`` is an optional idempotency key."""
    require_write_access(role)
    book = LoanBook(Store(spark, store_dir))
    book.add(
        read_table(spark, data_dir, "loan_applications"),
        delivery and f"delivery.{delivery}",
    )
    return book.read()
