"""Readers for job input tables.

A data directory holds each table as ``<name>.parquet``, either a file or a directory of files. A store
can also be used as a data directory, so reports can run on the output of the loading and flagging jobs.
Partition pruning limits spans partitioned by ``event_date``, and metering by ``start_date``, to the days a check needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import ADMIN_ROLE
from hearthbook.operators.governance import apply_access_policy
from hearthbook.operators.loan_book import LoanBook
from hearthbook.operators.telemetry import MEASURE_FIELDS, SpanLayout, typed_spans
from hearthbook.sources import catalog
from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import to_struct_type, empty_table
from hearthbook.sources.schemas import INPUT_SCHEMAS
from hearthbook.sources.store import Store

LENDING_TABLES = ("loan_applications", "applicant_profiles", "exception_logs")

_STORED_INPUTS = {
    spec.name: spec
    for spec in (
        catalog.APPLICANT_PROFILES,
        catalog.LOAN_APPLICATIONS,
        catalog.EXCEPTION_LOGS,
    )
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_files(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data directory contains files for the table."""
    return Location(spark, _path(data_dir, name)).exists()


def _is_stored(spark: SparkSession, data_dir: str, name: str) -> bool:
    if name not in _STORED_INPUTS or has_files(spark, data_dir, name):
        return False
    return Store(spark, data_dir).table(_STORED_INPUTS[name]).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = to_struct_type(INPUT_SCHEMAS[name])
    if not _is_stored(spark, data_dir, name):
        return spark.read.schema(schema).parquet(_path(data_dir, name))
    store = Store(spark, data_dir)
    spec = _STORED_INPUTS[name]
    df = (
        LoanBook(store).read()
        if spec is catalog.LOAN_APPLICATIONS
        else store.table(spec).read()
    )
    return df.select(*schema.names)


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a supplementary input table, or return an empty DataFrame if it is missing."""
    if has_files(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return empty_table(spark, INPUT_SCHEMAS[name])


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_loans_and_applicants(
    spark: SparkSession,
    data_dir: str,
    role: str | None = ADMIN_ROLE,
    application_ids: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Read loans and applicants under the access policy for ``role``, filtering loans to ``application_ids`` if given."""
    loans, applicants = (
        apply_access_policy(read_table(spark, data_dir, name), name, role)
        for name in LENDING_TABLES[:2]
    )
    return (
        loans.filter(F.col("application_id").isin(*application_ids))
        if application_ids
        else loans
    ), applicants


def read_spans(
    spark: SparkSession,
    data_dir: str,
    agent: str | None,
    layout: SpanLayout,
    fields: Sequence[str] = MEASURE_FIELDS,
    worth_parsing: Column | None = None,
) -> DataFrame:
    """Read typed spans for one agent, or for all if ``agent`` is None. ``worth_parsing`` prefilters raw spans only."""
    if layout.landed_dir:
        landed_table = Store(spark, layout.landed_dir).table(catalog.TYPED_SPANS)
        if not landed_table.exists():
            raise ValueError(f"no spans have landed in {layout.landed_dir}")
        return (
            landed_table.read()
            if agent is None
            else landed_table.read().filter(F.col("agent_name") == agent)
        )
    raw_spans = read_table(spark, data_dir, "agent_spans")
    return typed_spans(
        raw_spans if worth_parsing is None else raw_spans.filter(worth_parsing),
        agent,
        fields,
        layout,
    )


def read_requests(
    spark: SparkSession,
    data_dir: str,
    agent: str | None,
    layout: SpanLayout,
    fields: Sequence[str] = MEASURE_FIELDS,
) -> DataFrame:
    """Return only the request spans from ``read_spans``."""
    spans = read_spans(
        spark, data_dir, agent, layout, ("span_name", *fields), layout.may_be_request()
    )
    return spans.filter("is_request")


def read_metering(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Read the metering rows for one warehouse."""
    return read_table(spark, data_dir, "warehouse_metering").filter(
        F.col("warehouse_name") == warehouse
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default Spark ignores a new file that is dated more than a week before the newest one.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream only accepts a single file as a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def check_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise a ``SchemaError`` listing every declared column that is missing from the files or has the wrong type."""
    errors = []
    for name in names:
        if not _is_stored(spark, data_dir, name):
            actual_types = dict(spark.read.parquet(_path(data_dir, name)).dtypes)
            expected_types = {
                field.name: field.dataType.simpleString()
                for field in to_struct_type(INPUT_SCHEMAS[name])
            }
            errors += [
                f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
                for column, expected_type in expected_types.items()
                if actual_types.get(column)
                not in (expected_type, expected_type.removesuffix("_ntz"))
            ]
    if errors:
        raise SchemaError("; ".join(errors))
