"""Helpers for building small tables and comparing results."""

import math
import os
import traceback
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthbook.jobs import JOBS
from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import to_struct_type, create_local_df
from hearthbook.sources.schemas import INPUT_SCHEMAS


def require_sample_dir(scale: str) -> str:
    """The folder of sample tables at a scale such as ``sf0.01``. Without samples the test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    schema = to_struct_type(INPUT_SCHEMAS[name])
    return create_local_df(
        spark, ([row[column] for column in schema.names] for row in rows), schema
    )


def append_input_file(
    data_dir: Path | str, name: str, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table atomically, so streaming readers never see a partial file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(to_struct_type(INPUT_SCHEMAS[name]))
        )
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(rows, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path | str, **tables: Sequence[Mapping]) -> str:
    """Write the given input tables to ``data_dir`` and return its path. All other tables are written empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = arrow_table.select(list(columns)) if columns else arrow_table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def _values_equal(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in side.schema]
        for side in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def broadcast_joins_disabled(spark: SparkSession):
    """Disable automatic broadcast joins, so queries are planned as they would be for large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Run the query and sum a metric over its Parquet scans (rows read by default)."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def sum_shuffle_metric(
    df: DataFrame, key: str, metric: str = "shuffleRecordsWritten"
) -> int:
    """Run the query and sum a metric over the shuffles partitioned by ``key`` (rows written by default)."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()

    def sum_subtree(node) -> int:
        is_key_shuffle = (
            node.nodeName() == "Exchange"
            and key in node.outputPartitioning().toString()
        )
        children = map(node.children().apply, range(node.children().size()))
        return (node.metrics().apply(metric).value() if is_key_shuffle else 0) + sum(
            map(sum_subtree, children)
        )

    return sum_subtree(replanned_df._jdf.queryExecution().executedPlan())


def run_concurrently(
    run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run small jobs in threads, since each mostly waits on query planning. ``Future.result`` raises any errors."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


_INJECTED_FAILURE_MESSAGE = "stopped on purpose before a commit"


@contextmanager
def stopping_before_every_commit() -> Iterator[None]:
    """Inject one failure into every table write, after its files are written but before the commit."""
    attempted_paths = set()
    original_publish = Location.publish

    def publish_on_second_attempt(target: Location, staged: Location) -> bool:
        if target.absolute_path() not in attempted_paths:
            attempted_paths.add(target.absolute_path())
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original_publish(target, staged)

    with mock.patch.object(Location, "publish", publish_on_second_attempt):
        yield


def retry_on_injected_failure(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, retrying after each injected failure."""
    for _ in range(50):
        try:
            return job()
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE not in "".join(
                traceback.format_exception(error)
            ):
                raise
    raise AssertionError("the job makes no progress between stops")
