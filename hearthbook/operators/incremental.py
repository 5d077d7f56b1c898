"""Incremental writes that append only new data to a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.scaling import (
    skew_aware_join,
    filter_by_keys,
    find_existing_keys,
)
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Commit, StoredTable


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to those whose ``column`` is between the batch's min and max values.

    Ids and dates increase as data arrives, so Parquet statistics let the scan skip most of a long
    history. Data skipping does not work for ``timestamp_ntz`` columns.
    """
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    low, high = (F.lit(bound).cast(batch.schema[column].dataType) for bound in bounds)
    return stored.filter(F.col(column).between(low, high))


def append_new_rows(
    table: StoredTable, df: DataFrame, key: Sequence[str], label: str = ""
) -> DataFrame:
    """Append rows whose key is not already in the table, and return them as read back from storage.

    Keys must be non-null, and ``df`` must not itself contain redelivered duplicates. The table is the
    only deduplication state, so a redelivery is detected however late it arrives. If ``label`` is set,
    even an empty result is committed, so that a replay returns the same result.
    """

    def find_new_rows(commits: list[Commit]) -> DataFrame | None:
        if not commits:
            return df
        incoming = materialize(df)
        existing_keys = find_existing_keys(
            filter_to_batch_range(table.read(commits), incoming, key[0]), incoming, key
        )
        new_rows = skew_aware_join(incoming, existing_keys, key, "left_anti")
        if label:
            return new_rows
        new_rows = materialize(new_rows)
        return None if new_rows.isEmpty() else new_rows

    return table.extend(find_new_rows, label)


def accumulate_partial_sums(
    table: StoredTable,
    partial_sums: DataFrame,
    group_columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Append a batch's partial sums, and return all stored partial sums for the groups in that batch."""
    appended = table.append(partial_sums, label)
    if len(table.commits()) == 1:
        return appended
    return filter_by_keys(
        filter_to_batch_range(table.read(), appended, group_columns[0]),
        appended,
        group_columns,
    )
