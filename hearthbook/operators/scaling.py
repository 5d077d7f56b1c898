"""Join, window and partitioning utilities that keep work evenly distributed under data skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.functions.labels import all_of
from hearthbook.sources.literals import create_local_df

MIN_REPARTITION_BYTES = 256 * 1024
KEY_SAMPLE_FRACTION = 0.01
# Hot keys are split into salt buckets, each about a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4


def _as_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    The shuffle is skipped if the input is tiny or already splits into enough tasks.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = num_cores // 2 + 1
    if (
        not MIN_REPARTITION_BYTES
        <= _estimate_size_bytes(df)
        < min_tasks * _get_sql_conf(df).filesMaxPartitionBytes()
    ):
        return df
    num_tasks = len(df.inputFiles()) or df.rdd.getNumPartitions()
    return df if num_tasks >= min_tasks else df.repartition(num_cores)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sorted_by: str | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Spark partitions a null-safe join by expressions derived from the keys, so a window over the keys shuffles again.
    If ``sorted_by`` names a column of ``left``, the join runs as a union and window instead, and a later window over
    the keys in that order reuses its shuffle and sort. ``right`` must then have at most one row per key.
    """
    if sorted_by is None:
        right_key_aliases = {key: f"_other_{key}" for key in keys}
        join_condition = all_of(
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in right_key_aliases.items()
        )
        return left.join(
            right.withColumnsRenamed(right_key_aliases), join_condition, how
        ).drop(*right_key_aliases.values())
    if how != "inner":
        raise ValueError(f"a sorted join cannot be {how!r}")

    packed_right = right.select(
        *keys, F.struct(*right.drop(*keys).columns).alias("_partner")
    )
    # Right-side rows have a null ``sorted_by`` and sort first, so they are in the window frame of every row with that key.
    key_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(sorted_by))
    return (
        union_by_name([left, packed_right])
        .withColumn("_found", F.first("_partner", ignorenulls=True).over(key_window))
        .filter(F.col("_partner").isNull() & F.col("_found").isNotNull())
        .select(*left.columns, "_found.*")
    )


def _estimate_salt_counts(df: DataFrame, keys: list[str]) -> dict[tuple, int]:
    """Sample ``df`` and return the number of salt buckets for each key that needs more than one."""
    total_buckets = _get_sql_conf(df).numShufflePartitions() * SPLITS_PER_PARTITION
    counts = (
        df.select(*keys)
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(F.grouping_id().alias("_is_total"), F.count("*").alias("_rows"))
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(total_buckets + 1)
        .collect()
    )
    if not counts:
        return {}
    total_row, *top_key_rows = counts
    bucket_size = max(total_row["_rows"] / total_buckets, 2)
    return {
        row[: len(keys)]: math.ceil(row["_rows"] / bucket_size)
        for row in top_key_rows
        if row["_rows"] > bucket_size
    }


def _origin(df: DataFrame) -> Column:
    """Return a salt seed that spreads even identical rows and is deterministic across task retries.

    Rows from a Parquet scan use a hash of the file path and row index, which preserves predicate pushdown to
    that scan. Other rows use the partition ID, which Spark never pushes a filter past.
    """
    plan = df._jdf.queryExecution().analyzed()
    scan_metadata = plan.collectLeaves().head().metadataOutput()
    plan_metadata = plan.metadataOutput()
    is_single_scan = scan_metadata.size() == 1 == plan_metadata.toString().count(
        "_metadata#"
    ) and plan_metadata.contains(scan_metadata.head())
    if is_single_scan and "row_index" in scan_metadata.head().dataType().sql():
        return F.hash("_metadata.file_path", "_metadata.row_index")
    return F.spark_partition_id()


def _with_salt(
    df: DataFrame,
    keys: list[str],
    split_keys: dict[tuple, int],
    replicated_keys: dict[tuple, int],
) -> DataFrame:
    """Add ``_salt``, assigning rows of ``split_keys`` to one bucket and copying rows of ``replicated_keys`` to every bucket."""
    schema = (
        StructType([df.schema[key] for key in keys])
        .add("_pieces", "integer")
        .add("_is_cut", "boolean")
    )
    hot_keys = [
        (*key, num_buckets, key in split_keys)
        for key, num_buckets in (split_keys | replicated_keys).items()
    ]
    seeded_df = df.withColumn("_origin", _origin(df) if split_keys else F.lit(0))
    joined_df = null_safe_join(
        seeded_df,
        F.broadcast(create_local_df(df.sparkSession, hot_keys, schema)),
        keys,
        "left",
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    salts = F.when(F.col("_is_cut"), F.array(F.pmod("_origin", num_buckets))).otherwise(
        F.sequence(F.lit(0), num_buckets - 1)
    )
    return joined_df.select(*df.columns, F.explode(salts).alias("_salt"))


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    lookup_repeats: bool = False,
) -> DataFrame:
    """Run ``df.join(lookup, on, how)``, handling skewed join keys, including null.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Above the threshold,
    each hot key is salted into buckets and its matching lookup rows are replicated to every bucket. With
    ``lookup_repeats``, an inner join does the same for keys that are hot in the lookup. Hot keys are detected
    by sampling eagerly during this call. The sample affects only partitioning, never the join result.
    """
    if how not in (
        ["inner"] if lookup_repeats else ["inner", "left", "left_semi", "left_anti"]
    ):
        raise ValueError(f"this lookup cannot be joined as {how!r}")
    keys = _as_key_list(on)
    sql_conf = _get_sql_conf(df)
    lookup_bytes = _estimate_size_bytes(lookup)
    if df.isStreaming or lookup_bytes <= sql_conf.autoBroadcastJoinThreshold():
        return df.join(lookup, keys, how)

    lookup = lookup.dropna(subset=keys)
    df_split_keys = _estimate_salt_counts(df, keys)
    lookup_hot_keys = _estimate_salt_counts(lookup, keys) if lookup_repeats else {}
    lookup_split_keys = {
        key: num_buckets
        for key, num_buckets in lookup_hot_keys.items()
        if num_buckets > df_split_keys.get(key, 0)
    }
    df_split_keys = {
        key: num_buckets
        for key, num_buckets in df_split_keys.items()
        if key not in lookup_split_keys
    }
    if df_split_keys or lookup_split_keys:
        df = _with_salt(df, keys, df_split_keys, lookup_split_keys)
        lookup = _with_salt(lookup, keys, lookup_split_keys, df_split_keys)
        keys = [*keys, "_salt"]

    # A shuffle hash join is faster than sort-merge but cannot spill, so the lookup must be small per task and in total.
    max_hash_join_bytes = (
        sql_conf.autoBroadcastJoinThreshold() * sql_conf.numShufflePartitions()
    )
    if lookup_bytes <= min(max_hash_join_bytes, sql_conf.filesMaxPartitionBytes()):
        lookup = lookup.hint("shuffle_hash")
    return df.join(lookup, keys, how).drop("_salt")


def uncoalesced_join(df: DataFrame, lookup: DataFrame, on: str, how: str) -> DataFrame:
    """Run ``df.join(lookup, on, how)`` across all configured shuffle partitions, unless the lookup is broadcast.

    Adaptive query execution coalesces partitions by compressed size, so highly compressible rows would cause larger sorts.
    """
    sql_conf = _get_sql_conf(df)
    if _estimate_size_bytes(lookup) > sql_conf.autoBroadcastJoinThreshold():
        df = df.repartition(sql_conf.numShufflePartitions(), on)
    return df.join(lookup, on, how)


def filter_by_keys(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``.

    The semi join filters the table as it is scanned, so a small batch never forces a large table to shuffle.
    """
    return skew_aware_join(
        table, batch.select(*_as_key_list(on)).distinct(), on, "left_semi"
    )


def find_existing_keys(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``batch`` that exist in ``table``."""
    return filter_by_keys(table.select(*_as_key_list(on)), batch, on).distinct()


def with_membership_flag(
    df: DataFrame, member_keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows whose key is in ``member_keys``, which must be distinct."""
    flagged_df = skew_aware_join(
        df,
        member_keys.withColumn(flag_column, F.lit(True)),
        member_keys.columns,
        "left",
    )
    return flagged_df.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def top_k_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies this window group limit before and after the shuffle, so a group's final task receives
    at most ``k`` rows from each input partition rather than the whole group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_as_key_list(group_by)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], *version_columns: str
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_columns``."""
    return top_k_per_group(
        df, key, [F.desc(name) for name in version_columns], 1, "_place"
    ).drop("_place")


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    bucket: Column,
    amount: Column,
) -> DataFrame:
    """Add ``running_total``, ordered by ``order_by`` and including ties, and ``group_total``.

    ``bucket`` splits the ordering column into consecutive ranges. Each bucket is summed independently and
    offset by the total of the preceding buckets, so no task sorts more than one bucket of a group.
    """
    bucketed_df = df.withColumns({"_band": bucket, "_amount": amount})
    group_window = Window.partitionBy(*group_by)
    offsets = (
        bucketed_df.groupBy(*group_by, "_band")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *group_by,
            "_band",
            (
                F.sum("_amount").over(group_window.orderBy("_band")) - F.col("_amount")
            ).alias("_before"),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy(*group_by, "_band").orderBy(order_by)
    return (
        null_safe_join(bucketed_df, offsets, [*group_by, "_band"], sorted_by=order_by)
        .withColumn(
            "running_total", F.col("_before") + F.sum("_amount").over(bucket_window)
        )
        .drop("_band", "_amount", "_before")
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Combine summaries that have one row per key and different measures, keeping every key.

    Without keys the result is exactly one row, even when the summaries are empty.
    """
    unioned_df = union_by_name(summaries)
    measure_columns = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in measure_columns)
    )
