import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hearthbook.operators.scaling import (
    skew_aware_join,
    null_safe_join,
    combine_summaries,
    top_k_per_group,
    uncoalesced_join,
    with_running_total,
)
from hearthbook.sources.literals import create_local_df
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    sorted_rows,
    settings,
    sum_shuffle_metric,
    broadcast_joins_disabled,
)

ROWS = 60_000


def max_key_rows_per_partition(joined_df) -> int:
    key_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "key")
        .count()
    )
    return key_counts_df.agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with one hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(ROWS, numPartitions=24).select(
        key.alias("key"), F.lit("same").alias("payload")
    )


@pytest.fixture
def lookup(spark):
    keys_df = spark.range(0, ROWS, 2).select(
        F.col("id").alias("key"), F.lit("first").alias("detail")
    )
    return keys_df.unionByName(
        create_local_df(
            spark, [(0, "second"), (None, "none")], "key bigint, detail string"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, lookup, how):
    with broadcast_joins_disabled(spark):
        assert_tables_equal(
            skew_aware_join(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
        )


def test_hot_and_null_keys_are_spread_across_partitions(spark, skewed, lookup):
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew_aware_join(
            skewed, lookup.filter("detail = 'first'"), "key", "left"
        )
        assert max_key_rows_per_partition(joined_df) < ROWS / 3 / 2


def test_hot_keys_on_either_side_are_spread_across_partitions(spark, skewed):
    key = F.when(F.col("id") % 3 == 2, 1).otherwise(F.col("id"))
    skewed_lookup_df = spark.range(ROWS, numPartitions=24).select(
        key.alias("key"), F.col("id").alias("detail")
    )
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew_aware_join(
            skewed, skewed_lookup_df, "key", lookup_repeats=True
        )
        assert_tables_equal(joined_df, skewed.join(skewed_lookup_df, "key"))
        assert max_key_rows_per_partition(joined_df) < ROWS / 3 / 2


def test_lookup_just_above_broadcast_threshold_uses_shuffled_hash_join(
    spark, skewed, lookup
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200kb"}):
        joined_df = skew_aware_join(skewed, lookup, "key", "left")
        assert "ShuffledHashJoin" in get_executed_plan(joined_df.groupBy().count())
        assert_tables_equal(joined_df, skewed.join(lookup, "key", "left"))


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = get_executed_plan(skew_aware_join(skewed, lookup, "key").groupBy().count())
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(skewed, lookup, "key", "full")


def test_uncoalesced_join_preserves_partition_count_unless_broadcast(
    spark, skewed, lookup
):
    assert "hashpartitioning" not in get_executed_plan(
        uncoalesced_join(skewed, lookup, "key", "left")
    )
    with broadcast_joins_disabled(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "13"}
    ):
        joined_df = uncoalesced_join(skewed, lookup, "key", "left")
        assert joined_df.rdd.getNumPartitions() == 13
        assert_tables_equal(joined_df, skewed.join(lookup, "key", "left"))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(1000).withColumn("group", F.col("id") % 2),
        "group",
        [F.desc("id")],
        2,
        "rank",
    )
    assert sorted_rows(top_k_df, "id", "rank") == [
        (996, 2),
        (997, 2),
        (998, 1),
        (999, 1),
    ]
    assert "Partial" in get_executed_plan(top_k_df).split("Exchange")[1]


def test_bucketed_running_total_matches_sequential_sum(spark):
    rng = random.Random(3)
    amounts = {
        group: [rng.randrange(-5, 10) for _ in range(200)] for group in ("a", None)
    }
    rows = [
        (group, position, amount)
        for group, series in amounts.items()
        for position, amount in enumerate(series)
    ]
    df = create_local_df(spark, rows, "group string, place int, amount int")
    totals_df = with_running_total(
        df, ["group"], "place", F.floor(F.col("place") / 17), F.col("amount")
    )
    assert set(
        sorted_rows(totals_df, "group", "place", "running_total", "group_total")
    ) == {
        (group, position, total, sum(series))
        for group, series in amounts.items()
        for position, total in enumerate(accumulate(series))
    }


def test_running_total_preserves_nulls_and_duplicate_rows(spark):
    expected = [
        ("a", None, 1, 12, 1),
        ("a", 1, 2, 12, 5),
        ("a", 1, 2, 12, 5),
        ("a", 11, None, 12, None),
        ("a", 12, 7, 12, 12),
        ("no amounts", 1, None, None, None),
        (None, None, 3, 3, 3),
    ]
    for rows in (expected, []):
        df = create_local_df(
            spark, [row[:3] for row in rows], "group string, place int, amount int"
        )
        totals_df = with_running_total(
            df, ["group"], "place", F.floor(F.col("place") / 10), F.col("amount")
        )
        schema = "group string, place int, amount int, group_total bigint, running_total bigint"
        assert_tables_equal(totals_df, create_local_df(spark, rows, schema))


def test_running_total_shuffles_each_row_once_without_broadcast(spark, skewed):
    df = skewed.select((F.col("key") % 7).alias("group"), F.col("key").alias("place"))

    def build_totals():
        return with_running_total(
            df, ["group"], "place", F.floor(F.col("place") / 10_000), F.lit(1)
        )

    assert "Broadcast" not in get_executed_plan(build_totals())
    with broadcast_joins_disabled(spark):
        assert ROWS <= sum_shuffle_metric(build_totals(), "_band") < 1.1 * ROWS


def test_sorted_null_safe_join_matches_unsorted_join(spark):
    left_df = create_local_df(
        spark, [(1, 5), (1, 5), (1, None), (None, 2), (2, 3)], "key int, place int"
    )
    right_df = create_local_df(
        spark, [(1, None), (None, "no key"), (3, "unused")], "key int, detail string"
    )
    assert_tables_equal(
        null_safe_join(left_df, right_df, ["key"], sorted_by="place"),
        null_safe_join(left_df, right_df, ["key"]),
    )
    with pytest.raises(ValueError, match="left"):
        null_safe_join(left_df, right_df, ["key"], "left", sorted_by="place")


def test_combine_summaries_without_keys_always_returns_one_row(spark):
    empty_df = spark.range(0).select(F.col("id").alias("a"))
    assert sorted_rows(combine_summaries([empty_df, spark.range(7, 8)])) == [(None, 7)]
    assert sorted_rows(combine_summaries([empty_df])) == [(None,)]
