from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hearthbook.operators.incremental import append_new_rows
from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.scratch import materialize, new_scratch_path, temporary_steps
from hearthbook.sources.store import ConcurrentWriteError, TableSpec
from tests.support import sorted_rows

UNKEYED_SPEC = TableSpec("plain", "id bigint, word string")
KEYED_SPEC = TableSpec("keyed", "id bigint, word string", key=("id",))


def words(spark, *rows):
    return create_local_df(spark, rows, UNKEYED_SPEC.columns)


def test_missing_table_reads_as_empty_with_schema(store):
    table = store.table(UNKEYED_SPEC)
    assert (
        not table.exists()
        and table.read().columns == ["id", "word"]
        and sorted_rows(table.read()) == []
    )


def test_append_matches_columns_by_name(spark, store):
    table = store.table(UNKEYED_SPEC)
    table.append(words(spark, (1, "a")))
    table.append(
        create_local_df(
            spark, [("ignored", "b", 2)], "extra string, word string, id int"
        )
    )
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    with pytest.raises(AnalysisException):
        table.append(spark.range(1))


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    table = store.table(UNKEYED_SPEC)
    original_df = table.append(words(spark, (1, "a"), (2, "b")))
    table.rewrite(lambda df: df.filter("id = 2"))
    assert sorted_rows(table.read()) == [(2, "b")]
    assert len(sorted_rows(original_df)) == 2


def test_failed_write_preserves_existing_data(spark, store):
    table = store.table(UNKEYED_SPEC)
    table.replace(words(spark, (1, "a")))
    failing_df = spark.range(100).withColumn(
        "word", F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert sorted_rows(table.read()) == [(1, "a")] and len(store.unused_folders()) == 1


def test_labelled_write_is_idempotent_after_compaction(spark, store):
    table = store.table(UNKEYED_SPEC)
    table.append(words(spark, (1, "a")), "first")
    table.append(words(spark, (2, "b")), "second")
    table.compact()
    assert sorted_rows(table.append(words(spark, (3, "c")), "second")) == [(2, "b")]
    assert sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert sorted_rows(table.read_before("second")) == [(1, "a")]
    assert len(table.live_commits()) == 1 and len(store.unused_folders()) == 2


def test_keyed_append_upserts_including_null_keys_and_values(spark, store):
    table = store.table(KEYED_SPEC)
    table.append(words(spark, (1, "old"), (2, "kept"), (None, "old")))
    table.append(words(spark))
    table.append(words(spark, (1, None), (None, "new")))
    assert set(sorted_rows(table.read())) == {(1, None), (2, "kept"), (None, "new")}


def test_rewrite_raises_and_preserves_concurrent_append(spark, store):
    table = store.table(UNKEYED_SPEC)

    def transform_with_concurrent_append(df):
        store.table(UNKEYED_SPEC).append(words(spark, (1, "a")))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(transform_with_concurrent_append)
    assert sorted_rows(table.read()) == [(1, "a")]


def test_commit_number_conflict_raises_for_later_writer(spark, store):
    table = store.table(UNKEYED_SPEC)
    original_publish = Location.publish
    table.append(words(spark, (1, "a")))

    def publish_after_concurrent_append(commit_path, staging_path):
        with mock.patch.object(Location, "publish", original_publish):
            store.table(UNKEYED_SPEC).append(words(spark, (2, "rival")))
        return original_publish(commit_path, staging_path)

    with mock.patch.object(
        Location, "publish", publish_after_concurrent_append
    ), pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df)
    assert sorted_rows(table.read()) == [(1, "a"), (2, "rival")]


def test_append_is_recomputed_after_commit_conflict(spark, store):
    table = store.table(UNKEYED_SPEC)

    def build_next_row_with_concurrent_append(commits):
        store.table(UNKEYED_SPEC).append(words(spark, (1, "rival")), "rival")
        return words(spark, (len(commits) + 1, "overtaken"))

    table.extend(build_next_row_with_concurrent_append)
    assert sorted_rows(table.read()) == [(1, "rival"), (2, "overtaken")]
    assert [commit.number for commit in table.commits()] == [1, 2]


def test_append_new_rows_skips_existing_keys(spark, store):
    table = store.table(UNKEYED_SPEC)
    append_new_rows(table, words(spark, (1, "a"), (9, "b")), ["id"])
    assert sorted_rows(
        append_new_rows(table, words(spark, (9, "again"), (10, "c")), ["id"])
    ) == [(10, "c")]
    assert sorted_rows(append_new_rows(table, words(spark), ["id"])) == []
    assert table.read().count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(3)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_steps_deletes_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps():
        [inner_file, *_] = materialize(outer_df).inputFiles()
    assert (
        not Path(inner_file.removeprefix("file://")).parent.exists()
        and outer_df.count() == 3
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "step")
