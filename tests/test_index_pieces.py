"""Tests for splitting keyword index shards that are too large to sort in a single task."""

from collections import Counter
from pathlib import Path
from unittest import mock

from hearthbook.jobs import JOBS
from hearthbook.operators import keyword_index
from tests.builders import revision
from tests.support import (
    assert_tables_equal,
    append_input_file,
    run_sql,
    get_reference_sql,
    write_tables,
)

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def count_files_per_shard(spark, store, input_dir, job_name) -> list[int]:
    data_dir = write_tables(input_dir)
    original_partition_size = spark.conf.get(PARTITION_SIZE_KEY)
    text = " ".join(f"w{i}" for i in range(100))
    for start in range(0, 300, 100):
        append_input_file(
            data_dir,
            "policy_documents",
            [revision(n, f"d{n}", text) for n in range(start, start + 100)],
        )
    with mock.patch.object(keyword_index, "SORTED_BYTES", 1024):
        assert_tables_equal(
            JOBS[job_name](spark, data_dir, store_dir=store.folder),
            run_sql(get_reference_sql(job_name), data_dir),
        )
    assert spark.conf.get(PARTITION_SIZE_KEY) == original_partition_size
    return list(
        Counter(
            file.parent
            for file in Path(store.folder, "keyword_index").rglob("*.parquet")
        ).values()
    )


def test_batch_build_splits_large_shards_into_multiple_files(spark, store, tmp_path):
    assert (
        min(
            count_files_per_shard(spark, store, tmp_path / "data", "search_index_build")
        )
        > 1
    )


def test_stream_splits_large_shards_into_multiple_files(spark, store, tmp_path):
    assert (
        min(
            count_files_per_shard(
                spark, store, tmp_path / "data", "search_index_stream"
            )
        )
        > 1
    )
