"""Read directory trees of uploaded files as DataFrames.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, so
executors list and read these trees with Arrow instead. Any file system that Arrow supports will work.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.session import register_pickle_by_value
from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import to_struct_type, create_local_df
from hearthbook.sources.scratch import materialize

_LISTING_SCHEMA = "root string, relative_path string, last_modified timestamp_ntz, size_bytes bigint, is_folder boolean"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)$"
_BATCH_BYTES, _ROW_BYTES = 8 << 20, 512
SPLIT_BYTES = 128 << 20

Visitor = Callable[[FileSystem, str, dict], Iterable[dict]]


def _visit(
    entries_df: DataFrame,
    visitor: Visitor,
    schema: StructType | str,
    num_partitions: int = 1,
) -> DataFrame:
    """Call ``visitor(filesystem, path, entry)`` on each entry and merge each output row with the entry's columns."""
    struct = to_struct_type(schema).toNullable()
    arrow_schema = to_arrow_schema(struct)

    def visit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache, rows, buffered_bytes = {}, [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if entry["root"] not in filesystem_cache:
                filesystem_cache[entry["root"]] = FileSystem.from_uri(entry["root"])
            filesystem, root_path = filesystem_cache[entry["root"]]
            for row in visitor(
                filesystem, f"{root_path.rstrip('/')}/{entry['relative_path']}", entry
            ):
                rows.append(entry | row)
                buffered_bytes += _ROW_BYTES + sum(
                    len(value) for value in row.values() if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    register_pickle_by_value()
    num_partitions = max(
        num_partitions, entries_df.sparkSession.sparkContext.defaultParallelism
    )
    return entries_df.repartition(num_partitions).mapInArrow(visit_partition, struct)


def _estimate_num_partitions(entries_df: DataFrame, size_col: Column | str) -> int:
    return math.ceil((entries_df.agg(F.sum(size_col)).first()[0] or 0) / SPLIT_BYTES)


def _list_children(files: FileSystem, path: str, folder: dict) -> Iterator[dict]:
    for child in files.get_file_info(FileSelector(path)):
        if child.type in (FileType.File, FileType.Directory):
            yield {
                "relative_path": f"{folder['relative_path']}/{child.base_name}".removeprefix(
                    "/"
                ),
                "last_modified": child.mtime
                and child.mtime.astimezone(UTC).replace(tzinfo=None),
                "size_bytes": child.size,
                "is_folder": not child.is_file,
            }


def list_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under ``root`` as ``root``, ``relative_path``, ``last_modified`` and ``size_bytes``.

    Directories at the same depth are listed in parallel, and no paths are collected to the driver.
    """
    location = Location(spark, root)
    if not location.exists():
        raise ValueError(f"there is no folder {root}")
    listing_df = level_df = create_local_df(
        spark,
        [(location.uri().rstrip("/") + "/", "", None, None, True)],
        _LISTING_SCHEMA,
    )
    while not (folders_df := level_df.where("is_folder")).isEmpty():
        level_df = materialize(_visit(folders_df, _list_children, _LISTING_SCHEMA))
        listing_df = listing_df.unionByName(level_df)
    return listing_df.where(~F.col("is_folder")).drop("is_folder")


def with_file_bytes(listing_df: DataFrame) -> DataFrame:
    """Add a ``file_bytes`` column to the output of ``list_file_tree``, unless the column already exists."""
    if "file_bytes" in listing_df.columns:
        return listing_df

    def read_file(files: FileSystem, path: str, _: dict) -> Iterator[dict]:
        with files.open_input_stream(path, compression=None) as stream:
            yield {"file_bytes": stream.read()}

    schema = StructType([*listing_df.schema]).add("file_bytes", "binary")
    return _visit(
        listing_df,
        read_file,
        schema,
        _estimate_num_partitions(listing_df, "size_bytes"),
    )


def _read_split_lines(files: FileSystem, path: str, split: dict) -> Iterator[bytes]:
    """Yield the lines that begin in byte range ``[start, stop)``. Compressed files have no ``stop`` and are read in full."""
    start, stop = split["start"], split["stop"]
    with io.BufferedReader(
        files.open_input_file(path) if stop else files.open_input_stream(path), 1 << 20
    ) as stream:
        position = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while position < (stop or math.inf) and (line := stream.readline()):
            text = line.removesuffix(b"\n").removesuffix(b"\r")
            yield (
                text if position else text.removeprefix("\N{BYTE ORDER MARK}".encode())
            )
            position += len(line)


def read_json_lines(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the lines of all files under ``root`` as ``line_id``, ``file_name``, ``payload`` and ``source`` (full path).

    ``line_id`` is the line number within the file, regardless of how the file is split. The first pass
    counts the lines in every split except the last, and the second offsets each split's line numbers
    by the total of the preceding splits.
    """
    is_compressed = F.col("relative_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    max_start = F.when(is_compressed, 0).otherwise(F.col("size_bytes") - 1)
    splits_df = (
        list_file_tree(spark, root)
        .where(F.col("size_bytes") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(split_bytes)))
        )
        .withColumn("stop", F.when(~is_compressed, F.col("start") + split_bytes))
    )

    def count_lines(files: FileSystem, path: str, split: dict) -> Iterator[dict]:
        has_next_split = split["stop"] and split["stop"] < split["size_bytes"]
        yield {
            "lines": (
                sum(1 for _ in _read_split_lines(files, path, split))
                if has_next_split
                else 0
            )
        }

    def read_numbered_lines(
        files: FileSystem, path: str, split: dict
    ) -> Iterator[dict]:
        for line_number, line in enumerate(
            _read_split_lines(files, path, split), split["lines"] + 1
        ):
            yield {"line_id": line_number, "payload": line}

    num_partitions = _estimate_num_partitions(
        splits_df, F.least("size_bytes", F.lit(split_bytes))
    )
    line_counts_df = _visit(
        splits_df,
        count_lines,
        StructType([*splits_df.schema]).add("lines", "long"),
        num_partitions,
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("relative_path").orderBy("start")
    ) - F.col("lines")
    offsets_df = materialize(line_counts_df.withColumn("lines", line_offset))
    return _visit(
        offsets_df,
        read_numbered_lines,
        "root string, relative_path string, line_id bigint, payload binary",
        num_partitions,
    ).select(
        "line_id",
        F.col("relative_path").alias("file_name"),
        F.col("payload").cast("string"),
        F.concat("root", "relative_path").alias("source"),
    )
