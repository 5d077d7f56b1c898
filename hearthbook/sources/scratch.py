"""Scratch space on the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, made: list[Location] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    if made is not None:
        made.append(Location(spark, folder))
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    The result survives executor loss. Unlike a checkpoint, it also provides size statistics for join
    planning and supports column pruning downstream.
    """
    return _written(rows, _scoped_scratch_locations.get())


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    DataFrames that depend on them must be consumed within the block. Directories created outside
    such a block are not cleaned up.
    """
    scratch_locations: list[Location] = []
    token = _scoped_scratch_locations.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for location in scratch_locations:
            location.remove()


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete any intermediate results it materialized."""
    outer_scope = _scoped_scratch_locations.get()
    with temporary_steps():
        return _written(build_df(), outer_scope)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in the block finishes.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step, not their sum.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block for reuse across writes. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
