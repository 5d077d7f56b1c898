"""Apply NumPy and Arrow functions to the record batches of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.functions.vectors import to_list_array
from hearthbook.session import register_pickle_by_value
from hearthbook.sources.literals import to_struct_type

_BLOCK_WIDTH = 32


def derive_columns(
    df: DataFrame,
    source_col: str,
    columns_ddl: str,
    compute: Callable[[pa.Array], list],
    keep_source: bool = False,
) -> DataFrame:
    """Add the columns declared in ``columns_ddl`` by applying ``compute`` to each batch of ``source_col``."""
    passthrough_fields = [
        field for field in df.schema if keep_source or field.name != source_col
    ]
    schema = StructType([*passthrough_fields, *to_struct_type(columns_ddl)])
    passthrough_names = [field.name for field in passthrough_fields]
    output_names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *compute(batch[source_col])],
                names=output_names,
            )

    register_pickle_by_value()
    return df.mapInArrow(append_columns, schema)


def distributed_sum(
    df: DataFrame,
    source_col: str,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Sum every batch of ``source_col`` into an array of fixed ``shape``, which ``accumulate`` updates in place.

    Each task computes a partial sum and Spark merges them block by block, so the data collected
    to the driver is bounded by ``shape`` regardless of the number of rows or tasks.
    """
    size = math.prod(shape)
    num_blocks = math.ceil(size / _BLOCK_WIDTH)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.zeros((num_blocks, _BLOCK_WIDTH))
        for batch in batches:
            accumulate(padded.ravel()[:size].reshape(shape), batch[source_col])
        nonzero_blocks = np.flatnonzero(padded.any(axis=1))
        yield pa.record_batch(
            {"block": nonzero_blocks, "sums": to_list_array(padded[nonzero_blocks])}
        )

    register_pickle_by_value()
    block_sums = (
        df.select(source_col)
        .mapInArrow(sum_partition, "block bigint, sums array<double>")
        .groupBy("block")
        .agg(
            F.array(*(F.sum(F.col("sums")[i]) for i in range(_BLOCK_WIDTH))).alias(
                "sums"
            )
        )
        .toArrow()
    )
    total = np.zeros((num_blocks, _BLOCK_WIDTH))
    total[block_sums["block"].to_numpy()] = np.asarray(
        pc.list_flatten(block_sums["sums"])
    ).reshape(-1, _BLOCK_WIDTH)
    return total.ravel()[:size].reshape(shape)
