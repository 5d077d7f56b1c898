"""Embedding column validation and executor-side conversion between Arrow arrays and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Check that a vector is nonzero and has no null, infinite or NaN elements."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    # array_contains returns null rather than false when there is no match and the array contains a null.
    has_no_null = ~F.array_contains(vector_col, F.lit(math.inf).cast("float"))
    return (
        has_no_null
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    is_null = np.zeros(len(matrix), dtype=bool) if is_null is None else is_null
    offsets = np.concatenate([[0], np.cumsum(~is_null) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, matrix[~is_null].ravel(), mask=pa.array(is_null)
    )
