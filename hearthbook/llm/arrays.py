"""Executor-side NumPy helpers for ragged and sorted arrays."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def run_minimum(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its run of equal keys."""
    starts, lengths = find_runs(keys)
    return np.repeat(np.minimum.reduceat(values, starts), lengths)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those at most ``gap`` apart. With ``gap=-1``, only overlapping spans merge."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1] + gap
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Return an Arrow list array in which row ``i`` contains the values with group id ``i``."""
    offsets = counts_to_offsets(np.bincount(group_ids, minlength=num_groups)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(group_ids, kind="stable"))
    )
