"""Front coding and k-way merging of sorted byte-string runs, using a longest common prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from hearthbook.llm.arrays import counts_to_offsets

# A front-coded string: (LCP length with the previous string, remaining bytes).
FrontCoded = tuple[int, bytes]
_EXHAUSTED: FrontCoded = (-1, b"")


def common_prefix_lengths(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row; rows end at ``lengths``."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), dtype=bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def front_code(
    strings: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code sorted rows, returning their LCP lengths and the concatenated remaining bytes."""
    lcp = common_prefix_lengths(strings, lengths)
    columns = np.arange(strings.shape[1])
    return lcp, strings[(columns >= lcp[:, None]) & (columns < lengths[:, None])]


def read_run(
    lcp: np.ndarray, lengths: np.ndarray, tails: bytes
) -> Iterator[FrontCoded]:
    """Iterate over the ``(LCP length, tail)`` entries of a run encoded by ``front_code``."""
    offsets = counts_to_offsets(lengths - lcp).tolist()
    return zip(lcp.tolist(), (tails[start:end] for start, end in pairwise(offsets)))


def _play(left: bytes, right: bytes, known: int) -> tuple[bool, int]:
    """Return whether ``left <= right`` and their LCP length, skipping the first ``known`` bytes, which must match."""
    end = min(len(left), len(right))
    left_tail = int.from_bytes(left[known:end])
    right_tail = int.from_bytes(right[known:end])
    if left_tail == right_tail:
        return len(left) == end, end
    return (
        left_tail < right_tail,
        end - ((left_tail ^ right_tail).bit_length() + 7) // 8,
    )


def merge_runs(runs: Sequence[Iterator[FrontCoded]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty sorted runs, returning each output string's run index and LCP length with the previous one.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. All
    losers on the path of the last emitted string therefore hold their LCP with that string, and front
    coding provides the same for its successor in the run. The string with the longer LCP sorts first,
    so bytes are compared only on ties, and only beyond the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run)[1] for run in runs]
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs

    def build_tree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        left = build_tree(2 * node)
        right = build_tree(2 * node + 1)
        left_wins, loser_lcps[node] = _play(heads[left], heads[right], 0)
        winner, losers[node] = (left, right) if left_wins else (right, left)
        return winner

    run_ids, merged_lcps = [], []
    winner, lcp = (build_tree(1), 0) if runs else (0, -1)
    while lcp >= 0:
        run_ids.append(winner)
        merged_lcps.append(lcp)
        lcp, tail = next(runs[winner], _EXHAUSTED)
        heads[winner] = heads[winner][:lcp] + tail
        node = (num_runs + winner) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    winner,
                    loser_lcp,
                    lcp,
                )
            elif loser_lcp == lcp >= 0:
                winner_unchanged, loser_lcps[node] = _play(
                    heads[winner], heads[losers[node]], lcp
                )
                if not winner_unchanged:
                    winner, losers[node] = losers[node], winner
            node >>= 1
    return np.array(run_ids, dtype=np.int64), np.array(merged_lcps, dtype=np.int64)
