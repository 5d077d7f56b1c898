"""T-occurrence search: find the members that appear in at least T of the given posting lists.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008).
"""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

# The cost of a binary probe relative to a heap step, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Sorted posting lists for all tokens, stored in one array of ``token * n_members + member_id`` keys."""

    def __init__(self, tokens: np.ndarray, member_ids: np.ndarray, n_members: int):
        self._members = n_members
        self._keys = np.sort(tokens * n_members + member_ids)
        self._holders = self._keys % n_members

    def _seek(
        self, tokens: np.ndarray | int, member_id: np.ndarray | int
    ) -> np.ndarray:
        return self._keys.searchsorted(tokens * self._members + member_id)

    def holders(self, token: int) -> np.ndarray:
        """Return the posting list for ``token``."""
        return self._holders[self._seek(token, 0) : self._seek(token + 1, 0)]

    def _merge_skip(
        self, starts: list[int], ends: list[int], threshold: int
    ) -> tuple[list[int], list[int]]:
        """Heap-merge posting lists, skipping members that cannot appear in ``threshold`` of them."""
        postings = memoryview(self._holders)
        heap = [(postings[cursor], cursor, end) for cursor, end in zip(starts, ends)]
        heapify(heap)
        matches, counts = [], []
        while len(heap) >= threshold:
            member_id, popped = heap[0][0], []
            while heap and heap[0][0] == member_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                matches.append(member_id)
                counts.append(len(popped))
                target = member_id + 1
            else:
                popped.extend(
                    [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                )
                target = heap[0][0]
            for _, cursor, end in popped:
                cursor = bisect_left(postings, target, cursor, end)
                if cursor < end:
                    heappush(heap, (postings[cursor], cursor, end))
        return matches, counts

    def search(
        self, tokens: np.ndarray, threshold: int, start_id: int, stop_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members in ``[start_id, stop_id)`` with at least ``threshold`` (>= 1) of the tokens, and their counts.

        The longest posting lists, fewer than ``threshold`` of them, are excluded from the merge. Candidates
        from the short lists that can still reach the threshold are then looked up in them by binary search.
        """
        starts = self._seek(tokens, start_id)
        ends = self._seek(tokens, stop_id)
        by_length = np.argsort(starts - ends, kind="stable")[
            : np.count_nonzero(ends > starts)
        ]
        if len(by_length) < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        max_length = ends[by_length[0]] - starts[by_length[0]]
        n_long_lists = min(
            int(threshold / (_PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )
        long_lists = by_length[:n_long_lists]
        short_lists = by_length[n_long_lists:]

        merged = self._merge_skip(
            starts[short_lists].tolist(),
            ends[short_lists].tolist(),
            threshold - n_long_lists,
        )
        candidates, counts = np.array(merged, dtype=np.int64)
        probe_keys = tokens[long_lists, None] * self._members + candidates
        counts += (
            self._keys.take(self._keys.searchsorted(probe_keys), mode="clip")
            == probe_keys
        ).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]
