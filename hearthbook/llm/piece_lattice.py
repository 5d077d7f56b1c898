"""Subword segmentation lattices, with forward-backward sums over all segmentations of each word."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from hearthbook.llm.words import SPACE

WORDS_PER_LATTICE = 1 << 14


def read_pieces(path: str | Path) -> list[bytes]:
    """Read the pieces from a rank file (one base64 piece and its rank per line) and add all single bytes."""
    file_pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    )
    return sorted({*filter(None, file_pieces), *(bytes([byte]) for byte in range(256))})


class PieceTrie:
    """A vocabulary trie with vectorized traversal. Node 0 is the root and edge ``i`` leads to node ``i + 1``."""

    def __init__(self, pieces: Sequence[bytes]):
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(self.size)
        self._edges = pd.Index(np.fromiter(edges, np.int64))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child of each node for the corresponding byte, or 0 if there is no such edge."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """All segmentations of a batch of words, each prefixed with a space. Words must be sorted longest first.

    An arc (start, end, word_ids, piece_ids) records the piece that spans the two positions in each
    listed word. ``probabilities`` has one row per piece and one column per model.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        self._reaching = np.searchsorted(
            -lengths - 1, -np.arange(lengths[0] + 3), side="right"
        )
        byte_columns = [np.full(len(starts), SPACE, np.uint8)]
        byte_columns += [
            data[starts[:count] + offset]
            for offset, count in enumerate(self._reaching[2:-1])
        ]
        self._arcs = []
        for start, column in enumerate(byte_columns):
            word_ids = np.arange(len(column))
            nodes = np.zeros(len(column), np.int64)
            for end in range(start + 1, len(byte_columns) + 1):
                num_active = word_ids.searchsorted(self._reaching[end])
                if not num_active:
                    break
                nodes = trie.step(
                    nodes[:num_active], byte_columns[end - 1][word_ids[:num_active]]
                )
                matched_idx = np.flatnonzero(nodes > 0)
                word_ids = word_ids[matched_idx]
                nodes = nodes[matched_idx]
                piece_ids = trie.piece_at[nodes]
                terminal_idx = np.flatnonzero(piece_ids >= 0)
                self._arcs.append(
                    (start, end, word_ids[terminal_idx], piece_ids[terminal_idx])
                )

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Return, for each position, the total probability of all segmentations of each word up to that position."""
        forward = [
            np.zeros((count, probabilities.shape[1])) for count in self._reaching[:-1]
        ]
        forward[0][:] = 1
        for start, end, word_ids, piece_ids in self._arcs:
            path_probs = forward[start].take(word_ids, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
            forward[end][word_ids] = forward[end].take(word_ids, axis=0) + path_probs
        return forward

    def _at_word_ends(self, forward: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                probs[num_longer:]
                for probs, num_longer in zip(forward, self._reaching[1:])
            ][::-1]
        )

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the probability of each word under each model, summed over its segmentations."""
        return self._at_word_ends(self._forward(probabilities))

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model (a probability vector), weighted by ``word_counts``."""
        forward = [probs.ravel() for probs in self._forward(probabilities[:, None])]
        word_scales = word_counts / self._at_word_ends(forward)
        backward = [
            (np.arange(len(probs)) >= num_longer) * 1.0
            for probs, num_longer in zip(forward, self._reaching[1:])
        ]
        piece_counts = np.zeros(len(probabilities))
        for start, end, word_ids, piece_ids in reversed(self._arcs):
            suffix_probs = probabilities[piece_ids] * backward[end][word_ids]
            backward[start][word_ids] += suffix_probs
            np.add.at(
                piece_counts,
                piece_ids,
                forward[start][word_ids] * suffix_probs * word_scales[word_ids],
            )
        return piece_counts


def iter_lattices(
    trie: PieceTrie, data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) for the given words of ``data``, in batches of bounded size."""
    length_order = np.argsort(-lengths.astype(np.int16), kind="stable")
    for batch_start in range(0, len(length_order), WORDS_PER_LATTICE):
        word_ids = length_order[batch_start : batch_start + WORDS_PER_LATTICE]
        yield word_ids, Lattice(
            trie, np.frombuffer(data, np.uint8), starts[word_ids], lengths[word_ids]
        )
