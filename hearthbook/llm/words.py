"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

import re
from dataclasses import dataclass

import numpy as np

from hearthbook.llm.arrays import counts_to_offsets, concat_ranges

# Word patterns. All non-ASCII characters count as word characters, so matching can operate directly on bytes.
NON_BLANK = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALPHABETIC = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        size = np.minimum(remaining, 8)
        return mix64(
            (chunks[positions] & _LOW_BYTE_MASKS[size])
            + size.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_chunk_counts), tail_chunk_counts)
    tail_hashes = mix64(
        hash_chunks(starts[span_indices] + offsets, lengths[span_indices] - offsets)
        + offsets.astype(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def lowercase_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase texts that contain non-ASCII characters. ASCII-only texts are skipped because ``Words`` lowercases A-Z."""
    return [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in texts
    ]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` values starting at each position, zero-padded at the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    ``data`` holds the concatenated texts, each preceded by a space, with A-Z lowercased and every
    non-word byte replaced by a space. Text ``i`` starts at byte ``text_starts[i]`` and contains the
    words with indices in ``[first[i], first[i + 1])``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], word_pattern: str) -> "Words":
        """Tokenize the texts into maximal runs of the character class ``word_pattern``."""
        translation_table = bytes(
            byte if re.match(word_pattern, chr(byte)) else SPACE for byte in range(256)
        ).lower()
        data = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        hashes = hash_spans(data, starts, ends - starts)
        return cls(
            data,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_starts),
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def owner_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index of each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every ``width``-word shingle that lies within a single text."""
        start_indices = concat_ranges(
            self.first[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return hash_ngrams(self.hashes, width)[start_indices], start_indices

    def spelled(self, start: int, end: int) -> list[str]:
        """Decode the words with indices in ``[start, end)`` to strings."""
        return [
            word.decode(errors="replace")
            for word in self.data[self.starts[start] : self.ends[end - 1]].split()
        ]
