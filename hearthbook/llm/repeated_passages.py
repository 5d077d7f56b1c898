"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a document. Sorting the suffix of every window
would shuffle about 40 times the corpus size, so the array is sparsified in two lossless ways:

* Each window selects an *anchor* (its minimizer): the position whose next few bytes have the smallest
  hash. Equal windows select the same anchor and adjacent windows usually share one, so a single suffix
  plus the bytes preceding it represents about a dozen windows.
* A suffix whose anchor bytes occur in no other document cannot match, so it is never shuffled.

Each block sorts its remaining suffixes and emits them as front-coded runs, partitioned by prefix.
The runs are merged with loser trees, and duplicate windows are found among adjacent suffixes in the
merged order. Matches are always determined by comparing bytes, never hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.llm.arrays import (
    group_into_lists,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    run_minimum,
    find_runs,
)
from hearthbook.llm.blocks import (
    PACKET_SCHEMA,
    Block,
    DocumentFrequencyCounter,
    CorpusBlocks,
    compress_records,
    encode_packets,
    decode_packets,
    decompress_records,
)
from hearthbook.llm.suffix_runs import (
    common_prefix_lengths,
    front_code,
    merge_runs,
    read_run,
)
from hearthbook.llm.words import GOLDEN_RATIO_64, sliding_uint64, hash_spans

# A suffix starts at ``position`` in its block. Its windows cover the ``before`` bytes preceding it and
# its first ``length`` bytes, of which front coding omits the first ``shared``.
SUFFIX_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("position", "<i8"),
        ("before", "<i2"),
        ("length", "<i2"),
        ("shared", "<i2"),
    ]
)
SPAN_DTYPE = np.dtype([("start", "<i8"), ("length", "<i8")])
BYTE_DTYPE = np.dtype(np.uint8)

_RUNS_SCHEMA = f"{PACKET_SCHEMA}, tails binary, contexts binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_SCAN_BYTES = 1 << 16
_POSITION_BITS = np.uint64(20)
# An anchor is a hot key once its suffixes alone would make up a sizeable share of one merge partition.
_BLOCK_BYTES_PER_HOT_KEY_DOCUMENT = 512


def _rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return spans of ``data`` as the zero-padded rows of a matrix."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return sliding_window_view(padded, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )


def _build_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices and length arrays into one byte-string sort key per row."""
    key_parts = [
        column if column.ndim == 2 else column.astype(">u2")[:, None].view(np.uint8)
        for column in columns
    ]
    key_bytes = np.hstack(key_parts)
    return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def _encode_span_packets(
    starts: np.ndarray, ends: np.ndarray, block_ids: np.ndarray, origin: int
) -> pa.Table:
    """Merge overlapping spans and encode them as packets keyed by destination block."""
    block_offsets = block_ids.astype(np.int64) << 40
    starts, ends = merge_spans(starts + block_offsets, ends + block_offsets, gap=-1)
    spans = np.empty(len(starts), SPAN_DTYPE)
    spans["start"], spans["length"] = starts & ((1 << 40) - 1), ends - starts
    return encode_packets(spans, starts >> 40, origin)


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the distributed suffix sort, for windows of ``window`` bytes."""

    window: int
    census: DocumentFrequencyCounter
    crowded_documents: int

    @property
    def anchor(self) -> int:
        """The anchor length in bytes."""
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a window can start before its anchor."""
        return self.window - self.anchor

    def _anchor_of_each_window(self, data: bytes) -> np.ndarray:
        """Return the leftmost minimum-hash position of every complete window in ``data``."""
        num_positions = len(data) - self.anchor + 1
        chunks = sliding_uint64(data).copy()
        hashes = np.zeros(num_positions, np.uint64)
        for offset in range(0, self.anchor, 8):
            hashes += chunks[offset : offset + num_positions] << np.uint64(
                8 * max(offset + 8 - self.anchor, 0)
            )
            hashes *= GOLDEN_RATIO_64
        minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            num_positions, dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return (minimizers & ((1 << _POSITION_BITS) - 1)).astype(np.int32)

    def _suffixes(self, block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the block's concatenated bytes, the suffix at each anchor, and each suffix's row index."""
        data = b"".join(block.texts)
        sizes = np.array([len(text) for text in block.texts])
        anchors = np.full(len(data), -1, np.int32)
        for start in range(0, len(data) - self.window + 1, _SCAN_BYTES):
            chunk_anchors = self._anchor_of_each_window(
                data[start : start + _SCAN_BYTES + self.window - 1]
            )
            anchors[start : start + len(chunk_anchors)] = chunk_anchors + start
        ends = counts_to_offsets(sizes)[1:]
        num_incomplete = np.minimum(sizes, self.window - 1)
        anchors[concat_ranges(ends - num_incomplete, num_incomplete)] = -1

        run_starts, window_counts = find_runs(anchors)
        run_starts, window_counts = (
            run_starts[anchors[run_starts] >= 0],
            window_counts[anchors[run_starts] >= 0],
        )
        rows = np.searchsorted(ends, run_starts, side="right")
        suffixes = np.zeros(len(run_starts), SUFFIX_DTYPE)
        suffixes["rank"], suffixes["position"] = block.ranks[rows], anchors[run_starts]
        suffixes["before"] = anchors[run_starts] - run_starts
        suffixes["length"] = window_counts - 1 + self.window - suffixes["before"]
        return data, suffixes, rows

    def anchor_hashes(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and row index of every anchor in the block."""
        data, suffixes, rows = self._suffixes(block)
        return self._prefix_hashes(data, suffixes, self.anchor), rows

    @staticmethod
    def _prefix_hashes(data: bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
        return hash_spans(data, suffixes["position"], np.full(len(suffixes), length))

    def _spelled(
        self, data: bytes, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bytes and its context (the preceding bytes, in reverse order)."""
        byte_array = np.frombuffer(data, np.uint8)
        return (
            _rows(byte_array, suffixes["position"], suffixes["length"], self.window),
            _rows(
                byte_array[::-1],
                len(data) - suffixes["position"],
                suffixes["before"],
                self.reach,
            ),
        )

    def _sorted_originals(
        self, data: bytes, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes and split them into originals and duplicates of an earlier document in the block."""
        strings, contexts = self._spelled(data, suffixes)
        keys = _build_sort_keys(
            strings, suffixes["length"], contexts, suffixes["before"]
        )
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes.take(order)
        is_duplicate = suffixes["rank"] > run_minimum(keys[order], suffixes["rank"])
        return suffixes[~is_duplicate], suffixes[is_duplicate]

    def _one_per_window(self, suffixes: np.ndarray) -> np.ndarray:
        window_counts = suffixes["before"] + suffixes["length"] - self.window + 1
        dense = np.repeat(suffixes, window_counts)
        dense["position"] = concat_ranges(
            suffixes["position"] - suffixes["before"], window_counts
        )
        dense["before"], dense["length"] = 0, self.window
        return dense

    def _runs(
        self, data: bytes, suffixes: np.ndarray, prefix_length: int, origin: int
    ) -> pa.Table:
        """Encode sorted suffixes as front-coded runs, hash-partitioned on their first ``prefix_length`` bytes."""
        partition_ids = (
            self._prefix_hashes(data, suffixes, prefix_length)
            % np.uint64(self.census.parts)
        ).astype(np.int64)
        order = np.argsort(partition_ids, kind="stable")
        suffixes = suffixes.take(order)
        partition_ids = partition_ids[order]
        strings, contexts = self._spelled(data, suffixes)
        compressed_tails, compressed_contexts = [], []
        for start, length in zip(*find_runs(partition_ids)):
            run = slice(start, start + length)
            suffixes["shared"][run], tails = front_code(
                strings[run], suffixes["length"][run]
            )
            compressed_tails.append(compress_records(tails))
            compressed_contexts.append(
                compress_records(
                    contexts[run][np.arange(self.reach) < suffixes["before"][run, None]]
                )
            )
        with_tails = encode_packets(suffixes, partition_ids, origin).append_column(
            "tails", pa.array(compressed_tails, pa.binary())
        )
        return with_tails.append_column(
            "contexts", pa.array(compressed_contexts, pa.binary())
        )

    def sorted_runs(self, block: Block, frequency_packets: pa.Table) -> pa.Table:
        """Return the block's sorted runs, plus a row with null ``tails`` for duplicate spans found locally.

        All suffixes of a hot anchor would land in the same merge partition. To avoid that skew, they are
        expanded to one suffix per window and partitioned on the full window.
        """
        data, suffixes, _ = self._suffixes(block)
        matched, frequencies = self.census.look_up(
            frequency_packets, self._prefix_hashes(data, suffixes, self.anchor)
        )
        is_hot = frequencies["documents"] > self.crowded_documents
        sparse, sparse_duplicates = self._sorted_originals(
            data, suffixes[matched[~is_hot]]
        )
        hot, hot_duplicates = self._sorted_originals(data, suffixes[matched[is_hot]])
        dense, dense_duplicates = self._sorted_originals(
            data, self._one_per_window(hot)
        )

        duplicates = np.concatenate(
            [sparse_duplicates, hot_duplicates, dense_duplicates]
        )
        positions = duplicates["position"]
        block_ids = np.full(len(duplicates), block.number)
        tables = [
            self._runs(data, sparse, self.anchor, block.number),
            self._runs(data, dense, self.window, block.number),
            _encode_span_packets(
                positions - duplicates["before"],
                positions + duplicates["length"],
                block_ids,
                block.number,
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _repeated_windows(
        self, suffixes: np.ndarray, lcp: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in an earlier document.

        Entry ``[i, offset]`` is for the window starting ``offset`` bytes before merged suffix ``i``.
        """
        anchor_groups = np.cumsum(lcp < self.anchor)
        context_order = np.argsort(
            _build_sort_keys(
                anchor_groups.astype(">u4")[:, None].view(np.uint8), contexts
            ),
            kind="stable",
        )
        context_lcp = common_prefix_lengths(
            contexts[context_order], np.full(len(suffixes), self.reach)
        )
        context_ranks = np.argsort(context_order)
        ranks, before, length = (
            np.ascontiguousarray(suffixes[field])
            for field in ("rank", "before", "length")
        )

        is_duplicate = np.zeros((len(suffixes), self.reach + 1), dtype=bool)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (before >= offset) & (length >= self.window - offset)
            )
            suffix_groups = np.cumsum(lcp < self.window - offset)[candidates]
            context_groups = np.cumsum(context_lcp < offset)[context_ranks[candidates]]
            window_keys = suffix_groups << 32 | context_groups
            order = np.argsort(window_keys, kind="stable")
            candidates = candidates[order]
            is_duplicate[candidates, offset] = ranks[candidates] > run_minimum(
                window_keys[order], ranks[candidates]
            )
        return is_duplicate

    def repeated_spans(self, packets: pa.Table) -> pa.Table:
        """Merge the runs of one partition and return the duplicate spans, keyed by block."""
        is_run = pc.is_valid(packets["tails"])
        local_spans = packets.filter(pc.invert(is_run)).select(
            ["part", "origin", "records"]
        )
        runs = packets.filter(is_run).to_pydict()
        if not runs["records"]:
            return local_spans
        headers = [
            decompress_records(payload, SUFFIX_DTYPE) for payload in runs["records"]
        ]
        tails = [
            decompress_records(payload, BYTE_DTYPE).tobytes()
            for payload in runs["tails"]
        ]
        readers = [
            read_run(header["shared"], header["length"], tail)
            for header, tail in zip(headers, tails)
        ]
        run_ids, lcp = merge_runs(readers)

        suffixes = np.concatenate(headers)
        contexts = np.zeros((len(suffixes), self.reach), np.uint8)
        context_mask = np.arange(self.reach) < suffixes["before"][:, None]
        contexts[context_mask] = np.concatenate(
            [decompress_records(payload, BYTE_DTYPE) for payload in runs["contexts"]]
        )
        merge_order = np.argsort(np.argsort(run_ids, kind="stable"))
        is_duplicate = self._repeated_windows(
            suffixes.take(merge_order), lcp, contexts[merge_order]
        )

        matched = np.flatnonzero(is_duplicate.any(axis=1))
        positions = suffixes["position"][merge_order[matched]]
        block_ids = np.array(runs["origin"])[run_ids[matched]]
        min_offsets = is_duplicate[matched].argmax(axis=1)
        max_offsets = self.reach - is_duplicate[matched, ::-1].argmax(axis=1)
        cross_block_spans = _encode_span_packets(
            positions - max_offsets,
            positions - min_offsets + self.window,
            block_ids,
            runs["part"][0],
        )
        return pa.concat_tables(
            [local_spans.cast(cross_block_spans.schema), cross_block_spans]
        )


def _expand_to_char_boundaries(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans outward to the nearest UTF-8 character boundaries."""
    is_continuation = np.append(np.frombuffer(data, np.uint8) & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _remove_spans(block: Block, packets: pa.Table, whole_characters: bool) -> pa.Table:
    data = b"".join(block.texts)
    sizes = np.array([len(text) for text in block.texts])
    offsets, (spans, _) = counts_to_offsets(sizes), decode_packets(packets, SPAN_DTYPE)
    starts, ends = spans["start"], spans["start"] + spans["length"]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    if whole_characters:
        starts, ends = (
            np.clip(bound, offsets[rows], offsets[rows + 1])
            for bound in _expand_to_char_boundaries(data, starts, ends)
        )
    # Shift by one extra byte per row so that spans in adjacent documents are not merged.
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
    starts, ends = starts - rows, ends - rows

    n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    kept_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    kept_offsets = counts_to_offsets(sizes - n_removed).tolist()
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "rest": block.rest,
            "n_bytes": sizes,
            "n_removed": n_removed,
            "removed_spans": group_into_lists(relative_spans, rows, len(sizes)),
            "kept_bytes": pa.array(
                [
                    kept_bytes[start:end]
                    for start, end in zip(kept_offsets, kept_offsets[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _deduplicate_passages(
    docs: DataFrame, min_bytes: int, block_bytes: int | None, whole_characters: bool
) -> DataFrame:
    if not 2 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be between 2 and 10,000")
    blocks = CorpusBlocks(docs, block_bytes)
    sorter = _SuffixSort(
        min_bytes,
        blocks.census,
        blocks.block_bytes // _BLOCK_BYTES_PER_HOT_KEY_DOCUMENT,
    )
    runs_df = blocks.visit(
        blocks.shared_hashes(sorter.anchor_hashes), sorter.sorted_runs, _RUNS_SCHEMA
    )
    spans_df = blocks.by_part(runs_df).applyInArrow(
        lambda packets: sorter.repeated_spans(packets), PACKET_SCHEMA
    )
    schema = StructType(
        [blocks.rows.schema["rest"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return blocks.visit(
        spans_df,
        lambda block, packets: _remove_spans(block, packets, whole_characters),
        schema,
    )


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Find all bytes covered by a ``min_bytes``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal
    half-open ranges of UTF-8 byte offsets) and ``kept_bytes``, which may contain partial characters.

    Matches never cross document boundaries and are computed on the original text, not on what remains
    after removal. Null text is treated as empty. Repeats within a document are kept, as are repeats
    between rows with the same id, including duplicate rows. Texts are never truncated, and empty input
    produces empty output.
    """
    result_df = _deduplicate_passages(
        docs.select("doc_id", "text"), min_bytes, block_bytes, whole_characters=False
    )
    return result_df.select("rest.doc_id", *StructType.fromDDL(_RESULT_SCHEMA).names)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages`` from ``text``, preserving all other columns.

    A character is removed if any of its bytes is. Documents left with only whitespace after removal are
    dropped. Documents whose text was already null or empty are kept, with empty text.
    """
    result_df = _deduplicate_passages(
        docs, min_bytes, block_bytes, whole_characters=True
    )
    text = F.col("kept_bytes").cast("string")
    retained_df = result_df.filter((F.col("n_removed") == 0) | text.rlike(r"\S"))
    return retained_df.select(
        *(
            (text if name == "text" else F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )
