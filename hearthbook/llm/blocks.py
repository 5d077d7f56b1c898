"""Partition a corpus into size-bounded blocks for algorithms that compare each document with all others.

These algorithms emit a record for every few bytes of text. Shuffling one row per record would move several
times the corpus size, so each task packs all records for a target partition into one compressed row (a packet).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.llm.arrays import changes, run_minimum, find_runs
from hearthbook.llm.documents import rank, iter_utf8_bytes
from hearthbook.session import register_pickle_by_value

PACKET_SCHEMA = "part int, origin int, records binary"
DEFAULT_BLOCK_BYTES = 8 << 20
MIN_BLOCK_BYTES = 1 << 18
# For very large corpora, block size grows with the square root of corpus size so a packet still covers this much text.
TEXT_BYTES_PER_PACKET = 1024
ROW_OVERHEAD_BYTES = 32
# Extra bits beyond what the fingerprint count requires, giving a collision rate of about one in a thousand.
EXTRA_FINGERPRINT_BITS = 10

# A fingerprint, its document frequency and the first document that contains it, encoded as block and row index.
FINGERPRINT_COUNT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("documents", "<i8"), ("holder", "<i8")]
)


def compress_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so that bytes that are constant across records take almost no space."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def decompress_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore an array compressed by ``compress_records``."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def encode_packets(
    records: np.ndarray, partition_ids: np.ndarray, origin: int
) -> pa.Table:
    """Encode records as one ``PACKET_SCHEMA`` row per target partition, preserving record order within each."""
    order = np.argsort(partition_ids, kind="stable")
    records, partition_ids = records.take(order), partition_ids[order]
    starts, lengths = find_runs(partition_ids)
    payloads = [
        compress_records(records[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    return pa.table(
        {
            "part": partition_ids[starts].astype(np.int32),
            "origin": np.full(len(starts), origin, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def decode_packets(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``PACKET_SCHEMA`` rows and return the records and the source partition of each."""
    arrays = [
        decompress_records(payload.as_py(), dtype) for payload in packets["records"]
    ]
    origins = np.repeat(
        packets["origin"].to_numpy(), np.fromiter(map(len, arrays), np.int64)
    )
    return np.concatenate([np.empty(0, dtype), *arrays]), origins


@dataclass(frozen=True)
class Block:
    """The documents of one block, in an order that is deterministic across passes and task retries."""

    number: int
    ranks: np.ndarray
    texts: list[bytes]
    rest: pa.ChunkedArray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from ``CorpusBlocks`` rows. ``rest`` is a struct of all columns except ``text``."""
        rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        return cls(
            rows["part"][0].as_py(),
            rows["rank"].to_numpy(),
            list(iter_utf8_bytes(rows["text"])),
            rows["rest"],
        )


@dataclass(frozen=True)
class DocumentFrequencyCounter:
    """Counts the documents that contain each hash, using its top ``bits`` bits as a fingerprint.

    Hashes with the same fingerprint are counted together, so collisions can overcount but never undercount.
    """

    bits: int
    parts: int

    def _fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def report(
        self, block_id: int, hashes: np.ndarray, row_indices: np.ndarray
    ) -> pa.Table:
        """Range-partition a block's fingerprint counts. ``row_indices`` gives each hash's row and must be ascending."""
        fingerprints = self._fingerprints(hashes)
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        row_indices = row_indices[order]
        is_distinct = changes(fingerprints) | changes(row_indices)
        fingerprints = fingerprints[is_distinct]
        row_indices = row_indices[is_distinct]
        starts, lengths = find_runs(fingerprints)
        partial_counts = np.empty(len(starts), FINGERPRINT_COUNT_DTYPE)
        partial_counts["fingerprint"], partial_counts["documents"] = (
            fingerprints[starts],
            lengths,
        )
        partial_counts["holder"] = row_indices[starts] + (block_id << 32)
        return encode_packets(
            partial_counts,
            partial_counts["fingerprint"]
            // np.uint64((1 << self.bits) // self.parts + 1),
            block_id,
        )

    @staticmethod
    def tally(packets: pa.Table) -> pa.Table:
        """Sum the counts for one fingerprint range and send totals above one back to their source blocks."""
        partial_counts, origins = decode_packets(packets, FINGERPRINT_COUNT_DTYPE)
        order = np.argsort(partial_counts["fingerprint"], kind="stable")
        starts, lengths = find_runs(partial_counts["fingerprint"][order])
        doc_counts = np.repeat(
            np.add.reduceat(partial_counts["documents"][order], starts), lengths
        )
        order = order[doc_counts > 1]
        doc_counts = doc_counts[doc_counts > 1]
        shared_counts = partial_counts.take(order)
        shared_counts["documents"], shared_counts["holder"] = doc_counts, run_minimum(
            shared_counts["fingerprint"], shared_counts["holder"]
        )
        return encode_packets(shared_counts, origins[order], packets["part"][0].as_py())

    def look_up(
        self, packets: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hashes found in multiple documents and their ``FINGERPRINT_COUNT_DTYPE`` records."""
        shared_counts, _ = decode_packets(packets, FINGERPRINT_COUNT_DTYPE)
        record_indices = pd.Index(shared_counts["fingerprint"]).get_indexer(
            self._fingerprints(hashes)
        )
        matched_indices = np.flatnonzero(record_indices >= 0)
        return matched_indices, shared_counts.take(record_indices[matched_indices])


class CorpusBlocks:
    """Documents hash-partitioned into blocks by id and text, avoiding skew from large sources or duplicate clusters.

    The text is shuffled once, and every pass within a query reuses that shuffle. A task needs about
    twenty times ``block_bytes`` of memory. By default, the block size is derived from the corpus size.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None):
        register_pickle_by_value()
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + ROW_OVERHEAD_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        bytes_per_core = max(
            total_bytes // docs.sparkSession.sparkContext.defaultParallelism + 1,
            MIN_BLOCK_BYTES,
        )
        auto_block_bytes = max(
            min(bytes_per_core, DEFAULT_BLOCK_BYTES),
            math.isqrt(total_bytes * TEXT_BYTES_PER_PACKET),
        )
        self.block_bytes = block_bytes or auto_block_bytes
        self.count = math.ceil(total_bytes / self.block_bytes)
        self.census = DocumentFrequencyCounter(
            min((total_bytes // 8).bit_length() + EXTRA_FINGERPRINT_BITS, 63),
            self.count,
        )
        self.rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
            .cast("int")
            .alias("part"),
            rank(),
            F.col("text").cast("binary").alias("text"),
            F.struct("*").dropFields("text").alias("rest"),
        )

    def by_part(self, df: DataFrame) -> GroupedData:
        """Repartition and group by ``part`` so that each task processes one group."""
        return df.repartitionById(self.count, F.col("part")).groupBy("part")

    def visit(
        self,
        messages_df: DataFrame,
        process_block: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages_df`` on ``part`` and apply ``process_block`` to each group."""
        cogrouped = self.by_part(self.rows).cogroup(self.by_part(messages_df))
        return cogrouped.applyInArrow(
            lambda rows, messages: process_block(Block.of(rows), messages), schema
        )

    def shared_hashes(
        self, hash_block: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Build packets for ``DocumentFrequencyCounter.look_up`` from each block's hashes and their row indices."""
        counter = self.census

        def count_block_hashes(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            return counter.report(block.number, *hash_block(block))

        return self.by_part(
            self.by_part(self.rows).applyInArrow(count_block_hashes, PACKET_SCHEMA)
        ).applyInArrow(DocumentFrequencyCounter.tally, PACKET_SCHEMA)
