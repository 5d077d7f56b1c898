"""Detect benchmark text in documents with a prefix-filtered set join.

Each benchmark item is split into windows, each represented by its set of short word shingles. An occurrence
of a window can lack only a few of those shingles, or none for an exact match. It is therefore enough to join
on one more shingle than can be missing, choosing the rarest in the corpus: the window's *prefix*. Each
candidate position is then verified: the whole window must fit in the document and the words must match.

Neither side is broadcast or collected. Only Bloom filters of bounded size are shipped with the tasks, so
only the few corpus shingles that might join are emitted as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import group_into_lists, concat_ranges
from hearthbook.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    apply_text_udf,
    keyed,
)
from hearthbook.llm.words import ALPHANUMERIC, Words, hash_ngrams
from hearthbook.operators.scaling import skew_aware_join, ensure_parallelism
from hearthbook.sources.scratch import materialize, materialize_result

_WINDOWS_TYPE = "array<struct<words: array<string>, shingles: array<long>>>"
_CANDIDATES_SCHEMA = "n_words long, sightings array<struct<shingle: long, position: long, lead: long, context: array<string>>>"
# A Bloom filter is capped at 32 MB. Each key sets four bits of one 64-bit cell, selected by these shifts of its hash.
_MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_KEY = 2
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class WindowMatch:
    """Settings for matching windows: ``window_words`` consecutive words of an item, or all of a shorter item.

    A window matches where a document contains its words with at most ``max_substitutions`` replaced. For a
    short window the limit is lowered so that one shingle stays intact. For exact matching, ``shingle_words``
    affects only performance.
    """

    window_words: int = 10
    shingle_words: int = 4
    max_substitutions: int = 0

    def __post_init__(self):
        if min(self.window_words, self.shingle_words) < 1 or self.max_substitutions < 0:
            raise ValueError(
                "windows and shingles need at least one word, and substitutions cannot be negative"
            )


class _BloomFilter:
    """Bloom filter over a ``shingle`` column. Overfilling it only raises the false positive rate."""

    def __init__(self, shingles: DataFrame, expected_keys: int):
        n_cells = min(
            1 << (expected_keys * _CELLS_PER_KEY).bit_length(), _MAX_FILTER_CELLS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = F.col("shingle").bitwiseAND(n_cells - 1).alias("cell")
        populated_cells = (
            shingles.groupBy(cell_index)
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        self._cells = np.zeros(n_cells, np.int64)
        self._cells[populated_cells["cell"].to_numpy()] = populated_cells[
            "bits"
        ].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        cells = self._cells[hashes & (len(self._cells) - 1)]
        indices = np.flatnonzero(cells != 0)
        for shift in _BIT_SHIFTS:
            indices = indices[
                cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _build_item_windows(texts: list[bytes], match: WindowMatch) -> pa.ListArray:
    words = Words.split(texts, ALPHANUMERIC)
    lengths = np.minimum(words.counts, match.window_words)
    starts = concat_ranges(
        words.first[:-1], np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    text_indices = words.owner_of(starts)
    hashes_by_width = {
        width: hash_ngrams(words.hashes, width).view(np.int64)
        for width in range(1, match.shingle_words + 1)
    }
    window_words, shingles = [], []
    for start, length in zip(starts.tolist(), lengths[text_indices].tolist()):
        width = min(length, match.shingle_words)
        window_words.append(words.spelled(start, start + length))
        shingles.append(hashes_by_width[width][start : start + length - width + 1])
    columns = pa.array(window_words, pa.list_(pa.string())), pa.array(
        shingles, pa.list_(pa.int64())
    )
    return group_into_lists(
        pa.StructArray.from_arrays(columns, ["words", "shingles"]),
        text_indices,
        len(texts),
    )


def _filter_shingles(
    words: Words, widths: list[int], bloom_filter: _BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each shingle that passes the Bloom filter."""
    matches = [np.empty((2, 0), np.int64)]
    for width in widths:
        hashes, starts = words.shingles(width)
        indices = bloom_filter.passing(hashes.view(np.int64))
        matches.append(np.stack([hashes.view(np.int64)[indices], starts[indices]]))
    return tuple(np.hstack(matches))


def _count_corpus_shingles(
    docs: DataFrame, widths: list[int], bloom_filter: _BloomFilter
) -> DataFrame:
    def extract_shingles(texts: list[bytes]) -> pa.ListArray:
        words = Words.split(texts, ALPHANUMERIC)
        hashes, starts = _filter_shingles(words, widths, bloom_filter)
        return group_into_lists(hashes, words.owner_of(starts), len(texts))

    doc_shingles = docs.select(
        apply_text_udf(extract_shingles, "array<long>").alias("shingles")
    )
    return (
        doc_shingles.select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )


def _select_prefix_shingles(
    windows: DataFrame, shingle_counts: DataFrame, match: WindowMatch
) -> DataFrame:
    """Select each window's rarest shingles with their ``offset``, taking one more than substitutions can alter."""
    tokens = windows.select(
        "item_id", "words", "width", F.posexplode("shingles").alias("offset", "shingle")
    )
    with_counts = skew_aware_join(tokens, shingle_counts, "shingle", "left").fillna(
        {"count": 0}
    )
    ordered = with_counts.groupBy("item_id", "words", "width").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle", "offset"))).alias(
            "by_rarity"
        )
    )
    allowed_substitutions = F.least(
        F.lit(match.max_substitutions),
        F.floor((F.size("by_rarity") - 1) / F.col("width")),
    ).cast("int")
    prefix = F.inline(
        F.slice("by_rarity", 1, allowed_substitutions * F.col("width") + 1)
    )
    return ordered.select(
        "item_id", "words", allowed_substitutions.alias("allowed"), prefix
    ).drop("count")


def _find_candidates(
    docs: DataFrame, widths: list[int], bloom_filter: _BloomFilter, match: WindowMatch
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles, with ``context`` starting ``lead`` words earlier."""

    def extract_candidates(texts: list[bytes]) -> pa.StructArray:
        words = Words.split(texts, ALPHANUMERIC)
        hashes, starts = _filter_shingles(words, widths, bloom_filter)
        text_indices = words.owner_of(starts)
        positions = starts - words.first[text_indices]
        leads = np.minimum(positions, max(match.window_words - match.shingle_words, 0))
        ends = np.minimum(starts + match.window_words, words.first[text_indices + 1])
        contexts = pa.array(
            list(map(words.spelled, (starts - leads).tolist(), ends.tolist())),
            pa.list_(pa.string()),
        )
        fields = {
            "shingle": hashes,
            "position": positions,
            "lead": leads,
            "context": contexts,
        }
        candidates = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.StructArray.from_arrays(
            [words.counts, group_into_lists(candidates, text_indices, len(texts))],
            ["n_words", "sightings"],
        )

    doc_candidates = docs.select(
        "doc_id",
        *document_key_columns(),
        apply_text_udf(extract_candidates, _CANDIDATES_SCHEMA).alias("found"),
    )
    return doc_candidates.select("doc_id", *DOCUMENT_KEY, "found.*")


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document key, item id and word span of every verified window occurrence."""
    probes = candidates.select(*DOCUMENT_KEY, "n_words", F.inline("sightings"))
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    doc_words = F.slice(
        "context", (F.col("lead") - F.col("offset") + 1).cast("int"), length
    )
    substitutions = F.size(
        F.array_remove(
            F.zip_with(doc_words, "words", lambda actual, expected: actual == expected),
            True,
        )
    )
    is_match = F.when(in_bounds, substitutions <= F.col("allowed"))
    span = F.struct(start.alias("start"), (start + length).alias("end")).alias("span")
    joined = skew_aware_join(probes, prefixes, "shingle", lookup_repeats=True)
    return joined.filter(is_match).select(*DOCUMENT_KEY, "item_id", span)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the sorted spans."""

    def make_state(covered_words: Column, max_end: Column) -> Column:
        return F.struct(
            covered_words.cast("long").alias("words"),
            max_end.cast("long").alias("reach"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["words"]


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, match: WindowMatch
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the word count of each document, and the window occurrences."""
    docs = ensure_parallelism(docs.select("doc_id", "text"))
    item_windows = benchmark.select(
        "item_id",
        apply_text_udf(
            lambda texts: _build_item_windows(texts, match), _WINDOWS_TYPE
        ).alias("windows"),
    )
    width = F.least(F.size("words"), F.lit(match.shingle_words))
    windows = materialize(
        item_windows.select("item_id", F.inline("windows"))
        .distinct()
        .withColumn("width", width)
    )
    n_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()

    benchmark_filter = _BloomFilter(
        windows.select(F.explode("shingles").alias("shingle")), n_windows
    )
    prefixes = materialize(
        _select_prefix_shingles(
            windows,
            materialize(_count_corpus_shingles(docs, widths, benchmark_filter)),
            match,
        )
    )
    candidates = materialize(
        _find_candidates(docs, widths, _BloomFilter(prefixes, n_windows), match)
    )
    return candidates.drop("sightings"), _verify_candidates(candidates, prefixes)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, match: WindowMatch = WindowMatch()
) -> DataFrame:
    """Find every occurrence of a window of ``benchmark`` (``item_id``, ``text``) in the full texts of ``docs``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any occurrence),
    the occurrences as sorted half-open word ``spans``, and the sorted distinct ``item_ids`` that matched.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A null or empty
    text has no words, so such an item matches nothing. An item with a null id counts towards ``n_hit`` but
    is omitted from ``item_ids``. Duplicate items count once, duplicate documents each keep their row, and
    an empty benchmark produces no matches.
    """

    def build_report() -> DataFrame:
        doc_lengths, occurrences = _search_corpus(docs, benchmark, match)
        hits = occurrences.groupBy(DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        spans, item_ids = (
            F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
        )
        joined = doc_lengths.join(hits, DOCUMENT_KEY, "left")
        return joined.select(
            "doc_id",
            "n_words",
            _count_covered_positions(spans).alias("n_hit"),
            spans,
            item_ids,
        )

    return materialize_result(build_report)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, match: WindowMatch = WindowMatch()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    contaminated_keys = materialize_result(
        lambda: _search_corpus(docs, benchmark, match)[1]
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return (
        keyed(docs).join(contaminated_keys, DOCUMENT_KEY, "left_anti").select("row.*")
    )
