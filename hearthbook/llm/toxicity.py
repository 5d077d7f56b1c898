"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes
the dot product of their vectors. An insult combined with the name of a group can therefore score high
even if neither term does alone.

Features are binary (term presence), so a single slur is not diluted in a long text. As a consequence,
thousands of tiny spurious weights would add up in long texts, so a term is selected as a feature only
if it is significantly associated with the labels, alone or in a pair. Every term and term pair in the
training texts is eligible for this test, however rare.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import group_into_lists
from hearthbook.llm.documents import (
    apply_text_udf,
    sample_labelled_documents,
    with_struct_fields,
)
from hearthbook.llm.factorization import FactorizationMachine
from hearthbook.llm.near_duplicates import drop_near_duplicates
from hearthbook.llm.words import ALPHANUMERIC, Words, lowercase_texts, hash_spans
from hearthbook.operators.scaling import ensure_parallelism
from hearthbook.sources.scratch import materialize, temporary_steps

# Prefixes of longer words are also used as terms, so that rare forms of the same stem share statistics.
_STEM_BYTES = (5, 7)
# Pair co-occurrences are counted between two tiles of this many terms at a time.
_TILE_TERMS = 512


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed hash and text index of every word and stem."""
    words = Words.split(lowercase_texts(texts), ALPHANUMERIC)
    hashes = [words.hashes]
    text_indices = [words.owners]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        hashes.append(
            ~hash_spans(
                words.data, words.starts[long_words], np.full(len(long_words), length)
            )
        )
        text_indices.append(text_indices[0][long_words])
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_indices)


def _build_term_presence_matrix(texts: list[bytes], terms: pd.Index) -> np.ndarray:
    """Build a boolean document-term matrix for the given term hashes."""
    hashes, text_indices = _terms(texts)
    columns = terms.get_indexer(hashes)
    in_vocab = np.flatnonzero(columns >= 0)
    presence = np.zeros((len(texts), len(terms)), dtype=bool)
    presence[text_indices[in_vocab], columns[in_vocab]] = True
    return presence


@dataclass(frozen=True)
class ToxicityModel:
    """The 64-bit hashes of the selected terms and the factorization machine trained on them."""

    terms: pd.Index
    machine: FactorizationMachine

    def scores(self, texts: list[bytes]) -> pa.StructArray:
        """Return the probability that each text is toxic."""
        return pa.StructArray.from_arrays(
            [
                self.machine.probabilities(
                    _build_term_presence_matrix(texts, self.terms) * 1.0
                )
            ],
            ["score"],
        )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group, so that words in heavily duplicated texts do not appear significant.

    Near-duplicates have the same label and a Jaccard similarity of at least 0.8. Sharing a passage is not enough.
    """
    non_toxic_df, toxic_df = (
        drop_near_duplicates(sample_df.where(F.col("label") == label))
        for label in (0, 1)
    )
    return materialize(non_toxic_df.unionByName(toxic_df))


def _postings(sample_df: DataFrame) -> DataFrame:
    """Build an inverted index from ``term`` to ``doc_ids``.

    Terms that occur in only one document are dropped, since neither they nor their pairs can be significant.
    """
    term_hashes = apply_text_udf(
        lambda texts: group_into_lists(*_terms(texts), len(texts)), "array<long>"
    )
    doc_terms_df = sample_df.select("doc_id", term_hashes.alias("terms"))
    grouped_by_term = doc_terms_df.select(
        "doc_id", F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    return materialize(
        grouped_by_term.agg(F.collect_list("doc_id").alias("doc_ids")).where(
            F.size("doc_ids") > 1
        )
    )


def _locate_doc_ids(
    posting_lists: pa.ListArray, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """For each id in ``posting_lists``, return the index of its list and its index in ``doc_ids``."""
    list_indices = np.repeat(
        np.arange(len(posting_lists)), posting_lists.value_lengths().to_numpy()
    )
    return list_indices, pc.index_in(posting_lists.flatten(), doc_ids).to_numpy()


def _is_significant(
    doc_counts: np.ndarray,
    toxic_counts: np.ndarray,
    expected_toxic: np.ndarray,
    num_tests: np.ndarray | int,
) -> np.ndarray:
    """Test whether the Chernoff bound on a toxic count this high, or this low, is below ``1 / num_tests``."""
    log_likelihood_ratio = sum(
        observed * np.log((observed + 1e-9) / (np.maximum(expected, 0) + 1e-3))
        for observed, expected in (
            (toxic_counts, expected_toxic),
            (doc_counts - toxic_counts, doc_counts - expected_toxic),
        )
    )
    return (doc_counts > 1) & (log_likelihood_ratio > np.log(np.maximum(num_tests, 2)))


def _find_significant_pair_terms(
    bitmaps: np.ndarray,
    start: int,
    labels: np.ndarray,
    predictions: np.ndarray,
    correction_factors: np.ndarray,
) -> np.ndarray:
    """Return the row indices of terms in significant pairs, testing the tile at ``start`` against itself and later tiles."""

    def unpack_tile(offset: int) -> np.ndarray:
        return np.unpackbits(
            bitmaps[offset : offset + _TILE_TERMS], axis=1, count=len(labels)
        ).astype(np.float32)

    left_slice = slice(start, start + _TILE_TERMS)
    is_selected = np.zeros(len(bitmaps), dtype=bool)
    weighted_tiles = [
        unpack_tile(start) * weights.astype(np.float32)
        for weights in (np.ones(len(labels)), labels, predictions)
    ]
    for offset in range(start, len(bitmaps), _TILE_TERMS):
        right_slice, right_tile = (
            slice(offset, offset + _TILE_TERMS),
            unpack_tile(offset).T,
        )
        doc_counts, toxic_counts, expected_toxic = (
            (left_tile @ right_tile).astype(np.float64) for left_tile in weighted_tiles
        )
        significant = _is_significant(
            doc_counts,
            toxic_counts,
            expected_toxic,
            np.outer(correction_factors[left_slice], correction_factors[right_slice])
            / 2,
        )
        significant = np.triu(significant, start - offset + 1)
        is_selected[left_slice] |= significant.any(axis=1)
        is_selected[right_slice] |= significant.any(axis=0)
    return np.flatnonzero(is_selected)


class _TermSearch:
    """Feature selection: finds terms and term pairs whose labels deviate significantly from the model's predictions."""

    def __init__(self, sample_df: DataFrame):
        examples = sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
        self._doc_ids = examples["doc_id"].combine_chunks()
        self.labels = examples["label"].to_numpy()
        self._postings = _postings(sample_df)
        doc_freq_histogram = np.zeros(len(examples) + 1)
        for doc_freq, num_terms in (
            self._postings.groupBy(F.size("doc_ids")).count().collect()
        ):
            doc_freq_histogram[doc_freq] = num_terms
        self._vocabulary = int(doc_freq_histogram.sum())
        # Multiple-testing correction: each pair is corrected only for pairs of terms at least as frequent, so the many
        # rare pairs do not mask common ones. The harmonic factor keeps the sum of all significance levels below one.
        frequency_ranks = np.maximum(doc_freq_histogram[::-1].cumsum()[::-1], 1)
        self._rivals_by_texts = frequency_ranks * (1 + np.log(max(self._vocabulary, 1)))

    def _bit_rows(self, postings_df: DataFrame) -> tuple[pd.Index, np.ndarray]:
        """Collect the sorted terms and a packed bitmap for each, with one bit per example."""
        doc_ids = self._doc_ids
        bitmap_bytes = -(-len(self.labels) // 8)

        def pack_bitmaps(posting_lists: pa.Array) -> pa.Array:
            term_indices, doc_indices = _locate_doc_ids(posting_lists, doc_ids)
            rows = np.zeros((len(posting_lists), bitmap_bytes), np.uint8)
            np.bitwise_or.at(
                rows,
                (term_indices, doc_indices // 8),
                (128 >> doc_indices % 8).astype(np.uint8),
            )
            return pa.array([row.tobytes() for row in rows], pa.binary())

        bitmap_table = postings_df.select(
            "term", F.arrow_udf(pack_bitmaps, "binary")("doc_ids").alias("bits")
        ).toArrow()
        terms, bitmaps = bitmap_table.sort_by("term").columns
        return pd.Index(terms.to_numpy()), np.frombuffer(
            b"".join(bitmaps.to_pylist()), np.uint8
        ).reshape(len(bitmaps), bitmap_bytes)

    def presence(self, terms: pd.Index) -> np.ndarray:
        """Return the boolean document-term matrix for ``terms``, which must be sorted."""
        _, bitmaps = self._bit_rows(
            self._postings.where(F.col("term").isin(terms.tolist()))
        )
        return np.unpackbits(bitmaps, axis=1, count=len(self.labels)).view(bool).T

    def alone(self, predictions: np.ndarray) -> pd.Index:
        """Return the terms that are individually significant."""
        doc_ids = self._doc_ids
        labels = self.labels
        num_tests = self._vocabulary

        def is_significant_term(posting_lists: pa.Array) -> pa.Array:
            term_indices, doc_indices = _locate_doc_ids(posting_lists, doc_ids)
            counts = (
                np.bincount(term_indices, weights, len(posting_lists))
                for weights in (None, labels[doc_indices], predictions[doc_indices])
            )
            return pa.array(_is_significant(*counts, num_tests))

        significant_df = self._postings.where(
            F.arrow_udf(is_significant_term, "boolean")("doc_ids")
        )
        return pd.Index(significant_df.select("term").toArrow()["term"].to_numpy())

    def in_pairs(self, predictions: np.ndarray) -> pd.Index:
        """Return the terms that belong to at least one significant pair.

        By the log sum inequality, the log-likelihood ratio of any set of texts is bounded by the larger of the
        total log losses of its toxic and non-toxic texts. Terms for which both are too small are pruned up front.
        """
        doc_ids = self._doc_ids
        labels = self.labels
        correction_by_doc_freq = self._rivals_by_texts
        losses = -np.log(
            np.maximum(
                np.where(labels, predictions, 1 - predictions), np.finfo(float).tiny
            )
        )
        loss_thresholds = np.log(
            correction_by_doc_freq * correction_by_doc_freq.min() / 2
        )

        def is_candidate(posting_lists: pa.Array) -> pa.Array:
            term_indices, doc_indices = _locate_doc_ids(posting_lists, doc_ids)
            loss_by_label = np.bincount(
                2 * term_indices + labels[doc_indices],
                losses[doc_indices],
                2 * len(posting_lists),
            ).reshape(-1, 2)
            return pa.array(
                loss_by_label.max(axis=1)
                > loss_thresholds[posting_lists.value_lengths().to_numpy()]
            )

        terms, bitmaps = self._bit_rows(
            self._postings.where(F.arrow_udf(is_candidate, "boolean")("doc_ids"))
        )
        correction_factors = correction_by_doc_freq[
            np.bitwise_count(bitmaps).sum(axis=1)
        ]

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    yield pa.record_batch(
                        {
                            "place": _find_significant_pair_terms(
                                bitmaps, start, labels, predictions, correction_factors
                            )
                        }
                    )

        tiles_df = self._postings.sparkSession.range(
            0, len(terms), _TILE_TERMS, len(terms) // _TILE_TERMS + 1
        )
        return terms[
            np.unique(
                tiles_df.mapInArrow(search_tiles, "place long")
                .toArrow()["place"]
                .to_numpy()
            )
        ]


def _fit(search: _TermSearch, rank: int) -> ToxicityModel:
    """Fit by forward selection: add significant terms, falling back to pairs, and refit until none remain."""
    terms = pd.Index([], dtype=np.int64)
    features = np.zeros((len(search.labels), 0), dtype=bool)
    while True:
        machine = FactorizationMachine.fit(features, search.labels, rank)
        predictions = machine.probabilities(features.astype(np.float32))
        new_terms = search.alone(predictions).difference(terms)
        if new_terms.empty:
            new_terms = search.in_pairs(predictions).difference(terms)
        if new_terms.empty:
            return ToxicityModel(terms, machine)
        terms = terms.union(new_terms).sort_values()
        features = search.presence(terms)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 10_000,
    *,
    rank: int = 8,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents from ``sample_labelled_documents``; ``rank=0`` disables interactions.

    Significance tests for all terms and pairs run on the executors. For each selected term or pair
    candidate, the driver collects only one bit per example, regardless of text length.
    """
    with temporary_steps():
        sample_df = ensure_parallelism(
            _deduplicate_examples(
                materialize(
                    sample_labelled_documents(docs, labels, label, max_examples)
                )
            )
        )
        return _fit(_TermSearch(sample_df), rank)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is toxic, without a shuffle.

    Null or empty text gets the same score as text with no known terms. A model trained without labels scores 0.
    Each input row, including duplicates, produces one output row, and identical texts get identical scores.
    """
    return with_struct_fields(
        ensure_parallelism(docs), apply_text_udf(model.scores, "score double")
    )
