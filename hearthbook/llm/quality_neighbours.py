"""Quality scoring by k-nearest neighbours over labelled documents in a latent semantic space.

Each text is represented as a bag of hashed terms: words, word shapes, repetitions and a log-scale length
bucket. Style features are included because they indicate low quality better than content does. The space
is spanned by the leading singular vectors of the labelled sample's TF-IDF matrix.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthbook.functions.vectors import to_list_array
from hearthbook.llm.documents import (
    apply_text_udf,
    sample_labelled_documents,
    with_struct_fields,
)
from hearthbook.llm.words import NON_BLANK, Words, mix64
from hearthbook.operators.scaling import ensure_parallelism

_WORD_TERMS = 512
_SHAPE_TERMS = 246
_REPEAT_TERMS = 2
_LENGTH_TERMS = 8
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS + _LENGTH_TERMS
_REPEAT_WORDS = 3
# Word shapes map ASCII uppercase to "A", lowercase and non-ASCII bytes to "a" and digits to "0"; symbols are unchanged.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)
_SIMILARITIES_PER_BLOCK = 1 << 20
_TIE_TOLERANCE = 1e-12


def term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return the square root of each term's count divided by the word count, with one row per text."""
    words = Words.split(texts, NON_BLANK)
    cased_bytes = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    shapes = np.minimum((words.ends - words.starts + 1) // 3, 3).astype(np.uint64)
    for positions in (words.starts, words.starts + 1, words.ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_SHAPES[cased_bytes[positions]]

    row_offsets = words.owners * _NUM_TERMS
    shingle_hashes, positions = words.shingles(_REPEAT_WORDS)
    is_repeated_shingle = pd.Index(
        shingle_hashes + row_offsets[positions].astype(np.uint64)
    ).duplicated()
    adjacent_repeats = np.flatnonzero(
        (words.hashes[1:] == words.hashes[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    )
    flat_indices = (
        row_offsets + (words.hashes % np.uint64(_WORD_TERMS)).astype(np.int64),
        row_offsets
        + (mix64(shapes) % np.uint64(_SHAPE_TERMS)).astype(np.int64)
        + _WORD_TERMS,
        row_offsets[positions[is_repeated_shingle]] + _WORD_TERMS + _SHAPE_TERMS,
        row_offsets[adjacent_repeats] + _WORD_TERMS + _SHAPE_TERMS + 1,
    )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    ).reshape(len(texts), _NUM_TERMS)
    frequencies = np.sqrt(
        counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32
    )
    length_buckets = np.minimum(
        np.log2(words.counts + 1).astype(np.int64), _LENGTH_TERMS - 1
    )
    frequencies[np.arange(len(texts)), _NUM_TERMS - 1 - length_buckets] = 0.5
    return frequencies


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def predict_knn(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the mean label of each unit vector's nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. If no example has positive similarity, the
    score falls back to the mean of all labels, or 0.5 if there are no labels.
    """
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    if not len(labels):
        return scores
    kth = max(len(labels) - neighbours, 0)
    block_size = _SIMILARITIES_PER_BLOCK // len(labels) + 1
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ examples.T
        min_similarity = (
            np.partition(similarities, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE
        )
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= np.maximum(min_similarity, _TIE_TOLERANCE)),
            len(labels),
        )
        weights = similarities[rows, neighbour_idx]
        weight_sums, weighted_label_sums = (
            np.bincount(rows, values, len(similarities))
            for values in (weights, weights * labels[neighbour_idx])
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + block_size],
            where=weight_sums > 0,
        )
    return scores


@dataclass(frozen=True)
class QualityModel:
    """``projection`` maps term frequencies to the latent space, in which ``examples`` are unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` documents from ``sample_labelled_documents``.

    One fixed-length vector per document is collected to the driver, and the model stores up to
    ``dimensions`` values per example.
    """
    frequencies = apply_text_udf(
        lambda texts: to_list_array(term_frequencies(texts)), "array<float>"
    ).alias("frequencies")
    sample = (
        sample_labelled_documents(docs, labels, label, max_examples)
        .select("doc_id", "label", frequencies)
        .toArrow()
    )
    order = pc.sort_indices(sample["doc_id"]).to_numpy()
    tf_matrix = (
        pc.list_flatten(sample["frequencies"]).to_numpy().reshape(-1, _NUM_TERMS)[order]
    )
    idf = (
        1 + np.log((1 + len(tf_matrix)) / (1 + np.count_nonzero(tf_matrix, axis=0)))
    ).astype(np.float32)
    tfidf = _l2_normalize(tf_matrix * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][
        :dimensions
    ]
    projection = idf[:, None] * eigenvectors[:, top_components]
    return QualityModel(
        projection,
        _l2_normalize(tf_matrix @ projection),
        sample["label"].to_numpy()[order].astype(np.float64),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 9
) -> DataFrame:
    """Add a ``score`` column with the ``predict_knn`` prediction for the full ``text``.

    The model is broadcast and every text is compared with every example in blocks of bounded size, so
    the search is exact and needs no shuffle. Null or blank texts are embedded by their length feature
    alone. Returns one row per input row, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.projection, model.examples, model.labels)
    )

    def score_batch(texts: list[bytes]) -> pa.StructArray:
        projection, examples, labels = broadcast_model.value
        scores = predict_knn(
            _l2_normalize(term_frequencies(texts) @ projection),
            examples,
            labels,
            neighbours,
        )
        return pa.StructArray.from_arrays([scores.round(12)], ["score"])

    return with_struct_fields(
        ensure_parallelism(docs), apply_text_udf(score_batch, "score double")
    )
