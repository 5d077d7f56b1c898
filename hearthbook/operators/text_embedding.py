"""Text embeddings trained on the document library using latent semantic analysis.

Texts are converted to TF-IDF vectors over hashed tokens and projected onto the corpus's top singular
vectors, computed by subspace iteration (Halko, Martinsson and Tropp, 2011). Words that occur in similar
contexts get similar embeddings. Feature hashing bounds the model size, and no pass shuffles any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.text import tokens
from hearthbook.functions.vectors import to_list_array
from hearthbook.operators.batches import derive_columns, distributed_sum

NUM_TOKEN_BUCKETS = 2**16
EMBEDDING_DIMENSIONS = 64
NUM_ITERATIONS = 3
_TEXTS_PER_BLOCK = 128


def hash_tokens(text: Column | str) -> Column:
    """Tokenize a text and return the hash bucket of each token."""
    return F.transform(
        tokens(text), lambda token: F.pmod(F.hash(token), F.lit(NUM_TOKEN_BUCKETS))
    )


def _iter_count_matrices(buckets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct buckets and the text-by-bucket count matrix for each block of texts."""
    for start in range(0, len(buckets), _TEXTS_PER_BLOCK):
        block = buckets.slice(start, _TEXTS_PER_BLOCK)
        bucket_ids, col_indices = np.unique(
            np.asarray(pc.list_flatten(block)), return_inverse=True
        )
        flat_indices = (
            np.asarray(pc.list_parent_indices(block)) * len(bucket_ids) + col_indices
        )
        yield bucket_ids, np.bincount(
            flat_indices, minlength=len(block) * len(bucket_ids)
        ).reshape(len(block), len(bucket_ids))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)


@dataclass(frozen=True)
class EmbeddingModel:
    """LSA model with one row per hash bucket seen in the corpus, in ascending bucket order.

    ``rarity`` holds the IDF weights and ``directions`` is the projection matrix.
    """

    buckets: np.ndarray
    rarity: np.ndarray
    directions: np.ndarray

    def weighted_blocks(
        self, buckets: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the model row indices used by each block of texts and the L2-normalized TF-IDF vectors over them."""
        for bucket_ids, counts in _iter_count_matrices(buckets):
            _, col_indices, row_indices = np.intersect1d(
                bucket_ids, self.buckets, assume_unique=True, return_indices=True
            )
            yield row_indices, _normalize_rows(
                np.sqrt(counts[:, col_indices]) * self.rarity[row_indices]
            )

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "bucket": self.buckets,
            "rarity": self.rarity,
            "direction": to_list_array(self.directions),
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "EmbeddingModel":
        table = model_df.toArrow().sort_by("bucket")
        projection = np.asarray(pc.list_flatten(table["direction"])).reshape(
            len(table), -1 if len(table) else 1
        )
        return cls(table["bucket"].to_numpy(), table["rarity"].to_numpy(), projection)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space with deterministic signs, zero-padded to the input shape."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    nonzero_indices = np.flatnonzero(eigenvalues > eigenvalues[-1] * 1e-12)[::-1]
    basis = (
        matrix
        @ eigenvectors[:, nonzero_indices]
        / np.sqrt(eigenvalues[nonzero_indices])
    )
    basis *= np.where((basis**3).sum(axis=0) < 0, -1, 1)
    return np.pad(basis, ((0, 0), (0, matrix.shape[1] - len(nonzero_indices))))


def _run_subspace_iteration(texts: DataFrame, model: EmbeddingModel) -> EmbeddingModel:
    """Run one iteration: multiply the projection matrix by the corpus's term covariance and orthonormalize."""

    def accumulate_product(acc: np.ndarray, buckets: pa.Array) -> None:
        for row_indices, tfidf in model.weighted_blocks(buckets):
            acc[row_indices] += tfidf.T @ (tfidf @ model.directions[row_indices])

    product = distributed_sum(
        texts, "buckets", model.directions.shape, accumulate_product
    )
    return EmbeddingModel(model.buckets, model.rarity, _orthonormalize(product))


def fit(texts: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS) -> EmbeddingModel:
    """Fit a model on the ``buckets`` column of ``texts``. The input is scanned several times."""

    def accumulate_doc_freq(acc: np.ndarray, buckets: pa.Array) -> None:
        acc[NUM_TOKEN_BUCKETS] += len(buckets)
        for bucket_ids, counts in _iter_count_matrices(buckets):
            acc[bucket_ids] += np.count_nonzero(counts, axis=0)

    doc_freq = distributed_sum(
        texts, "buckets", (NUM_TOKEN_BUCKETS + 1,), accumulate_doc_freq
    )
    seen_buckets = np.flatnonzero(doc_freq[:NUM_TOKEN_BUCKETS])
    idf = np.log((doc_freq[NUM_TOKEN_BUCKETS] + 1) / doc_freq[seen_buckets])
    model = EmbeddingModel(
        seen_buckets,
        idf,
        np.random.default_rng(0).normal(size=(len(seen_buckets), dimensions)),
    )
    for _ in range(NUM_ITERATIONS if len(seen_buckets) else 0):
        model = _run_subspace_iteration(texts, model)
    return model


def with_embedding(texts: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Replace ``buckets`` with an L2-normalized ``embedding``, which is null if no token is in the vocabulary."""

    def embed(buckets: pa.Array) -> list[pa.Array]:
        projected = [
            tfidf @ model.directions[row_indices]
            for row_indices, tfidf in model.weighted_blocks(buckets)
        ]
        vectors = _normalize_rows(np.concatenate(projected)).astype(np.float32)
        return [to_list_array(vectors, is_null=~vectors.any(axis=1))]

    return derive_columns(texts, "buckets", "embedding array<float>", embed)
