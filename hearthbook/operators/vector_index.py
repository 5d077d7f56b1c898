"""A persisted inverted file (IVF) index for approximate nearest neighbor search.

Documents are stored by k-means cell. A query first probes its nearest cells to set a score threshold,
then probes every other cell whose spread suggests that a member could reach that threshold. Well-clustered
embeddings therefore need few probes, while unstructured embeddings increase runtime rather than reduce recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.vectors import is_valid_vector, to_unit_matrix
from hearthbook.operators import clustering
from hearthbook.operators.batches import distributed_sum
from hearthbook.operators.documents import (
    DOCUMENT_KEY,
    LABEL_COLUMNS,
    get_current_documents,
    compute_library_version,
)
from hearthbook.operators.keyword_search import rank_top_k
from hearthbook.operators.scaling import union_by_name
from hearthbook.operators.vector_search import search_cells
from hearthbook.session import register_pickle_by_value
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store

# K-means iterates over all vectors until this fraction of them would keep their cell assignment.
CONVERGENCE_THRESHOLD = 0.95


def _estimate_effective_dimensions(
    vectors: DataFrame, kmeans_model: clustering.Clustering | None
) -> float:
    """Estimate the effective dimensionality of the within-cluster scatter as its participation ratio.

    This is often far below the embedding dimension, which raises the variance along a query accordingly.
    """
    if kmeans_model is None:
        return 1.0

    def accumulate_moments(acc: np.ndarray, embeddings: pa.Array) -> None:
        unit_vectors = to_unit_matrix(embeddings)
        acc += unit_vectors.T @ unit_vectors

    centroids = kmeans_model.centres
    moments = distributed_sum(
        vectors, "embedding", (centroids.shape[1],) * 2, accumulate_moments
    )
    scatter = moments - (centroids.T * kmeans_model.sizes) @ centroids
    return (
        max(float(np.trace(scatter) ** 2 / (scatter**2).sum()), 1.0)
        if scatter.any()
        else 1.0
    )


def _build_index(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current documents with their ``cell``, and the cells with the ``deviation`` of their members' scores."""
    valid_docs = get_current_documents(revisions).filter(is_valid_vector())
    vectors = materialize(
        valid_docs.select(
            "doc_filename",
            *LABEL_COLUMNS,
            "embedding",
            F.size("embedding").alias("length")
        )
    )
    modal_dim, count = vectors.groupBy("length").count().orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    modal_vectors = vectors.filter(F.col("length") == modal_dim)
    kmeans_model = clustering.fit_kmeans(
        modal_vectors, math.isqrt(count) + 1, CONVERGENCE_THRESHOLD
    )
    clustered = clustering.assign_clusters(
        modal_vectors, kmeans_model
    ).withColumnRenamed("group_id", "cell")
    unclustered = vectors.filter(F.col("length") != modal_dim).withColumn(
        "cell", -F.col("length")
    )

    # For unit vectors, the mean squared distance to the centroid is 1 - ||centroid||^2.
    variance = F.aggregate("centre", F.lit(1.0), lambda acc, x: acc - x * x)
    std_dev = F.sqrt(
        F.greatest(variance, F.lit(0.0))
        / _estimate_effective_dimensions(modal_vectors, kmeans_model)
    )
    cells = clustering.build_centroids_table(
        revisions.sparkSession, kmeans_model
    ).withColumn("deviation", std_dev)
    return union_by_name([clustered, unclustered]), cells


class VectorIndex:
    """IVF index for one version of the library, built on first use and reused until the library changes.

    Only vectors of the most common dimension are clustered. Vectors of each other dimension share
    one cell, whose ID is the negated dimension, and are searched exactly.
    """

    def __init__(self, store: Store, revisions: DataFrame):
        version = compute_library_version(revisions)
        members_table = store.table(catalog.VECTOR_INDEX)
        cells_table = store.table(catalog.VECTOR_INDEX_CELLS)
        if cells_table.read_labelled(version) is None:
            members, cells = _build_index(revisions)
            members_table.replace(
                members.repartitionByRange("cell", "doc_filename").sortWithinPartitions(
                    "cell"
                ),
                version,
            )
            cells_table.replace(cells, version)
        self.members = members_table.read_labelled(version)
        self._cells = cells_table.read_labelled(version).toArrow()

    def search(
        self, queries: DataFrame, k: int, probe_factor: float = 1.0
    ) -> DataFrame:
        """Return each query's top ``k`` documents from its probed cells. A higher ``probe_factor`` probes more cells."""
        valid_queries = queries.filter(is_valid_vector()).select(
            "query_id", "embedding"
        )
        initial_hits = materialize(
            self._visit(
                valid_queries.withColumn("bar", F.lit(None).cast("double")),
                k,
                probe_factor,
            )
        )
        thresholds = initial_hits.groupBy("query_id").agg(F.min("score").alias("bar"))
        additional_hits = self._visit(
            valid_queries.join(thresholds, "query_id"), k, probe_factor
        )
        return rank_top_k(
            union_by_name([initial_hits, additional_hits]).drop("hit_rank"),
            DOCUMENT_KEY,
            k,
        )

    def _visit(self, queries: DataFrame, k: int, probe_factor: float) -> DataFrame:
        probes = materialize(self.visits(queries, k, probe_factor))
        probed_cells = [
            row.cell
            for row in probes.filter(F.col("cell") >= 0)
            .select("cell")
            .distinct()
            .collect()
        ]
        return search_cells(
            self.members.filter(F.col("cell").isin(probed_cells) | (F.col("cell") < 0)),
            probes,
            k,
        )

    def visits(self, queries: DataFrame, k: int, probe_factor: float) -> DataFrame:
        """Return one row per query and ``cell`` to probe.

        If the score threshold ``bar`` is null, selects the nearest cells. Otherwise, selects the
        remaining cells whose estimated maximum score reaches the threshold.
        """
        cell_ids = self._cells["group_id"].to_numpy()
        sizes = self._cells["size"].to_numpy()
        centroids = np.array(self._cells["centre"].to_pylist(), ndmin=2)
        dim = centroids.shape[1]
        # The maximum of n members' scores is about sqrt(2 ln n) standard deviations above their mean.
        margins = (
            probe_factor
            * self._cells["deviation"].to_numpy()
            * np.sqrt(2 * np.log(sizes + 1))
        )

        def select_cells(vector: np.ndarray, threshold: float | None) -> np.ndarray:
            if len(vector) != dim:
                return np.array(
                    [-len(vector)] if threshold is None else [], dtype=np.int32
                )
            mean_scores = centroids @ vector
            order = np.argsort(-mean_scores, kind="stable")
            nearest, remaining = np.split(
                order, [np.searchsorted(np.cumsum(sizes[order]), k) + 1]
            )
            return cell_ids[
                (
                    nearest
                    if threshold is None
                    else remaining[(mean_scores + margins)[remaining] >= threshold]
                )
            ]

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = (
                    to_unit_matrix(batch["embedding"].slice(i, 1))[0]
                    for i in range(len(batch))
                )
                cells_per_query = list(
                    map(select_cells, vectors, batch["bar"].to_pylist())
                )
                exploded = batch.take(
                    np.repeat(
                        np.arange(len(batch)), [len(cells) for cells in cells_per_query]
                    )
                )
                yield exploded.append_column(
                    "cell", pa.array(np.concatenate(cells_per_query))
                )

        register_pickle_by_value()
        return queries.mapInArrow(
            route_queries, queries.withColumn("cell", F.lit(0)).schema
        )
