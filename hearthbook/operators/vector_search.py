"""Exact cosine similarity search and rank fusion with keyword search.

Queries are rows of ``query_id`` and ``embedding``, optionally with the same filters as keyword search.
Similarities are computed in matrix products of bounded size: a task emits each query's top ``k``
documents per tile and never materializes a row per query-document pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.functions.vectors import is_valid_vector, to_unit_matrix
from hearthbook.operators.documents import DOCUMENT_KEY, LABEL_COLUMNS
from hearthbook.operators.keyword_search import FILTERS, SCORE_PLACES, rank_top_k
from hearthbook.operators.scaling import skew_aware_join, combine_summaries
from hearthbook.session import register_pickle_by_value
from hearthbook.sources.scratch import materialize

# Size limits are measured in vector elements so that they apply to any embedding dimension.
MAX_BROADCAST_VALUES = 2_000_000
TILE_VALUES = 2_000_000
_SCORES_AT_ONCE = 2_000_000

FUSION_OFFSET = 60
FUSION_DEPTH = 50


def _encode_labels(
    filter_values: pa.ChunkedArray, labels: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode filter values and labels with shared integer codes. Nulls and labels matching no filter get -1."""
    categories = pc.unique(filter_values).drop_null()
    return tuple(
        pc.index_in(values, categories).fill_null(-1).to_numpy()
        for values in (filter_values, labels)
    )


def _top_k_in_cell(
    queries: pa.Table, documents: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Yield each query's top ``k`` documents. ``documents`` must be sorted by key."""
    num_docs = len(documents)
    query_vectors = to_unit_matrix(queries["embedding"])
    document_vectors = to_unit_matrix(documents["embedding"])
    filter_names = [name for name in FILTERS if name in queries.column_names]
    encoded_filters = [
        _encode_labels(queries[name], documents[FILTERS[name]]) for name in filter_names
    ]
    metadata = documents.drop_columns(["cell", "embedding"])
    batch_size = max(_SCORES_AT_ONCE // num_docs, 1)
    for start in range(0, len(queries), batch_size):
        similarities = query_vectors[start : start + batch_size] @ document_vectors.T
        scaled_scores = (
            np.trunc(similarities * 10**SCORE_PLACES + np.copysign(0.5, similarities))
            + 0.0
        )
        # A single exact sort key orders by rounded score descending, breaking ties by document key.
        sort_keys = np.arange(num_docs) - scaled_scores * num_docs
        for filter_codes, label_codes in encoded_filters:
            batch_codes = filter_codes[start : start + batch_size, None]
            sort_keys[(batch_codes >= 0) & (batch_codes != label_codes)] = np.inf
        top_indices = np.argpartition(sort_keys, min(k, num_docs) - 1, axis=1)[:, :k]
        rows, cols = np.nonzero(
            np.isfinite(np.take_along_axis(sort_keys, top_indices, axis=1))
        )
        hits = metadata.take(top_indices[rows, cols]).add_column(
            0, "query_id", queries["query_id"].take(start + rows)
        )
        yield hits.append_column(
            "score",
            pa.array(scaled_scores[rows, top_indices[rows, cols]] / 10**SCORE_PLACES),
        )


def _top_k_in_tile(
    queries: pa.Table, documents: pa.Table, key_cols: Sequence[str], k: int
) -> Iterator[pa.Table]:
    documents = documents.sort_by([(name, "ascending") for name in ("cell", *key_cols)])
    for cell, start, size in zip(
        *np.unique(documents["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        cell_queries = queries.filter(pc.equal(queries["cell"], cell))
        if len(cell_queries):
            yield from _top_k_in_cell(cell_queries, documents.slice(start, size), k)


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], tile_values: int
) -> Iterator[pa.Table]:
    buffer, num_values = [], 0
    for batch in batches:
        buffer.append(batch)
        num_values += len(batch["embedding"].values)
        if num_values >= tile_values:
            yield pa.Table.from_batches(buffer)
            buffer, num_values = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_tiles(
    documents: DataFrame, queries: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each cell's documents and queries into bounded blocks, replicated so every block pair shares a ``tile``."""

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.sum(F.size("embedding")) / TILE_VALUES).alias(count_col)
        )

    def hash_to_block(count_col: str, *hash_cols: str) -> Column:
        return F.pmod(F.xxhash64(*hash_cols), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))

    def with_tile_id(df: DataFrame, row_index: Column, col_index: Column) -> DataFrame:
        joined = (
            skew_aware_join(df, grid, "cell")
            .withColumn("row", row_index)
            .withColumn("column", col_index)
        )
        return joined.select(
            *df.columns,
            (F.col("row") * F.col("columns") + F.col("column")).alias("tile"),
        )

    grid = materialize(
        count_blocks(documents, "rows").join(count_blocks(queries, "columns"), "cell")
    )
    return (
        with_tile_id(
            documents, hash_to_block("rows", *key_cols), explode_blocks("columns")
        ),
        with_tile_id(
            queries, explode_blocks("rows"), hash_to_block("columns", "query_id")
        ),
    )


def search_cells(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    key_cols: tuple[str, ...] = DOCUMENT_KEY,
) -> DataFrame:
    """Return each query's top ``k`` documents among those that share a ``cell`` with one of its rows.

    Vectors must be valid and have the same dimension within a cell. The query set is measured first: a
    small one is broadcast to avoid shuffling documents, and a larger one is cogrouped with them by tile.
    """
    documents = documents.select("cell", "embedding", *key_cols, *LABEL_COLUMNS)
    queries = queries.select(
        "cell",
        "embedding",
        "query_id",
        *(name for name in FILTERS if name in queries.columns),
    )
    schema = (
        StructType([queries.schema["query_id"], *documents.schema.fields[2:]])
        .add("score", "double")
        .toNullable()
    )
    register_pickle_by_value()

    if (
        queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    ) <= MAX_BROADCAST_VALUES:
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in _iter_tiles(batches, TILE_VALUES):
                for hits in _top_k_in_tile(broadcast_queries.value, tile, key_cols, k):
                    yield from hits.to_batches()

        return rank_top_k(documents.mapInArrow(search_partition, schema), key_cols, k)

    empty_hits = to_arrow_schema(schema).empty_table()

    def search_tile(tile_documents: pa.Table, tile_queries: pa.Table) -> pa.Table:
        hit_tables = _top_k_in_tile(
            tile_queries, tile_documents.drop_columns("tile"), key_cols, k
        )
        return pa.concat_tables(
            [empty_hits, *(hits.cast(empty_hits.schema) for hits in hit_tables)]
        )

    document_tiles, query_tiles = (
        df.groupBy("cell", "tile") for df in _assign_tiles(documents, queries, key_cols)
    )
    return rank_top_k(
        document_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema),
        key_cols,
        k,
    )


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    key_cols: tuple[str, ...] = DOCUMENT_KEY,
) -> DataFrame:
    """Return each query's top ``k`` among all documents with a valid embedding of the same dimension."""
    inputs_by_dim = (
        df.where(is_valid_vector()).withColumn("cell", F.size("embedding"))
        for df in (documents, queries)
    )
    return search_cells(*inputs_by_dim, k, key_cols)


def reciprocal_rank_fusion(
    keyword_hits: DataFrame, vector_hits: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` of two hit lists by reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009)."""
    join_keys = ("query_id", "doc_filename", *LABEL_COLUMNS)
    rankings = {"keyword_rank": keyword_hits, "vector_rank": vector_hits}
    ranks = combine_summaries(
        [
            hits.select(*join_keys, F.col("hit_rank").alias(name))
            for name, hits in rankings.items()
        ],
        join_keys,
    )
    score = sum(
        F.coalesce(1 / (FUSION_OFFSET + F.col(name)), F.lit(0.0)) for name in rankings
    )
    return rank_top_k(
        ranks.select(*join_keys, F.round(score, 9).alias("score"), *rankings),
        DOCUMENT_KEY,
        k,
    )
