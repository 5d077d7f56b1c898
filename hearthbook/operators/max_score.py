"""Exact MaxScore pruning for top-k keyword search, based on Turtle and Flood, "Query Evaluation" (1995).

Common terms have the longest posting lists and contribute least to a score. Once ``k`` retrieval units
reach a threshold that a query's lowest-impact terms cannot reach alone, those lists need not be fully scored.

Postings and queries are joined in tiles of bounded size, and each tile emits at most ``k`` rows per query.
The full set of query-unit pairs is never materialized or shuffled, even when the bounds prune few of them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.operators.documents import LABEL_COLUMNS
from hearthbook.session import register_pickle_by_value

TILE_POSTINGS = 200_000
TILE_TERMS = 50_000
MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_LISTS_KEPT = 1024


def _run_max_score(
    posting_lists: Sequence[tuple], unit_count: int, k: int, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and full scores of the units that may be within ``margin`` of the top ``k``.

    ``posting_lists`` holds (upper bound, idf, sorted unit ids, saturations) per term, highest upper bound first.
    """
    scores, candidates = np.zeros(unit_count), None
    remaining_bound = sum(upper_bound for upper_bound, *_ in posting_lists)
    for upper_bound, idf, unit_ids, saturations in posting_lists:
        remaining_bound -= upper_bound
        if candidates is None:
            scores[unit_ids] += idf * saturations
            if (
                len(unit_ids) >= k
                and (threshold := np.partition(scores[unit_ids], -k)[-k] - margin)
                > remaining_bound
            ):
                candidates = np.flatnonzero(scores + remaining_bound >= threshold)
        elif len(unit_ids):
            positions = np.searchsorted(unit_ids, candidates).clip(
                max=len(unit_ids) - 1
            )
            scores[candidates] += np.where(
                unit_ids[positions] == candidates, idf * saturations[positions], 0.0
            )
    candidates = np.flatnonzero(scores) if candidates is None else candidates
    return candidates, scores[candidates]


def _factorize_units(
    postings: pa.Table, unit_key: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return one posting per unit, sorted by key, and each input posting's index into that table."""
    unit_ids = np.zeros(len(postings), np.int64)
    for name in unit_key:
        keys = postings[name].combine_chunks().dictionary_encode(null_encoding="encode")
        ranks = (
            pc.rank(keys.dictionary).take(keys.indices).to_numpy().astype(np.int64) - 1
        )
        _, first_rows, unit_ids = np.unique(
            unit_ids * len(keys.dictionary) + ranks,
            return_index=True,
            return_inverse=True,
        )
    return postings.take(first_rows), unit_ids


def _top_k_in_tile(
    postings: pa.Table,
    terms: pa.Table,
    unit_key: Sequence[str],
    k: int,
    filters: Mapping[str, str],
    places: int,
) -> pa.Table:
    units, unit_ids = _factorize_units(postings, unit_key)
    encoded_terms = postings["term"].combine_chunks().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    saturations = postings["saturation"].to_numpy()
    row_groups = np.split(
        np.lexsort((unit_ids, term_ids)), np.cumsum(np.bincount(term_ids))
    )
    rows_by_term = dict(zip(encoded_terms.dictionary.to_pylist(), row_groups))

    @lru_cache(_LISTS_KEPT)
    def get_posting_list(
        term: str, *filter_values: str | None
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows_by_term[term]
        for label, value in zip(filters.values(), filter_values):
            if value is not None:
                rows = rows[
                    pc.equal(units[label], value)
                    .fill_null(False)
                    .to_numpy()[unit_ids[rows]]
                ]
        return unit_ids[rows], saturations[rows]

    terms_by_query = defaultdict(list)
    matched_terms = terms.filter(pc.is_in(terms["term"], encoded_terms.dictionary))
    for row in matched_terms.sort_by(
        [("ceiling", "descending"), ("term", "ascending")]
    ).to_pylist():
        terms_by_query[row["query_id"]].append(row)

    hit_query_ids = []
    hit_unit_ids = []
    hit_scores = []
    for query_id, query_terms in terms_by_query.items():
        posting_lists = [
            (
                row["ceiling"],
                row["idf"],
                *get_posting_list(row["term"], *map(row.get, filters)),
            )
            for row in query_terms
        ]
        # Scores within the margin may tie after rounding, and ties are broken by unit key.
        candidates, scores = _run_max_score(
            posting_lists, len(units), k, margin=10.0 ** (1 - places)
        )
        rounded_scores = np.floor(scores * 10**places + 0.5) / 10**places
        top_indices = np.argsort(-rounded_scores, kind="stable")[:k]
        hit_query_ids += [query_id] * len(top_indices)
        hit_unit_ids += candidates[top_indices].tolist()
        hit_scores += rounded_scores[top_indices].tolist()
    hit_units = units.select([*unit_key, *LABEL_COLUMNS]).take(
        pa.array(hit_unit_ids, pa.int64())
    )
    hits = hit_units.add_column(
        0, "query_id", pa.array(hit_query_ids, terms["query_id"].type)
    )
    return hits.append_column("score", pa.array(hit_scores, pa.float64()))


def _iter_unit_aligned_tiles(
    batches: Iterator[pa.RecordBatch], unit_key: Sequence[str], target_size: int
) -> Iterator[pa.Table]:
    """Split postings clustered by unit into tiles, extending each full tile to the next unit boundary."""
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        if row_count >= target_size:
            _, unit_ids = _factorize_units(
                pa.Table.from_batches([buffer[-1][-1:], batch]), unit_key
            )
            if len(new_unit_rows := np.flatnonzero(unit_ids[1:] != unit_ids[0])):
                yield pa.Table.from_batches([*buffer, batch.slice(0, new_unit_rows[0])])
                buffer = []
                row_count = 0
                batch = batch.slice(new_unit_rows[0])
        buffer.append(batch)
        row_count += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def contenders(
    postings: DataFrame,
    terms: DataFrame,
    unit_key: tuple[str, ...],
    k: int,
    filters: Mapping[str, str],
    places: int,
    is_clustered: bool = False,
) -> DataFrame:
    """Return every unit that may be in the top ``k`` for each ``query_id``, with its labels and ``score``.

    The score is the sum of ``idf * saturation`` over a query's ``terms``, rounded to ``places`` decimals.
    ``ceiling`` is the upper bound on a term's contribution. ``filters`` maps filter columns in ``terms``
    to the label columns in ``postings`` that must equal them; null filter values are ignored.

    Set ``is_clustered`` only if each unit's postings are contiguous within one partition. This avoids shuffling
    the postings when the terms are small enough to broadcast. Otherwise both sides are shuffled into tiles.
    """
    postings = postings.select(*unit_key, *LABEL_COLUMNS, "term", "saturation")
    schema = (
        StructType([terms.schema["query_id"], *postings.schema.fields[:-2]])
        .add("score", "double")
        .toNullable()
    )
    empty_result = to_arrow_schema(schema).empty_table()
    term_count, term_bytes = terms.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    register_pickle_by_value()

    def search_tile(tile_postings: pa.Table, tile_terms: pa.Table) -> pa.Table:
        if min(len(tile_postings), len(tile_terms), k) < 1:
            return empty_result
        return _top_k_in_tile(
            tile_postings, tile_terms, unit_key, k, filters, places
        ).cast(empty_result.schema)

    if (
        is_clustered
        and term_count <= TILE_TERMS
        and (term_bytes or 0) <= MAX_BROADCAST_BYTES
    ):
        broadcast_terms = terms.sparkSession.sparkContext.broadcast(terms.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in _iter_unit_aligned_tiles(batches, unit_key, TILE_POSTINGS):
                yield from search_tile(tile, broadcast_terms.value).to_batches()

        # Deduplicate, since a unit repeated in the input may appear in several tiles.
        return postings.mapInArrow(search_partition, schema).distinct()

    grid_rows = math.ceil(postings.count() / TILE_POSTINGS) or 1
    grid_cols = math.ceil(term_count / TILE_TERMS) or 1

    def hash_bucket(num_buckets: int, *key_cols: str) -> Column:
        return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_by_tile(df: DataFrame, row_bucket: Column, col_bucket: Column):
        bucketed = df.withColumn("row", row_bucket).withColumn("column", col_bucket)
        return bucketed.repartition(grid_rows * grid_cols, "row", "column").groupBy(
            "row", "column"
        )

    posting_tiles = group_by_tile(
        postings, hash_bucket(grid_rows, *unit_key), explode_buckets(grid_cols)
    )
    term_tiles = group_by_tile(
        terms, explode_buckets(grid_rows), hash_bucket(grid_cols, "query_id")
    )
    return posting_tiles.cogroup(term_tiles).applyInArrow(search_tile, schema)
