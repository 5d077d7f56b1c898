"""An exact Jaccard self-join on word shingles, using T-occurrence search.

1. Compute the document frequency of every shingle. Shingles unique to one document cannot contribute
   to an overlap, so most documents are ruled out without shuffling their shingle sets.
2. Documents with identical sets are deduplicated into one *member* and searched once.
3. Prefix filtering: two linked members share a shingle in their *prefixes*, the rarest few of each.
   A member is routed to the *host* of each prefix shingle, the first document containing it. Shingles
   from one passage share a host, so replication is low. ``crowds`` partitions each host's members into
   tiles of bounded size, and resolves dense clusters of near duplicates without a pairwise search.
4. Within a tile, DivideSkip finds each member's matches. Links are counted and components merged
   locally, so a task emits one row per member rather than one per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.arrays import changes, group_into_lists, counts_to_offsets
from hearthbook.llm.blocks import Block, DocumentFrequencyCounter, CorpusBlocks
from hearthbook.llm.components import connected_components
from hearthbook.llm.crowds import (
    NODE_TYPE,
    demand,
    find_dense_clusters,
    summarize_cluster_links,
    assign_host_partitions,
    tiles,
    explode_host_assignments,
)
from hearthbook.llm.divide_skip import InvertedIndex
from hearthbook.llm.documents import (
    DOCUMENT_KEY,
    MAX_RANK,
    document_key_columns,
    iter_text_batches,
    keyed,
)
from hearthbook.llm.words import NON_BLANK, Words, hash_ngrams
from hearthbook.operators.scaling import skew_aware_join
from hearthbook.sources.scratch import (
    materialize,
    materialize_result,
    releasing_shuffles,
)

_PROFILES = "rank long, text_hash long, n_shingles long, digest binary, tokens array<long>, hosts array<long>"
_FINDINGS = f"node {NODE_TYPE}, root {NODE_TYPE}, links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Documents are linked when their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    The size settings affect only memory use and speed: a search task holds about twice ``tile_shingles``
    shingles, and ``block_bytes`` is passed to ``CorpusBlocks``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 19
    block_bytes: int | None = None

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def _build_shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes, concatenated, and the row index of each hash."""
    shingle_sets = []
    for texts in iter_text_batches(block.texts):
        words = Words.split(texts, NON_BLANK)
        hashes = hash_ngrams(words.hashes, shingle_words)
        for start, stop in zip(words.first.tolist(), words.first[1:].tolist()):
            if stop - start < shingle_words:
                shingle_sets.append(
                    hash_ngrams(words.hashes[start:stop], shingle_words)[:1]
                )
            else:
                sorted_hashes = np.sort(hashes[start : stop - shingle_words + 1])
                shingle_sets.append(sorted_hashes[changes(sorted_hashes)])
    return np.concatenate(shingle_sets), np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )


def _build_document_profiles(
    block: Block,
    shared_hashes: pa.Table,
    counter: DocumentFrequencyCounter,
    config: JaccardJoin,
) -> pa.Table:
    """Return the size and digest of each document's shingle set.

    Documents that may have a link also get their shared shingles, rarest first, and their prefix hosts.
    """
    hashes, rows = _build_shingle_sets(block, config.shingle_words)
    num_docs, (numerator, denominator) = len(block.texts), config.ratio
    sizes = np.bincount(rows, minlength=num_docs)
    digests = [
        xxhash.xxh3_128_digest(shingles)
        for shingles in np.split(hashes, counts_to_offsets(sizes)[1:-1])
    ]

    shared_idx, shingle_stats = counter.look_up(shared_hashes, hashes)
    min_overlap = -(-sizes * numerator // denominator)
    prefix_sizes = np.bincount(rows[shared_idx], minlength=num_docs) - min_overlap + 1
    is_candidate = prefix_sizes[rows[shared_idx]] > 0
    shared_idx = shared_idx[is_candidate]
    shingle_stats = shingle_stats[is_candidate]
    frequency_order = np.lexsort((shingle_stats["documents"], rows[shared_idx]))
    tokens = hashes[shared_idx[frequency_order]]
    rows = rows[shared_idx]
    hosts = shingle_stats["holder"][frequency_order]
    offsets = counts_to_offsets(np.bincount(rows, minlength=num_docs))
    in_prefix = np.arange(len(rows)) - offsets[rows] < prefix_sizes[rows]
    return pa.table(
        {
            "rank": block.ranks,
            "text_hash": pc.struct_field(block.rest, "text_hash"),
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.view(np.int64)
            ),
            "hosts": group_into_lists(hosts[in_prefix], rows[in_prefix], num_docs),
        }
    )


def _complement_dense_postings(
    tokens: np.ndarray, member_ids: np.ndarray, num_members: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each long posting list that contains most members with its complement.

    This preserves the size of the symmetric difference between any two members, and keeps posting
    lists short when there are thousands of near duplicates.
    """
    is_dense = np.bincount(tokens) > max(num_members // 2, 16)
    dense_tokens = np.flatnonzero(is_dense)
    in_dense_list = is_dense[tokens]
    is_absent = np.ones((len(dense_tokens), num_members), dtype=bool)
    is_absent[
        np.searchsorted(dense_tokens, tokens[in_dense_list]), member_ids[in_dense_list]
    ] = False
    absent_token_idx, absent_member_ids = np.nonzero(is_absent)
    return np.concatenate(
        [tokens[~in_dense_list], dense_tokens[absent_token_idx]]
    ), np.concatenate([member_ids[~in_dense_list], absent_member_ids])


def _find_similar_pairs(
    tokens: np.ndarray,
    member_ids: np.ndarray,
    sizes: np.ndarray,
    ratio: tuple[int, int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (member, matching members), reporting each pair once.

    With threshold a/b, a pair's overlap must be at least the sum of its ``demand`` values divided by 2(a + b).
    """
    num_members = len(sizes)
    unindexed_counts = sizes - np.bincount(member_ids, minlength=num_members)
    tokens, member_ids = _complement_dense_postings(tokens, member_ids, num_members)
    indexed_counts = np.bincount(member_ids, minlength=num_members)
    demands = demand(indexed_counts + unindexed_counts, sizes, ratio)
    scale = 2 * sum(ratio)
    demand_order = np.argsort(demands, kind="stable")
    demands = demands[demand_order]
    index = InvertedIndex(tokens, np.argsort(demand_order)[member_ids], num_members)
    tokens_by_member = np.split(
        tokens[np.argsort(member_ids, kind="stable")],
        counts_to_offsets(indexed_counts)[1:-1],
    )

    for position, member in enumerate(demand_order[:-1].tolist()):
        member_demand = demands[position]
        start = max(demands.searchsorted(-member_demand, side="right"), position + 1)
        stop = demands.searchsorted(
            scale * indexed_counts[member] - member_demand, side="right"
        )
        matches = np.arange(position + 1, start)
        if start < stop:
            candidates, overlaps = index.search(
                tokens_by_member[member],
                int(-(-(member_demand + demands[start]) // scale)),
                start,
                stop,
            )
            matches = np.append(
                matches,
                candidates[scale * overlaps >= member_demand + demands[candidates]],
            )
        if len(matches):
            yield member, demand_order[matches]


def _filter_pairs_owned_by_host(
    index: InvertedIndex, prefix: np.ndarray, is_local: np.ndarray, pending: np.ndarray
) -> np.ndarray:
    """Return the ``pending`` matches whose rarest shared shingle belongs to this host.

    A link is counted only at that host, which avoids double counting.
    """
    owned_matches = [np.empty(0, np.int64)]
    remaining = np.count_nonzero(pending)
    for token, token_is_local in zip(prefix, is_local):
        if not remaining:
            break
        postings = index.holders(token)
        matches = postings[pending[postings]]
        pending[matches], remaining = False, remaining - len(matches)
        if token_is_local:
            owned_matches.append(matches)
    return np.concatenate(owned_matches)


def _search_tile(tile: pa.Table, ratio: tuple[int, int]) -> pa.Table:
    """Return each linked member's local component root (the smallest node) and linked document count.

    Links within a dense cluster (``huddle``) are already counted, and links within one side are counted
    in that side's diagonal tile.
    """
    tile = tile.take(
        pc.sort_indices(
            tile.flatten(), [("node.rank", "ascending"), ("node.digest", "ascending")]
        )
    )
    num_members = len(tile)
    host = tile["host"][0].as_py()
    is_diagonal = tile["low"][0] == tile["high"][0]
    copies, sides, sizes = (
        tile[name].to_numpy() for name in ("copies", "side", "n_shingles")
    )
    cluster_ids = pc.coalesce(
        tile["huddle"], pa.array(-1 - np.arange(num_members))
    ).to_numpy()
    offsets = counts_to_offsets(pc.list_value_length(tile["tokens"]).to_numpy())
    tokens = np.unique(pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True)[
        1
    ]
    member_ids = np.repeat(np.arange(num_members), np.diff(offsets))
    index = InvertedIndex(tokens, member_ids, num_members)
    hosts = tile["hosts"].to_numpy()

    roots = np.arange(num_members)
    link_counts = np.zeros(num_members, np.int64)
    for member, matches in _find_similar_pairs(tokens, member_ids, sizes, ratio):
        if (roots[matches] != roots[member]).any():
            roots_to_merge = np.append(roots[matches], roots[member])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        pending = np.zeros(num_members, dtype=bool)
        belongs_to_tile = is_diagonal or sides[matches] != sides[member]
        pending[matches] = belongs_to_tile & (
            cluster_ids[matches] != cluster_ids[member]
        )
        owned_matches = _filter_pairs_owned_by_host(
            index, tokens[offsets[member] :], hosts[member] == host, pending
        )
        link_counts[member] += copies[owned_matches].sum()
        link_counts[owned_matches] += copies[member]
    results = pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    )
    return results.filter((link_counts > 0) | (roots != np.arange(num_members)))


def _compute_groups(
    docs: DataFrame, config: JaccardJoin, count_links: bool
) -> DataFrame:
    blocks = CorpusBlocks(
        docs.select("doc_id", "text", *document_key_columns()), config.block_bytes
    )
    counter = blocks.census
    shared_hashes = blocks.shared_hashes(
        lambda block: _build_shingle_sets(block, config.shingle_words)
    )
    profiles = materialize(
        blocks.visit(
            shared_hashes,
            lambda block, block_hashes: _build_document_profiles(
                block, block_hashes, counter, config
            ),
            _PROFILES,
        )
    )

    candidates = profiles.filter(F.size("hosts") > 0)
    members = candidates.groupBy("digest").agg(
        F.struct(F.min("rank").alias("rank"), "digest").cast(NODE_TYPE).alias("node"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_shingles", "tokens", "hosts")),
    )
    host_assignments = materialize(explode_host_assignments(candidates))
    dense_clusters = find_dense_clusters(
        members,
        host_assignments,
        config.ratio,
        config.tile_shingles,
        all_linked=count_links,
    )
    by_tile = tiles(
        members,
        assign_host_partitions(host_assignments, dense_clusters, config.tile_shingles),
    ).groupBy("host", "low", "high")
    tile_results = by_tile.applyInArrow(
        lambda tile: _search_tile(tile, config.ratio), _FINDINGS
    )
    edges = materialize(
        tile_results.unionByName(summarize_cluster_links(dense_clusters))
    )

    member_components = (
        members.select("digest", "node", "copies")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges, "node", "root"), "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    doc_digests = profiles.select(*DOCUMENT_KEY, "n_shingles", "digest")
    root = F.coalesce("root", F.struct("rank", "digest"))
    groups = skew_aware_join(
        doc_digests, materialize(member_components), "digest", "left"
    ).select(
        *DOCUMENT_KEY,
        F.nullif("rank", F.lit(MAX_RANK)).alias("doc_id"),
        "n_shingles",
        F.nullif(root["rank"], F.lit(MAX_RANK)).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (root == F.struct("rank", "digest")).alias("is_representative"),
    )
    return groups if count_links else groups.drop("n_links")


def _materialize_groups(
    docs: DataFrame, config: JaccardJoin, count_links: bool
) -> DataFrame:
    with releasing_shuffles(docs.sparkSession):
        return materialize_result(lambda: _compute_groups(docs, config, count_links))


def group_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin(), count_links: bool = True
) -> DataFrame:
    """Link all similar documents and group them into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    group), ``n_links`` (the number of other rows it links to) and ``is_representative``. Disabling
    ``count_links`` omits ``n_links`` and speeds up very large, loosely connected groups; the groups are the same.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text
    with fewer words than a shingle forms a single shingle. Null or blank texts have no shingles and no
    links. Duplicate rows link to each other, and a group whose ids are all null has a null
    ``component_id``. Texts are never truncated, and empty input produces empty output.
    """
    return _materialize_groups(docs, config, count_links).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id from each ``group_near_duplicates`` group, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    representative_keys = (
        _materialize_groups(docs, config, count_links=False)
        .filter("is_representative")
        .select(*DOCUMENT_KEY)
    )
    return (
        keyed(docs)
        .join(representative_keys, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )
