import random
import re
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import crowds, near_duplicates
from hearthbook.llm.components import connected_components
from hearthbook.llm.divide_skip import InvertedIndex
from hearthbook.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    group_near_duplicates,
)
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows, broadcast_joins_disabled


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, config):
    shingle_sets = [shingles(text, config.shingle_words) for _, text in rows]
    threshold = Fraction(str(config.threshold))
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        results.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return Counter(results)


def assert_matches_brute_force(spark, rows, config=JaccardJoin()):
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), config
    )
    assert Counter(
        sorted_rows(groups_df, "doc_id", "n_shingles", "component_id", "n_links")
    ) == brute_force(rows, config)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 19), min_size=1), min_size=1),
    st.integers(1, 8),
    st.integers(0, 9),
)
def test_divide_skip_matches_naive_counts(posting_lists, threshold, min_id):
    postings = np.array(
        [
            (token, doc_id)
            for token, doc_ids in enumerate(posting_lists)
            for doc_id in doc_ids
        ]
    )
    matched_ids, counts = InvertedIndex(*postings.T, 20).search(
        np.arange(len(posting_lists)), threshold, min_id, 18
    )
    naive_counts = Counter(doc_id for doc_id in postings[:, 1] if min_id <= doc_id < 18)
    assert dict(zip(matched_ids, counts)) == {
        doc_id: count for doc_id, count in naive_counts.items() if count >= threshold
    }


def test_divide_skip_with_enough_posting_lists_to_trigger_heap_skipping():
    incidence_matrix = np.random.default_rng(0).random((400, 300)) < np.linspace(
        0.01, 0.9, 300
    )
    matched_ids, counts = InvertedIndex(*np.nonzero(incidence_matrix), 300).search(
        np.arange(400), 250, 0, 300
    )
    assert list(matched_ids) == list(
        np.flatnonzero(incidence_matrix.sum(axis=0) >= 250)
    )
    assert list(counts) == list(incidence_matrix.sum(axis=0)[matched_ids])


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), "a", "b"
    )
    assert dict(sorted_rows(components_df)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 130), 200], 100)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{index}" for index in range(104)]
    other_words = [f"v{index}" for index in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:83])),
    ]
    rows += [
        (5, "Two words"),
        (6, "two\tWORDS "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
    ]
    groups = sorted_rows(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert groups[:4] == [(1, 100, 1), (2, 80, 1), (3, 100, 3), (4, 79, 4)]
    assert groups[4:] == [(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)]


def generate_duplicate_clusters(rng):
    """Generate a large near-duplicate cluster, many exact duplicates, small clusters and a chain with dissimilar ends."""
    cluster_text = random_text(rng, 150)
    duplicated_text = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    originals = [random_text(rng, rng.randint(8, 200)) for _ in range(20)]
    texts = (
        [edited(rng, cluster_text, rng.randint(0, 6)) for _ in range(150)]
        + [duplicated_text] * 60
        + chain
    )
    texts += [
        edited(rng, rng.choice([*originals, duplicated_text]), rng.randint(0, 3))
        for _ in range(80)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_duplicate_clusters_match_brute_force(spark):
    assert_matches_brute_force(spark, generate_duplicate_clusters(random.Random(1)))


def test_small_tiles_and_blocks_without_broadcast_joins_match_brute_force(spark):
    config = JaccardJoin(tile_shingles=8000, block_bytes=30_000)
    with broadcast_joins_disabled(spark):
        assert_matches_brute_force(
            spark, generate_duplicate_clusters(random.Random(2)), config
        )


def test_disabling_link_counts_does_not_change_groups(spark):
    rows = generate_duplicate_clusters(random.Random(7))
    config = JaccardJoin(tile_shingles=8000)
    groups_df = group_near_duplicates(documents(spark, rows), config, count_links=False)
    assert set(sorted_rows(groups_df, "doc_id", "n_shingles", "component_id")) == {
        row[:3] for row in brute_force(rows, config)
    }


def test_dense_cluster_members_are_compared_only_with_outliers(spark):
    rng = random.Random(8)
    original = random_text(rng, 200)
    rows = [
        (doc_id, edited(rng, original, 1 if doc_id % 100 else 4))
        for doc_id in range(400)
    ]
    comparison_counts = []

    def tiles_spy(members, assignments_df):
        comparison_counts.extend(
            sorted_rows(assignments_df.filter("huddle IS NOT NULL"), "faces")
        )
        return crowds.tiles(members, assignments_df)

    with mock.patch.object(near_duplicates, "tiles", tiles_spy):
        assert_matches_brute_force(spark, rows, JaccardJoin(tile_shingles=8000))
    assert len(comparison_counts) > 200 and set(comparison_counts) == {(1,)}


def test_custom_shingle_size_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 25))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, JaccardJoin(shingle_words=2, threshold=0.6))


def test_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(spark, edge_case_rows(random.Random(4)))
    assert_matches_brute_force(spark, [])


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = (random_text(random.Random(seed), 100) for seed in (5, 6))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, other_text),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, other_text),
    ]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
