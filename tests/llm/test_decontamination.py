import random
import re

import pytest

from hearthbook.llm.decontamination import (
    WindowMatch,
    drop_contaminated,
    find_contamination,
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


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sorted(results, key=repr)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def assert_matches_brute_force(spark, rows, items, config=WindowMatch()):
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        config,
    )
    assert sorted(sorted_rows(result_df.drop("spans")), key=repr) == brute_force(
        rows, items, config.window_words
    )


def test_finds_full_partial_and_edited_items_among_edge_case_rows(spark):
    rng = random.Random(0)
    items = [
        (item_id, random_text(rng, length))
        for item_id, length in enumerate([1, 2, 3, 4, 5, 9, 10, 11, 40, 40, 300])
    ]
    texts = [text for _, text in items] + [
        items[8][1].upper().replace(" ", " -\n"),
        f"{items[9][1]} " * 3,
    ]
    texts += [
        f"{random_text(rng, 9)} {edited(rng, rng.choice(items[5:])[1], rng.randint(0, 3))} {random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [
        " ".join(items[10][1].split()[start:end])
        for start, end in ((0, 9), (9, 18), (5, 15), (291, 300))
    ]
    items += [
        (20, None),
        (21, " ?! "),
        (22, items[8][1]),
        items[9],
        (None, texts[20]),
        (23, "la " * 12),
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(rng),
        (500, "la " * 30),
        (500, "la " * 30),
        (None, items[8][1]),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_high_frequency_shingles_with_broadcast_joins_disabled(spark):
    rng = random.Random(1)
    items, rows = (
        [(n, " ".join(rng.choices("abc", k=rng.randint(3, 14)))) for n in range(count)]
        for count in (15, 200)
    )
    with broadcast_joins_disabled(spark):
        assert_matches_brute_force(
            spark, rows, items, WindowMatch(window_words=6, shingle_words=2)
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_drops_contaminated_rows_within_max_substitutions(spark):
    item = "a b c d e f g h i j"
    rows = [
        (doc_id, item.replace(word, "x")) for doc_id, word in enumerate(item.split())
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, (20, "a x c d e f g h x j"), (21, None), (None, "clean")]
        )
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, item)]), WindowMatch(max_substitutions=1)
    )
    assert clean_df.columns == docs_df.columns and sorted_rows(clean_df, "doc_id") == [
        (20,),
        (21,),
        (None,),
    ]
