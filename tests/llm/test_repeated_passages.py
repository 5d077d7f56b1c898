import os
import random
from itertools import groupby
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import suffix_runs
from hearthbook.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from hearthbook.llm.suffix_runs import front_code, merge_runs, read_run
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sorted_rows


def brute_force(rows, window):
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    results = []
    for doc_id, rank, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"\1" * window
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return sorted(results, key=repr)


def assert_matches_brute_force(spark, rows, window=50, block_bytes=None):
    result_df = find_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window, block_bytes
    )
    assert sorted(sorted_rows(result_df), key=repr) == brute_force(rows, window)


def front_coding_round_trip(strings):
    lengths = np.array([len(string) for string in strings])
    matrix = np.array(
        [list(string.ljust(max(lengths), b"\0")) for string in strings], dtype=np.uint8
    )
    prefix_lengths, suffixes = front_code(matrix, lengths)
    return read_run(prefix_lengths, lengths, suffixes.tobytes())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes), min_size=1
        ).map(sorted)
    )
)
def test_loser_tree_merge_sorts_and_reports_common_prefix_lengths(runs):
    run_indices, prefix_lengths = merge_runs(
        [front_coding_round_trip(run) for run in runs]
    )
    iterators = [iter(run) for run in runs]
    merged = [next(iterators[run_index]) for run_index in run_indices]
    assert merged == sorted(string for run in runs for string in run)
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_merge_skips_known_common_prefix_when_comparing():
    runs = [
        [b"p" * 40 + bytes([value]) for value in range(start, 200, 4)]
        for start in range(4)
    ]
    with mock.patch.object(
        suffix_runs, "_play", wraps=suffix_runs._play
    ) as compare_spy:
        merge_runs([front_coding_round_trip(run) for run in runs])
    skipped_lengths = [call.args[2] for call in compare_spy.call_args_list]
    assert skipped_lengths[:3] == [0, 0, 0] and set(skipped_lengths[3:]) == {40}


def test_removes_50_byte_repeat_but_keeps_49_byte_repeat(spark):
    passage = random_text(random.Random(1), 30)[:50]
    rows = [
        (2, f"<{passage}>"),
        (1, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    actual = sorted_rows(
        find_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    )
    assert actual == [(1, 0), (2, 50), (3, 0), (4, 0), (5, 0)]


@pytest.mark.parametrize("block_bytes", [None, 6000])
def test_duplicates_near_duplicates_and_boilerplate_match_brute_force(
    spark, block_bytes
):
    rng = random.Random(2)
    originals = [
        random_text(rng, 120, rng.choice(["en", "fr", "ru"])) for _ in range(15)
    ]
    boilerplate = random_text(rng, 12)
    texts = [edited(rng, rng.choice(originals), rng.randint(0, 8)) for _ in range(50)]
    texts += [
        f"{random_text(rng, 10)}\n{boilerplate}\n{random_text(rng, 10)}"
        for _ in range(80)
    ]
    texts += ["la " * 90, "la " * 40, "a" * 300] * 2
    assert_matches_brute_force(
        spark,
        list(zip(rng.sample(range(1000), len(texts)), texts)),
        block_bytes=block_bytes,
    )


@pytest.mark.parametrize(("window", "block_bytes"), [(2, None), (13, 4000), (20, None)])
def test_binary_alphabet_with_many_partial_matches(spark, window, block_bytes):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 400))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, block_bytes)


def test_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(
        spark, [*edge_case_rows(random.Random(3)), (1, "x" * 60)]
    )
    assert_matches_brute_force(spark, [(1, None), (2, "")])
    assert_matches_brute_force(spark, [])


def test_removal_preserves_columns_and_utf8_boundaries_and_drops_emptied_documents(
    spark,
):
    passage = random_text(random.Random(4), 20)
    rows = [
        (1, f"é{passage}é"),
        (2, f"Start ɩ{passage}è end"),
        (3, f" {passage}\n"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (1, rows[0][1], "my rest"),
        (2, "Start  end", "my rest"),
        (4, "", "my rest"),
    ]
    assert sorted_rows(cleaned_df, "doc_id", "text", "rest") == expected


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(spark, [(1, "a" * 60), (2, "a" * 60)]).write.parquet(
        str(tmp_path / "docs")
    )
    plan = get_executed_plan(
        find_repeated_passages(
            spark.read.parquet(str(tmp_path / "docs")), block_bytes=64
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
