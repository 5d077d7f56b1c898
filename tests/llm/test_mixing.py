import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearthbook.llm.mixing import Mixture, build_mix_report, mix_sources
from hearthbook.llm.splitting_tree import allocate_shard_quotas, sample_hypergeometric
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import edge_case_rows, random_text, with_conflicting_columns
from tests.support import sorted_rows, broadcast_joins_disabled


def make_docs_with_source(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_capped_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], _ = 3 * source_sizes[source], weights.pop(source)


def test_samples_follow_hypergeometric_distribution(spark):
    def build_sample_col(*params):
        return sample_hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )

    observed_counts = Counter(
        value
        for (value,) in sorted_rows(
            spark.range(20_000).select(build_sample_col(20, 7, 15))
        )
    )
    for value in range(8):
        probability = (
            math.comb(7, value) * math.comb(13, 15 - value) / math.comb(20, 15)
        )
        assert observed_counts[value] / 20_000 == pytest.approx(probability, abs=0.01)
    large_sample_col = build_sample_col(10**6, 200_000, 500_000)
    mean, stddev = (
        spark.range(400)
        .select(large_sample_col.alias("value"))
        .agg(F.avg("value"), F.stddev("value"))
        .first()
    )
    assert mean == pytest.approx(100_000, abs=40) and stddev == pytest.approx(
        200, rel=0.15
    )


def test_quota_allocation_fills_every_shard_and_assigns_each_draw_once(spark):
    quotas = {"a": 1000, "b": 497, "c": 1, "d": 0}
    allocations = sorted_rows(
        allocate_shard_quotas(
            create_local_df(spark, quotas.items(), "source string, quota long"), 5
        )
    )
    shard_sizes = Counter()
    draws_by_source = defaultdict(list)
    for shard, source, first_draw, count in allocations:
        shard_sizes[shard] += count
        draws_by_source[source] += range(first_draw, first_draw + count)
    assert shard_sizes == dict.fromkeys(range(299), 5) | {299: 3}
    assert all(
        sorted(draws_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert {count for _, source, _, count in allocations if source == "a"} == {
        1,
        2,
        3,
        4,
        5,
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    doc_counts = {"B": 300, "a": 60, "a10": 4, "a2": 50, "￿": 20, "😀": 40, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ] + [(-1, "", "b")]


def test_report_meets_redistributed_targets_and_matches_mixed_output(spark, rows):
    config = Mixture(block_words=100, blocks_per_shard=20)
    source_sizes = Counter()
    sampled_words = Counter()
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    targets = expected_capped_targets(source_sizes)
    report_rows = sorted_rows(
        build_mix_report(make_docs_with_source(spark, rows), config)
    )
    for doc_id, size, source_size, target, words, _ in report_rows:
        assert (source_size, target) == pytest.approx(
            (source_sizes[source_by_doc[doc_id]], targets[source_by_doc[doc_id]])
        )
        assert words in (0, size, 2 * size, 3 * size)
        sampled_words[source_by_doc[doc_id]] += words
    assert (
        len(report_rows) == len(rows)
        and sampled_words["a10"] == 3 * source_sizes["a10"]
    )
    assert all(
        abs(sampled_words[source] - target) <= 30 for source, target in targets.items()
    )

    with broadcast_joins_disabled(spark):
        reordered_df = make_docs_with_source(spark, rows[::-1]).repartition(3)
        mixed_rows = sorted_rows(
            mix_sources(reordered_df, config), "doc_id", "shard", "position", "rank"
        )
    assert Counter(row[:2] for row in mixed_rows) == Counter(
        (row[0], shard) for row in report_rows for shard in row[-1]
    )
    for shard, count in Counter(row[1] for row in mixed_rows).items():
        assert sorted(
            position for _, row_shard, position, _ in mixed_rows if row_shard == shard
        ) == list(range(count))
    assert {row[3] for row in mixed_rows} == {"my rank"}


@pytest.mark.parametrize("budget", [0.5, 2.5])
def test_sampling_compensates_for_long_document_at_target_boundary(spark, budget):
    doc_sizes = range(10, 410, 10)
    rows = [
        (1000 * source + size, "word " * size, f"s{source}")
        for source in range(20)
        for size in doc_sizes
    ]
    report_df = build_mix_report(
        make_docs_with_source(spark, rows), Mixture([1], budget)
    )
    sampled_words = Counter()
    for doc_id, size, words in sorted_rows(report_df, "doc_id", "size", "taken"):
        assert words / size in (budget - 0.5, budget + 0.5)
        sampled_words[doc_id // 1000] += words
    assert (
        max(abs(words - budget * sum(doc_sizes)) for words in sampled_words.values())
        <= max(doc_sizes) / 8
    )


def test_explicit_weights_exclude_unlisted_sources(spark, rows):
    report_df = build_mix_report(
        make_docs_with_source(spark, rows), Mixture({"B": 3, None: 1}, budget=0.1)
    )
    total_words = sum(count_words(text) for _, text, _ in rows)
    assert sorted(
        {target for (target,) in sorted_rows(report_df, "target")}
    ) == pytest.approx([0, total_words / 40, 3 * total_words / 40])


def test_single_source_samples_each_nonempty_edge_case_row_once(spark):
    rows = [(*row, None) for row in edge_case_rows(random.Random(1))]
    mixed_rows = sorted_rows(
        mix_sources(make_docs_with_source(spark, rows)), "doc_id", "text", "source"
    )
    assert Counter(mixed_rows) == Counter(row for row in rows if count_words(row[1]))


def test_empty_input_and_null_text(spark):
    assert mix_sources(make_docs_with_source(spark, [])).isEmpty()
    assert sorted_rows(
        build_mix_report(make_docs_with_source(spark, [(1, None, None)]))
    ) == [(1, 0, 0, 0.0, 0, [])]
