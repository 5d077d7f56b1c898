import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hearthbook.llm.quality_rules import RiskControl, apply_quality_rules, binomial_tail
from hearthbook.llm.text_signals import compute_text_signals
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support import get_executed_plan, sorted_rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_docs_and_labels(spark, rows):
    docs_df = create_local_df(
        spark, [row[:3] for row in rows], "doc_id long, text string, lang string"
    )
    labels_df = create_local_df(
        spark, [(row[0], row[3]) for row in rows], "doc_id long, quality int"
    )
    return with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)


def test_signals_match_reference_counts_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "ab ",
        "\n",
        "\r\n",
        "\t",
        "#|",
        "😀 ",
        "\xa0",
        "\x85",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 80))))
        for doc_id in range(300)
    ] + edge_case_rows(rng)
    signals_df = compute_text_signals(
        with_conflicting_columns(documents(spark, rows)).repartition(2), "doc_id"
    )
    expected = Counter((doc_id, *expected_counts(text or "")) for doc_id, text in rows)
    assert Counter(sorted_rows(signals_df, "doc_id", *COUNT_COLUMNS)) == expected
    plan = get_executed_plan(signals_df)
    assert "Python" not in plan and plan.count("regexp_extract_all") == 1


def test_binomial_tail_matches_exact_probability(spark):
    cases = [(0, 59), (3, 100), (40, 1000), (900, 20_000)]
    probability = Fraction(1, 20)
    tails_df = create_local_df(spark, cases, "k long, n long").select(
        "k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    for errors, trials, tail in sorted_rows(tails_df):
        expected = (
            sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1))
            * probability**trials
        )
        assert tail == pytest.approx(float(expected), rel=1e-9)


def test_each_stratum_gets_strictest_cutoff_supported_by_its_labels(spark):
    def make_text(symbol_count):
        return " ".join(f"w{index:03d}" for index in range(100)) + "#" * symbol_count

    # Bad texts have at least 15 symbols. Good texts have up to 5, or up to 22 in the small "code" stratum.
    rng = random.Random(1)
    strata = {
        "en": (1000, 300, 5),
        None: (300, 50, 5),
        "code": (200, 50, 22),
        "rare": (20, 20, 5),
    }
    examples = [
        (make_text(rng.randint(0, max_symbols)), lang, 1)
        for lang, (n_good, _, max_symbols) in strata.items()
        for _ in range(n_good)
    ]
    examples += [
        (make_text(rng.randint(30, 90)), lang, 0)
        for lang, (_, n_bad, _) in strata.items()
        for _ in range(n_bad)
    ]
    examples += [(make_text(rng.randint(15, 22)), "en", 0) for _ in range(9000)]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    result_df = apply_quality_rules(
        *make_docs_and_labels(spark, rows),
        control=RiskControl(rules={"signs": "n_symbols"}),
    )

    cutoffs = {}
    rejected = Counter()
    totals = Counter(example[1:] for example in examples)
    for doc_id, cutoff, is_kept in sorted_rows(
        result_df.select("doc_id", F.col("cutoffs")["signs"], "kept")
    ):
        cutoffs[examples[doc_id][1]] = cutoff
        rejected[examples[doc_id][1:]] += not is_kept
    assert (
        cutoffs["rare"] is None
        and cutoffs["en"] == cutoffs[None] < 15 < cutoffs["code"]
    )
    assert (
        all(rejected[lang, 1] <= 0.05 * totals[lang, 1] for lang in strata)
        and rejected["rare", 0] == 0
    )
    assert all(rejected[lang, 0] == totals[lang, 0] for lang in ("en", None, "code"))


def test_base_rules_on_boundary_values_and_edge_case_rows(spark):
    def make_text_with_repeat(word_count):
        return "a b c d e a b c d e " + " ".join(
            f"w{index}" for index in range(word_count - 10)
        )

    boundary_rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, make_text_with_repeat(49)),
        (4, make_text_with_repeat(50)),
    ]
    rows = [
        (*row, None, [0, 1, None][index % 3])
        for index, row in enumerate(boundary_rows + edge_case_rows(random.Random(2)))
    ]
    results = sorted_rows(
        apply_quality_rules(*make_docs_and_labels(spark, rows)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert len(results) == len(rows) and all(
        failed != is_kept for _, failed, is_kept in results
    )
    failures = [
        failed for doc_id, failed, _ in results if doc_id in (1, 2, 3, 4, 9001, 9002)
    ]
    assert failures == [True, False, True, False, True, True]


def test_empty_input(spark):
    assert apply_quality_rules(*make_docs_and_labels(spark, [])).isEmpty()
