import math
import random
from collections import Counter

import numpy as np
import pytest

from hearthbook.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from hearthbook.llm.piece_lattice import PieceTrie, iter_lattices
from hearthbook.llm.words import ALPHABETIC, Words
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import sorted_rows

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b" aba", b"bbb"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    texts = [b"a", b"abab", b"bbbba", b"ababababab", b"ba"]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    words = Words.split(texts, ALPHABETIC)
    [(order, lattice)] = iter_lattices(
        PieceTrie(PIECES), words.data, words.starts, words.ends - words.starts
    )
    paths_by_word = [
        list(enumerate_segmentations(b" " + texts[index])) for index in order
    ]
    likelihoods = np.array(
        [
            sum(piece_probs[path].prod(axis=0) for path in paths)
            for paths in paths_by_word
        ]
    )
    assert np.allclose(
        lattice.likelihoods(piece_probs), likelihoods, rtol=1e-12, atol=0
    )

    expected_counts = np.zeros(len(PIECES))
    for weight, (paths, likelihood) in enumerate(
        zip(paths_by_word, likelihoods[:, 0]), 1
    ):
        for path in paths:
            np.add.at(
                expected_counts, path, weight * piece_probs[path, 0].prod() / likelihood
            )
    assert np.allclose(
        lattice.expected_counts(piece_probs[:, 0], np.arange(1, 6)), expected_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 60, lang), lang)
        for lang in [*SYLLABLES, "en", "en"]
        for _ in range(30)
    ]
    rows += [(None, "xx"), ("unlabelled", None), ("", "en"), ("y" * 100_000, "en")]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )
    return train_language_model(docs_df, texts_per_language=40)


def test_identifies_held_out_texts_case_insensitively(spark, model):
    rng = random.Random(1)
    case_fns = [str.lower] * 25 + [str.upper] * 25
    rows = [
        (case_fn(random_text(rng, 8, lang)), lang)
        for lang in SYLLABLES
        for case_fn in case_fns
    ]
    docs_df = create_local_df(spark, rows, "text string, lang string")
    predictions = sorted_rows(identify_languages(docs_df, model), "lang", "lang_pred")
    assert model.languages == sorted(SYLLABLES) and all(
        lang == lang_pred for lang, lang_pred in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = f"{random_text(rng, 5000, 'de')} {random_text(rng, 20_000, 'fr')}"
    assert sorted_rows(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("fr",)]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [*edge_case_rows(random.Random(3)), (1, "123 ... 😀 —")]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    predictions = sorted_rows(result_df, "doc_id", "text", "lang_pred", "score")
    assert Counter(row[:2] for row in predictions) == Counter(rows)
    for _, text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        if has_letter:
            assert lang in SYLLABLES and 0.25 <= score <= 1 and math.isfinite(score)
        else:
            assert (lang, score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(
        create_local_df(spark, [], "text string, lang string")
    )
    result_df = identify_languages(documents(spark, [(1, "word")]), empty_model)
    assert sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)]


def test_filter_by_language_returns_matching_rows_unchanged(spark, model):
    rng = random.Random(4)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, random_text(rng, 20, "de")), (2, random_text(rng, 20)), (3, "42")],
        )
    )
    assert sorted_rows(filter_by_language(docs_df, model), "doc_id", "score") == [
        (1, "my score"),
        (2, "my score"),
    ]
    assert sorted_rows(filter_by_language(docs_df, model, ["de"]), "doc_id") == [(1,)]
