import random
from collections import Counter

import numpy as np
import pytest

from hearthbook.llm import toxicity
from hearthbook.llm.documents import sample_labelled_documents
from hearthbook.llm.factorization import FactorizationMachine
from hearthbook.llm.quality_neighbours import (
    score_quality,
    train_quality_model,
    predict_knn,
)
from hearthbook.llm.toxicity import score_toxicity, train_toxicity_model
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    edited,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import sorted_rows

CLASSIFIERS = [
    (train_toxicity_model, score_toxicity),
    (train_quality_model, score_quality),
]


def make_labelled_tables(spark, examples):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label, label) for doc_id, (_, label) in enumerate(examples)]
    return docs_df, create_local_df(
        spark, label_rows, "doc_id long, quality int, toxic int"
    )


def accuracy(spark, score_fn, model, examples):
    scores = dict(
        sorted_rows(
            score_fn(make_labelled_tables(spark, examples)[0], model), "doc_id", "score"
        )
    )
    return np.mean(
        [(scores[doc_id] >= 0.5) == label for doc_id, (_, label) in enumerate(examples)]
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 3)) / 2
    )
    active_features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[i] @ model.factors[j]
        for i in active_features
        for j in active_features
        if i < j
    )
    expected = 1 / (
        1 + np.exp(-0.3 - model.weights[active_features].sum() - interaction_sum)
    )
    assert model.probabilities(np.isin(np.arange(6), active_features)[None] * 1.0)[
        0
    ] == pytest.approx(expected)


def test_collinear_features_are_individually_predictive():
    labels = np.arange(1000) < 100
    model = FactorizationMachine.fit(
        np.repeat(np.arange(1000)[:, None] < 95, 10, axis=1), labels, rank=4
    )
    assert (
        model.probabilities(np.eye(10)).min()
        > 0.3
        > model.probabilities(np.zeros((1, 10)))[0]
    )


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # Synthetic XOR pattern: each word is toxic with one of two fictional groups and harmless with the other.
    def make_examples(rng, count):
        index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
        insults, groups = ["zog", "blik"], ["qux", "vop"]
        return [
            (
                f"{insults[word]} {random_text(rng, 20)} {groups[group]}",
                int(word == group),
            )
            for word, group in index_pairs
        ]

    training = make_labelled_tables(spark, make_examples(random.Random(1), 600))
    held_out = make_examples(random.Random(2), 300)
    assert (
        accuracy(spark, score_toxicity, train_toxicity_model(*training), held_out)
        > 0.98
    )
    assert (
        accuracy(
            spark, score_toxicity, train_toxicity_model(*training, rank=0), held_out
        )
        < 0.8
    )


def test_learns_rare_word_interaction_in_large_vocabulary(spark):
    # Synthetic data. "zog" and "qux" each occur in 1.5% of the texts, less often than 3,000 other words, and neither
    # changes the marginal toxicity rate of 1 in 7. Texts with both are always toxic; texts with only one never are.
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]

    def make_examples(*specs):
        return [
            (" ".join([*rng.sample(vocabulary, 80), suffix]), label)
            for suffix, label, count in specs
            for _ in range(count)
        ]

    training = make_examples(
        ("zog qux", 1, 18),
        ("zog", 0, 108),
        ("qux", 0, 108),
        ("", 1, 1182),
        ("", 0, 6984),
    )
    held_out = make_examples(
        ("zog qux", 1, 20), ("zog", 0, 20), ("qux", 0, 20), ("", 0, 20)
    )
    assert (
        accuracy(
            spark,
            score_toxicity,
            train_toxicity_model(*make_labelled_tables(spark, training)),
            held_out,
        )
        == 1
    )


def test_pruned_pair_search_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    vocabulary = np.array([f"w{i}" for i in range(1500)])
    has_term = rng.random((2000, len(vocabulary))) < np.geomspace(
        0.15, 0.008, len(vocabulary)
    )
    labels = (rng.random(len(has_term)) < 0.1) * 1
    for pair_index in range(20):
        row_slice = slice(20 * pair_index, 20 * pair_index + 4 + pair_index // 2)
        has_term[row_slice, rng.choice(len(vocabulary), 2)], labels[row_slice] = True, 1
    rows = [
        (doc_id, int(labels[doc_id]), " ".join(vocabulary[mask]))
        for doc_id, mask in enumerate(has_term)
    ]
    search = toxicity._TermSearch(
        create_local_df(spark, rows, "doc_id long, label int, text string")
    )

    features = has_term * 1.0
    doc_freqs = has_term.sum(axis=0)
    pair_counts = features.T @ features
    toxic_counts = (features.T * labels) @ features
    num_comparisons = (doc_freqs >= doc_freqs[:, None]).sum(axis=1) * (
        1 + np.log(len(vocabulary))
    )
    is_significant = toxicity._is_significant(
        pair_counts,
        toxic_counts,
        pair_counts * 0.1,
        np.outer(num_comparisons, num_comparisons) / 2,
    )
    np.fill_diagonal(is_significant, False)
    expected, _ = toxicity._terms(
        [" ".join(vocabulary[is_significant.any(axis=0)]).encode()]
    )
    assert len(expected) > 10 and search.in_pairs(
        np.full(len(labels), 0.1)
    ).tolist() == sorted(expected)


def test_detects_single_insult_in_long_text_without_bias_from_near_duplicates(spark):
    rng = random.Random(3)
    duplicate_text = f"{' '.join(f'rare{i}' for i in range(150))}"
    # "Zogly" and its variants are a synthetic insult.
    training = [
        (f"{random_text(rng, 40)} zogly{words(rng, 1)[0]}", 1) for _ in range(60)
    ]
    training += [(random_text(rng, 40), 0) for _ in range(400)]
    training += [(f"{edited(rng, duplicate_text, 1)} zoglyer", 1) for _ in range(200)]
    held_out = [
        (f"{random_text(rng, 30_000)} ZOGLYISH!", 1),
        (random_text(rng, 30_000), 0),
        (duplicate_text, 0),
    ]
    assert (
        accuracy(
            spark,
            score_toxicity,
            train_toxicity_model(*make_labelled_tables(spark, training)),
            held_out,
        )
        == 1
    )


def test_deduplication_removes_only_near_duplicates_with_same_label(spark):
    rng = random.Random(10)
    shared_passage = random_text(rng, 40)
    duplicate_text = random_text(rng, 200)
    distinct_rows = [
        (doc_id, 1, f"{shared_passage} {random_text(rng, 40)}") for doc_id in range(30)
    ]
    duplicate_rows = [
        (30, 1, duplicate_text),
        (31, 1, duplicate_text),
        (32, 1, f"{duplicate_text} again"),
        (33, 0, duplicate_text),
    ]
    sample_df = create_local_df(
        spark, distinct_rows + duplicate_rows, "doc_id long, label int, text string"
    )
    assert sorted(
        row["doc_id"] for row in toxicity._deduplicate_examples(sample_df).collect()
    ) == [*range(31), 33]


def test_blockwise_knn_matches_full_sort():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3700, 5))
    queries, examples = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [700]
    )
    labels = rng.integers(0, 2, len(examples)) * 1.0
    similarities = queries @ examples.T
    nearest = np.argsort(-similarities, axis=1)[:, :7]
    weights = np.take_along_axis(similarities, nearest, axis=1)
    expected = (weights * labels[nearest]).sum(axis=1) / weights.sum(axis=1)
    assert np.allclose(predict_knn(queries, examples, labels, 7), expected)


def test_knn_includes_ties_and_ignores_dissimilar_neighbours():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]])
    labels = np.array([1.0, 0, 0, 1])
    assert predict_knn(
        np.array([[1.0, 0], [-1, 0]]), examples, labels, 1
    ) == pytest.approx([1 / 3, 1 / 2])


def test_quality_model_detects_held_out_low_quality_text(spark):
    # Synthetic low-quality text: all caps, symbol noise and repetition.
    def make_examples(rng, count):
        corruptions = [
            str.upper,
            lambda text: text.replace(" ", " ~~ "),
            lambda text: f"{text[:30]} " * 20,
        ]
        texts = [
            random_text(rng, rng.randint(30, 200), rng.choice(["en", "de"]))
            for _ in range(count)
        ]
        return [
            (text, 1) if rng.random() < 0.7 else (rng.choice(corruptions)(text), 0)
            for text in texts
        ]

    model = train_quality_model(
        *make_labelled_tables(spark, make_examples(random.Random(5), 500)),
        max_examples=400,
    )
    assert len(model.labels) == 400
    assert (
        accuracy(spark, score_quality, model, make_examples(random.Random(6), 300))
        > 0.98
    )


def test_sample_has_one_row_per_document_with_valid_label(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, mark int")
    assert sorted_rows(sample_labelled_documents(docs_df, labels_df, "mark", 10)) == [
        (1, 1, "a"),
        (2, 0, None),
    ]


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_training_and_scoring_handle_edge_case_rows(spark, train, score):
    rows = edge_case_rows(random.Random(7))
    docs_df = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        (doc_id, *[[0, 1, None][i % 3]] * 2) for i, (doc_id, _) in enumerate(rows)
    ]
    model = train(
        docs_df,
        with_conflicting_columns(
            create_local_df(spark, label_rows, "doc_id long, quality int, toxic int")
        ),
    )
    scored_rows = sorted_rows(score(docs_df, model), "doc_id", "text", "score")
    assert Counter(row[:2] for row in scored_rows) == Counter(rows) and all(
        0 <= row[2] <= 1 for row in scored_rows
    )
    assert len({(text or "", value) for _, text, value in scored_rows}) == len(
        {text or "" for _, text in rows}
    )
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("train", "score", "expected"), [(*CLASSIFIERS[0], 0.0), (*CLASSIFIERS[1], 0.5)]
)
def test_empty_training_set_yields_default_score(spark, train, score, expected):
    assert sorted_rows(
        score(
            documents(spark, [(1, "words")]), train(*make_labelled_tables(spark, []))
        ),
        "score",
    ) == [(expected,)]
