"""Tests for the machine learning jobs. The texts and loan decisions generated here are synthetic."""

import random

import numpy as np
import pytest

from hearthbook.operators.category_model import SMOOTHING
from hearthbook.plans import learning
from hearthbook.plans.shared_sql import CURRENT_DOCUMENTS, LOANS_WITH_APPLICANTS
from hearthbook.sources import catalog
from tests.builders import applicant, loan, question, revision
from tests.support import (
    assert_tables_equal,
    append_input_file,
    sorted_rows,
    run_sql,
    require_sample_dir,
    write_tables,
)


def test_clustering_converges_and_is_independent_of_row_order(spark, store, tmp_path):
    distinct_vectors = (
        np.random.default_rng(1).normal(size=(2000, 32)).astype(np.float32)
    )
    vectors = np.concatenate(
        [distinct_vectors, np.repeat(distinct_vectors[:1], 1000, axis=0)]
    )
    documents = [
        revision(n, f"{n:05d}", embedding=e)
        for n, e in enumerate([*vectors.tolist(), None, [1.0], [0.0] * 32])
    ]
    data_dir = write_tables(tmp_path / "one", policy_documents=documents)
    result_df = learning.policy_vector_groups(spark, data_dir, store_dir=store.folder)

    _, cluster_ids, distances = map(np.array, zip(*sorted_rows(result_df)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [
            unit_vectors[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(16)
        ]
    )
    centroid_distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        distances,
        centroid_distances[np.arange(len(unit_vectors)), cluster_ids],
        atol=1e-4,
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert set(cluster_ids[2000:]) == {cluster_ids[0]}
    assert store.table(catalog.GROUP_CENTROIDS).read().count() == 16

    for part in range(3):
        append_input_file(
            tmp_path / "three", "policy_documents", documents[::-1][part::3]
        )
    assert_tables_equal(
        learning.policy_vector_groups(spark, str(tmp_path / "three")), result_df
    )


def test_cluster_count_is_limited_by_distinct_vectors(spark, tmp_path):
    documents = [
        revision(n, str(n), embedding=[float(n % 2)] + [1.0] * 31) for n in range(6)
    ]
    rows = sorted_rows(
        learning.policy_vector_groups(
            spark, write_tables(tmp_path, policy_documents=documents)
        )
    )
    assert len({cluster_id for _, cluster_id, _ in rows}) == 2 and all(
        distance < 1e-6 for _, _, distance in rows
    )


def test_category_model_is_accurate_and_reused_for_new_documents(
    spark, store, tmp_path
):
    predictions = sorted_rows(
        learning.document_category_predict(
            spark, require_sample_dir("sf0.01"), store_dir=store.folder
        )
    )
    assert (
        np.mean([label == predicted for _, label, predicted, _ in predictions if label])
        >= 0.9
    )
    assert all(
        predicted and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    [(holdout_count, accuracy)] = sorted_rows(
        store.table(catalog.CATEGORY_MODEL_ACCURACY).read()
    )
    assert holdout_count >= 20 and accuracy >= 0.8

    new_documents = [
        revision(
            1, "a", "LTV ceiling and property valuation", category="Editor's choice"
        ),
        revision(2, "b", "ltv CEILING and property valuation", title="Credit score"),
        revision(3, "c", "zzzz"),
        revision(4, "wordless", "--"),
    ]
    data_dir = write_tables(tmp_path / "later", policy_documents=new_documents)
    new_predictions_df = learning.document_category_predict(
        spark, data_dir, store_dir=store.folder, retrain=False
    )
    first, second, out_of_vocabulary = sorted_rows(new_predictions_df)
    assert first[1:3] == ("Editor's choice", "LTV Limits") and first[2:] == second[2:]
    assert out_of_vocabulary[2] is not None and out_of_vocabulary[3] < 0.5


def test_predictions_match_reference_naive_bayes(spark, tmp_path):
    labelled = [
        ("ltv", "value value deposit"),
        ("ltv", "Deposit, income"),
        ("", "income debt DEBT debt"),
    ]
    unlabelled = ["debt value", "income " * 40, "unseen"]
    texts = [*labelled, *((None, text) for text in unlabelled)]
    documents = [
        revision(n, str(n), text, category=category)
        for n, (category, text) in enumerate(texts)
    ]
    predictions = sorted_rows(
        learning.document_category_predict(
            spark, write_tables(tmp_path, policy_documents=documents)
        )
    )

    def tokenize(text):
        return text.lower().replace(",", "").split()

    vocabulary = {token for _, text in labelled for token in tokenize(text)}

    def joint_probability(category, text):
        category_docs = [
            tokenize(text) for label, text in labelled if label == category
        ]
        category_tokens = sum(category_docs, [])
        likelihoods = [
            (category_tokens.count(token) + SMOOTHING)
            / (len(category_tokens) + SMOOTHING * len(vocabulary))
            for token in tokenize(text)
            if token in vocabulary
        ]
        return len(category_docs) * np.prod(likelihoods)

    for (_, text), (_, _, predicted, confidence) in zip(
        texts, predictions, strict=True
    ):
        joint_probs = {
            category: joint_probability(category, text) for category in ("ltv", "")
        }
        assert predicted == max(joint_probs, key=joint_probs.get)
        assert confidence == pytest.approx(
            joint_probs[predicted] / sum(joint_probs.values()), rel=1e-4
        )


def test_category_model_handles_hundreds_of_classes(spark, tmp_path):
    documents = [
        revision(n, str(n), f"policy topic{n} topic{n}", category=f"category {n}")
        for n in range(600)
    ]
    predictions_df = learning.document_category_predict(
        spark, write_tables(tmp_path, policy_documents=documents)
    )
    assert predictions_df.filter("predicted_category = doc_category").count() == len(
        documents
    )


def test_predictions_are_null_without_training_labels(spark, tmp_path):
    data_dir = write_tables(tmp_path, policy_documents=[revision(1, "a", "text")])
    assert sorted_rows(learning.document_category_predict(spark, data_dir)) == [
        ("a", None, None, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_decline_risk_matches_reference_logistic_regression(spark, scale):
    features_sql = f"""SELECT status, 1, ltv_ratio, dti_ratio, credit_score, employment_type = 'Self-Employed',
            loan_purpose = 'Investment'
        FROM {LOANS_WITH_APPLICANTS}
        WHERE ltv_ratio BETWEEN 0 AND 200 AND dti_ratio BETWEEN 0 AND 200 AND credit_score BETWEEN 300 AND 850"""
    rows = sorted_rows(run_sql(features_sql, require_sample_dir(scale)))
    status = np.array([row[0] for row in rows])
    features = np.array([row[1:] for row in rows], dtype=float)
    is_decided = np.isin(status, ["Approved", "Declined"])
    x = features[is_decided]
    y = status[is_decided] == "Declined"
    weights = np.zeros(6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))

    scores = sorted_rows(
        learning.decline_risk_scores(spark, require_sample_dir(scale)),
        "decline_probability",
    )
    expected = np.sort(1 / (1 + np.exp(-features[status == "Pending"] @ weights)))
    assert sorted(score for (score,) in scores if score is not None) == pytest.approx(
        expected, rel=1e-3
    )


def test_decline_risk_requires_both_classes_or_saved_model(spark, store, tmp_path):
    def score_loans(scenario, statuses, **options):
        loans = [loan(status=status) for status in statuses] + [
            loan("usable"),
            loan("unusable", value=0),
        ]
        data_dir = write_tables(
            tmp_path / scenario,
            loan_applications=loans,
            applicant_profiles=[applicant()],
        )
        scored_df = learning.decline_risk_scores(spark, data_dir, **options)
        return dict(sorted_rows(scored_df, "application_id", "decline_probability"))

    base_rate_scores = {"usable": pytest.approx(0.25, rel=1e-3), "unusable": None}
    assert score_loans("one outcome", ["Approved"]) == {
        "usable": None,
        "unusable": None,
    }
    assert (
        score_loans(
            "constant figures", ["Approved"] * 3 + ["Declined"], store_dir=store.folder
        )
        == base_rate_scores
    )
    assert (
        score_loans("no decisions", [], store_dir=store.folder, retrain=False)
        == base_rate_scores
    )


def test_semantic_search_retrieves_passages_without_lexical_overlap(
    spark, store, tmp_path
):
    rng = random.Random(6)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(64)]
    documents = [
        revision(
            10 * topic + i,
            f"{topic}/{i}",
            " ".join(rng.sample(words, 8)),
            category="training",
        )
        for topic, words in enumerate(topics)
        for i in range(8)
    ]
    documents += [
        revision(1000 + n, str(n), " ".join(words[6:]), category="target")
        for n, words in enumerate(topics)
    ]
    queries = [
        question(n, " ".join(words[:2]), category="target")
        for n, words in enumerate(topics)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        policy_documents=[*documents, revision(2000, "wordless", "--")],
        search_requests=[*queries, question(100, None), question(101, "unheard")],
    )

    result_df = learning.passage_search_semantic(
        spark, data_dir, store_dir=store.folder, k=1
    )
    hits = sorted_rows(result_df, "query_id", "doc_filename")
    assert (
        len(hits) == 64
        and np.mean([str(query_id) == name for query_id, name in hits]) >= 0.95
    )

    embeddings = sorted_rows(
        learning.passage_embeddings(spark, data_dir, store_dir=store.folder),
        "embedding",
    )
    norms = [np.linalg.norm(vector) for (vector,) in embeddings if vector is not None]
    assert len(embeddings) == len(norms) + 3 == len(documents) + len(
        queries
    ) + 3 and np.allclose(norms, 1, atol=1e-5)
    assert len(store.table(catalog.EMBEDDING_MODEL).commits()) == 1


def test_sample_passages_share_category_with_nearest_neighbour(spark):
    data_dir = require_sample_dir("sf0.01")
    category_by_doc = dict(
        sorted_rows(
            run_sql(
                f"SELECT doc_filename, doc_category FROM {CURRENT_DOCUMENTS}", data_dir
            )
        )
    )
    embeddings = sorted_rows(
        learning.passage_embeddings(spark, data_dir), "doc_filename", "embedding"
    )
    names, vectors = map(
        np.array,
        zip(
            *(
                (name, vector)
                for name, vector in embeddings
                if vector and category_by_doc.get(name)
            )
        ),
    )
    neighbours = np.where(names[:, None] == names, -1, vectors @ vectors.T).argmax(
        axis=1
    )
    assert (
        np.mean(
            [
                category_by_doc[name] == category_by_doc[other]
                for name, other in zip(names, names[neighbours])
            ]
        )
        >= 0.75
    )
