"""Machine learning jobs: document clustering and classification, text embeddings and decline risk scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.domain import APPROVED, DECLINED, PENDING
from hearthbook.functions.vectors import is_valid_vector
from hearthbook.operators import (
    category_model,
    clustering,
    decline_model,
    text_embedding,
    vector_search,
)
from hearthbook.operators.applications import join_applicants
from hearthbook.operators.documents import (
    PASSAGE_KEY,
    compute_library_version,
    passages,
)
from hearthbook.operators.keyword_search import HITS_PER_QUERY, with_passage_text
from hearthbook.operators.scaling import union_by_name
from hearthbook.operators.text_embedding import (
    EmbeddingModel,
    hash_tokens,
    with_embedding,
)
from hearthbook.plans.inputs import read_loans_and_applicants, read_table
from hearthbook.plans.library import read_current_documents
from hearthbook.sources import catalog
from hearthbook.sources.literals import create_local_df
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Store

_log = logging.getLogger(__name__)


def policy_vector_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    groups: int = 16,
    dimensions: int = 32
) -> DataFrame:
    """Cluster the document embeddings with k-means, and store the centroids and cluster assignments."""
    store = Store(spark, store_dir)
    valid_documents = read_current_documents(spark, data_dir).filter(
        is_valid_vector() & (F.size("embedding") == dimensions)
    )
    vectors = materialize(valid_documents.select("doc_filename", "embedding"))
    kmeans_model = clustering.fit_kmeans(vectors, groups)
    store.table(catalog.GROUP_CENTROIDS).replace(
        clustering.build_centroids_table(spark, kmeans_model)
    )
    return store.table(catalog.DOCUMENT_GROUPS).replace(
        clustering.assign_clusters(vectors, kmeans_model)
    )


def document_category_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    retrain: bool = True
) -> DataFrame:
    """Predict every document's category, alongside the editor's label, using a model trained on labelled documents.

    Training stores the model and its accuracy on held-out documents. If ``retrain`` is false, the
    stored model is reused when one exists.
    """
    store = Store(spark, store_dir)
    model_table = store.table(catalog.CATEGORY_MODEL)
    examples = materialize(
        category_model.examples(read_current_documents(spark, data_dir))
    )
    if retrain or not model_table.exists():
        eval_model = materialize(
            category_model.train(examples.filter(~F.col("held_out")))
        )
        holdout_accuracy = category_model.accuracy(
            category_model.predict(eval_model, examples.filter("held_out"))
        )
        metrics = (
            store.table(catalog.CATEGORY_MODEL_ACCURACY)
            .replace(holdout_accuracy)
            .first()
        )
        _log.info(
            "Accuracy on %d held-out documents: %s", metrics.documents, metrics.accuracy
        )
        model_table.replace(category_model.train(examples))
    return category_model.predict(model_table.read(), examples)


def decline_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    retrain: bool = True
) -> DataFrame:
    """Predict the decline probability of pending applications using a model trained on past decisions.

    Training stores the model's coefficients. If ``retrain`` is false, existing coefficients are reused.
    """
    loans, applicants = read_loans_and_applicants(spark, data_dir)
    model_table = Store(spark, store_dir).table(catalog.DECLINE_MODEL)
    if retrain or not model_table.exists():
        training_df = join_applicants(
            loans.filter(F.col("status").isin(APPROVED, DECLINED)), applicants
        )
        model_table.replace(
            create_local_df(
                spark, decline_model.fit(training_df).items(), model_table.schema
            )
        )
    return join_applicants(loans.filter(F.col("status") == PENDING), applicants).select(
        "application_id",
        "applicant_id",
        "ltv_ratio",
        "dti_ratio",
        "credit_score",
        decline_model.decline_probability(dict(model_table.read().collect())).alias(
            "decline_probability"
        ),
    )


def _embed_passages_and_questions(
    spark: SparkSession, data_dir: str, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Embed passages and questions, rebuilding the stored model and passage vectors only when the library changes."""
    version = compute_library_version(read_table(spark, data_dir, "policy_documents"))
    model_table = store.table(catalog.EMBEDDING_MODEL)
    vector_table = store.table(catalog.PASSAGE_VECTORS)
    if vector_table.read_labelled(version) is None:
        passages_df = passages(read_current_documents(spark, data_dir))
        hashed_passages = materialize(
            passages_df.withColumn("buckets", hash_tokens("chunk_text"))
        )
        model = EmbeddingModel.from_table(
            model_table.replace(
                text_embedding.fit(hashed_passages).to_table(spark), version
            )
        )
        vector_table.replace(with_embedding(hashed_passages, model), version)
    else:
        model = EmbeddingModel.from_table(model_table.read_labelled(version))
    questions = read_table(spark, data_dir, "search_requests").drop("embedding")
    embedded_questions = with_embedding(
        questions.withColumn("buckets", hash_tokens("query_text")), model
    )
    return vector_table.read_labelled(version), embedded_questions


def passage_embeddings(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Embed every passage and question in a shared vector space trained on the policy library."""
    passages_df, questions = _embed_passages_and_questions(
        spark, data_dir, Store(spark, store_dir)
    )
    embeddings = union_by_name(
        [
            passages_df.withColumn("kind", F.lit("passage")),
            questions.withColumn("kind", F.lit("question")),
        ]
    )
    return embeddings.select("kind", *PASSAGE_KEY, "query_id", "embedding")


def passage_search_semantic(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the ``k`` most similar passages that match each question's filters. Needs no precomputed embeddings."""
    passages_df, questions = _embed_passages_and_questions(
        spark, data_dir, Store(spark, store_dir)
    )
    return with_passage_text(
        vector_search.search(passages_df, materialize(questions), k, PASSAGE_KEY),
        passages_df,
    )
