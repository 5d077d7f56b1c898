"""Multinomial naive Bayes classifier that predicts a policy category from a document's text.

The model is a table of counts per category and term, so the vocabulary never has to fit in one
process. The row with a null term holds the category's document count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.ratios import safe_divide
from hearthbook.functions.text import TOKEN
from hearthbook.operators.keyword_search import with_term_counts
from hearthbook.operators.scaling import skew_aware_join, ensure_parallelism
from hearthbook.sources.scratch import materialize

SMOOTHING = 0.1
HELD_OUT_ONE_IN = 5
# Log-probabilities are summed as fixed-point integers, so identical texts score the same in any summation order.
_UNITS_PER_NAT = 1_000_000


def examples(documents: DataFrame) -> DataFrame:
    """Count terms in documents with at least one token. ``held_out`` hashes the text, so duplicates share a split."""
    held_out = F.pmod(F.xxhash64(F.lower("doc_content")), F.lit(HELD_OUT_ONE_IN)) == 0
    non_empty_docs = documents.filter(F.col("doc_content").rlike(TOKEN)).select(
        "doc_filename", "doc_category", "doc_content"
    )
    term_counts = with_term_counts(
        ensure_parallelism(non_empty_docs).withColumn("held_out", held_out),
        "doc_content",
    )
    return term_counts.drop("doc_content").fillna(1, ["term_count"])


def train(term_counts: DataFrame) -> DataFrame:
    """Fit the model by summing ``occurrences`` per ``category`` and ``term`` over the labelled examples."""
    labelled = term_counts.filter(F.col("doc_category").isNotNull())
    per_term = labelled.groupBy(F.col("doc_category").alias("category"), "term")
    return per_term.agg(F.sum("term_count").alias("occurrences"))


def _compute_term_weights(model: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood per category, relative to a term unseen in that category.

    The empty term holds the log prior and the baseline log-likelihood per token.
    """
    is_term = F.col("term").isNotNull()
    occurrences = F.col("occurrences")
    vocab_size = model.agg(F.count_distinct("term")).first()[0]
    term_weights = model.filter(is_term).select(
        "category", "term", F.log1p(occurrences / SMOOTHING).alias("weight"), F.lit(0.0)
    )
    base_weights = model.groupBy("category").agg(
        F.lit("").alias("term"),
        F.log(F.sum(F.when(~is_term, occurrences))).alias("weight"),
        F.log(
            SMOOTHING / (F.sum(F.when(is_term, occurrences)) + SMOOTHING * vocab_size)
        ).alias("per_token"),
    )
    fixed_point_columns = {
        name: (F.col(name) * _UNITS_PER_NAT).cast("bigint")
        for name in ("weight", "per_token")
    }
    return base_weights.union(term_weights).withColumns(fixed_point_columns)


def predict(model: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each example's most probable category and its probability, for any number of categories.

    The example's own label and out-of-vocabulary terms do not affect the prediction.
    """
    terms = term_counts.repartition("doc_filename").fillna("", ["term"])
    doc_window = Window.partitionBy("doc_filename")
    oov_count = F.sum(
        F.when(F.col("category").isNull(), F.col("tokens")).otherwise(0)
    ).over(doc_window)
    scores = (
        skew_aware_join(
            terms, materialize(_compute_term_weights(model)), "term", "left"
        )
        .groupBy("doc_filename", "doc_category", "doc_length", "category")
        .agg(
            F.sum(F.col("term_count") * F.col("weight")).alias("evidence"),
            F.sum("term_count").alias("tokens"),
            F.sum("per_token").alias("per_token"),
        )
        .withColumn(
            "score",
            (F.col("evidence") + (F.col("doc_length") - oov_count) * F.col("per_token"))
            / _UNITS_PER_NAT,
        )
        .withColumn("behind", F.max("score").over(doc_window) - F.col("score"))
    )
    return scores.groupBy("doc_filename", "doc_category").agg(
        F.min(F.when(F.col("behind") == 0, F.col("category"))).alias(
            "predicted_category"
        ),
        F.round(1 / F.sum(F.exp(-F.col("behind"))), 12).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled documents and the fraction classified correctly."""
    correct_count = F.count_if(F.col("predicted_category") == F.col("doc_category"))
    labelled_count = F.count("doc_category")
    return predictions.agg(
        labelled_count.alias("documents"),
        safe_divide(correct_count, labelled_count).alias("accuracy"),
    )
