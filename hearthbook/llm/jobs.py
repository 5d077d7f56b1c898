"""Jobs that run each corpus operator on the full tables of a data directory with production settings.

Jobs that train a model exclude one fold of the documents from training and flag it as ``held_out``,
so that every run can also be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.decontamination import WindowMatch, find_contamination
from hearthbook.llm.language_id import identify_languages, train_language_model
from hearthbook.llm.licenses import scan_licenses
from hearthbook.llm.main_text import extract_main_text
from hearthbook.llm.mixing import Mixture, build_mix_report
from hearthbook.llm.near_duplicates import JaccardJoin, group_near_duplicates
from hearthbook.llm.quality_neighbours import score_quality, train_quality_model
from hearthbook.llm.quality_rules import RiskControl, apply_quality_rules
from hearthbook.llm.repeated_passages import find_repeated_passages
from hearthbook.llm.tables import read_table
from hearthbook.llm.toxicity import score_toxicity, train_toxicity_model


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Predict each document's language, training on the ``lang`` column of four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = train_language_model(docs.filter(~held_out), vocabulary_path)
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the remaining bytes."""
    deduplicated = find_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Group exact and near-duplicate documents, and count each document's links."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), join)


def source_mix(
    spark: SparkSession, data_dir: str, *, mixture: Mixture = Mixture()
) -> DataFrame:
    """Report how many words each document contributes to the source mixture."""
    return build_mix_report(read_table(spark, data_dir, "documents"), mixture).drop(
        "shards"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is toxic, training on the labels of three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, threshold)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with their positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, match: WindowMatch = WindowMatch()
) -> DataFrame:
    """Report how much benchmark text each document contains, with a hash of the matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark, match)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Predict the probability that each document is high quality by a vote of labelled neighbours from two of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold)


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, control: RiskControl = RiskControl()
) -> DataFrame:
    """Report whether each document passes the base and calibrated quality rules, with the underlying counts."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return apply_quality_rules(docs, labels, control=control).select(
        "doc_id", *count_columns, "base_failed", "kept", broken_rules
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        languages,
        near_duplicates,
        repeated_passages,
        benchmark_contamination,
        toxicity_scores,
        quality_scores,
        quality_verdicts,
        license_findings,
        source_mix,
    )
}
