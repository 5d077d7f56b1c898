"""Build a training data mix from raw documents.

The pipeline filters by language, removes near-duplicate documents, removes passages that already appear
in an earlier document, and drops benchmark-contaminated documents. It then resamples the rest by source.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm.decontamination import drop_contaminated
from hearthbook.llm.language_id import filter_by_language, train_language_model
from hearthbook.llm.mixing import mix_sources
from hearthbook.llm.near_duplicates import drop_near_duplicates
from hearthbook.llm.repeated_passages import remove_repeated_passages
from hearthbook.llm.tables import read_table
from hearthbook.sources.scratch import materialize_result, releasing_shuffles

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labeled documents and drop those that clearly match no known language."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the data directory's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the result into shards."""
    return mix_sources(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    run_upstream, (_, last_stage) = (
        partial(_run_stages, spark, sf_dir, stages[:-1]),
        stages[-1],
    )
    return materialize_result(lambda: last_stage(spark, run_upstream(), sf_dir))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the data directory's ``documents`` table.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted
    once the next stage has read it and written its own output.
    """
    with releasing_shuffles(spark):
        return _run_stages(spark, sf_dir, STAGES)
