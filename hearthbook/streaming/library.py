"""Streaming job that indexes policy document revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.times import HOUR
from hearthbook.operators.keyword_index import KeywordIndex
from hearthbook.plans.inputs import stream_table
from hearthbook.sources.store import Store
from hearthbook.streaming.runner import TriggerConfig, run_stream


def search_index_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    schedule: TriggerConfig = TriggerConfig(every=HOUR)
) -> DataFrame:
    """Update the keyword index incrementally as revisions arrive, and return per-term statistics."""
    store = Store(spark, store_dir)
    index = KeywordIndex(store)
    revisions_df = stream_table(
        spark, data_dir, "policy_documents", schedule.files_per_batch
    )
    run_stream(
        revisions_df.drop("embedding"), index.refresh, store, "keyword_index", schedule
    )
    postings_by_term = index.postings().groupBy("term")
    return postings_by_term.agg(
        F.count("*").alias("doc_count"), F.sum("term_count").alias("total_count")
    )
