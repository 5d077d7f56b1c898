"""Ingestion jobs for the policy document library.

File-based jobs read the directory tree at ``policy_dir`` if given, and the ``policy_files`` table otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.pdf import pdf_text
from hearthbook.operators import documents, rule_extraction
from hearthbook.plans.library import (
    read_current_documents,
    policy_files,
    read_policy_texts,
)
from hearthbook.sources import catalog
from hearthbook.sources.store import Store


def document_directory_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    policy_dir: str | None = None,
    pattern: str = documents.PDF_PATTERN,
) -> DataFrame:
    """Recursively list the PDF files in the policy directory, with their size and modification time."""
    return documents.list_files(policy_files(spark, data_dir, policy_dir), pattern)


def document_text_extract(
    spark: SparkSession, data_dir: str, *, policy_dir: str | None = None
) -> DataFrame:
    """Extract plain text from the text and HTML files in the policy directory."""
    return documents.extract_plain_texts(policy_files(spark, data_dir, policy_dir))


def document_categorize(
    spark: SparkSession, data_dir: str, *, policy_dir: str | None = None
) -> DataFrame:
    """Assign each policy file a title and category by pattern matching on its path."""
    paths = policy_files(spark, data_dir, policy_dir).select(
        F.col("relative_path").alias("doc_filename")
    )
    return documents.with_labels(paths)


def policy_document_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    policy_dir: str | None = None,
    pattern: str = documents.PDF_PATTERN,
    extractor: documents.Extractor = pdf_text,
) -> DataFrame:
    """Ingest the policy PDFs, overwriting the documents table. Unreadable files are kept with no content."""
    labelled_documents = documents.extract_labelled_documents(
        policy_files(spark, data_dir, policy_dir), pattern, extractor
    )
    return (
        Store(spark, store_dir)
        .table(catalog.INGESTED_DOCUMENTS)
        .replace(labelled_documents)
    )


def document_chunk(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = documents.PASSAGE_WORDS,
    overlap: int = documents.PASSAGE_OVERLAP_WORDS,
) -> DataFrame:
    """Split the current documents into overlapping passages for retrieval and quoting."""
    return documents.passages(read_current_documents(spark, data_dir), size, overlap)


def policy_rule_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lending limits per employment type and loan purpose from the documents and manuals, with citations."""
    return rule_extraction.extract_policy_limits(read_policy_texts(spark, data_dir))
