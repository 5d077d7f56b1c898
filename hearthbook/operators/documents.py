"""Extract and label text from policy files, resolve current revisions and chunk documents into passages."""

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook import domain
from hearthbook.functions.pdf import pdf_text
from hearthbook.functions.text import (
    html_to_text,
    normalize_whitespace,
    decode_utf8,
    words,
)
from hearthbook.operators.batches import derive_columns
from hearthbook.operators.scaling import ensure_parallelism
from hearthbook.sources.files import with_file_bytes

PDF_PATTERN = "*.pdf"
LABEL_COLUMNS = ("doc_title", "doc_category")
DOCUMENT_KEY = ("doc_filename",)
PASSAGE_KEY = ("doc_filename", "chunk_no")
PASSAGE_WORDS = 200
PASSAGE_OVERLAP_WORDS = 40

# (path pattern, title, category). Patterns use SQL LIKE, so "_" matches any one character. The last match wins.
LABEL_RULES = (
    ("credit_score", "Credit Score Requirements Policy", domain.CREDIT_SCORE_RULES),
    ("loan_to_value", "Loan-to-Value Ratio Policy", domain.LTV_LIMITS),
    ("debt_to_income", "Debt-to-Income Ratio Policy", domain.DTI_THRESHOLDS),
    (
        "employment_type",
        "Employment Type Requirements Policy",
        domain.EMPLOYMENT_TYPE_REQUIREMENTS,
    ),
    (
        "loan_purpose",
        "Loan Purpose Restrictions Policy",
        domain.LOAN_PURPOSE_RESTRICTIONS,
    ),
)

Extractor = Callable[[bytes], str | None]


def path_matches(pattern: str) -> Column:
    """Match ``relative_path`` against a glob: ``*`` matches any text, including ``/``, and ``?`` one character."""
    escaped = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return F.col("relative_path").like(escaped.replace("*", "%").replace("?", "_"))


def list_files(files: DataFrame, pattern: str) -> DataFrame:
    """List path, size and modification time of matching files. Contents are not read if ``size_bytes`` exists."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.length("file_bytes").cast("bigint")
    )
    return files.filter(path_matches(pattern)).select(
        "relative_path", size.alias("size_bytes"), "last_modified"
    )


def with_labels(
    documents: DataFrame, rules: Sequence[tuple[str, str, str]] = LABEL_RULES
) -> DataFrame:
    """Add title and category by matching ``doc_filename`` against the rules; null if no rule matches."""
    matches = [
        F.when(
            F.col("doc_filename").like(f"%{pattern}%"),
            F.array(F.lit(title), F.lit(category)),
        )
        for pattern, title, category in reversed(rules)
    ]
    labels = F.coalesce(*matches)
    return documents.withColumns({"doc_title": labels[0], "doc_category": labels[1]})


def extract_plain_texts(files: DataFrame) -> DataFrame:
    """Extract text from ``.txt`` and ``.html`` files; null if a file is not valid UTF-8."""
    is_html = path_matches("*.html")
    text = decode_utf8(F.col("file_bytes"))
    return with_file_bytes(files.filter(path_matches("*.txt") | is_html)).select(
        F.col("relative_path").alias("doc_filename"),
        normalize_whitespace(F.when(is_html, html_to_text(text)).otherwise(text)).alias(
            "doc_content"
        ),
    )


def extract_texts(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract each file's text with ``extractor`` and normalise whitespace; null if extraction fails."""

    def try_extract(content: bytes) -> str | None:
        try:
            return " ".join(extractor(content).split())
        except MemoryError:
            raise
        except Exception:
            return None

    def extract_batch(contents: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [try_extract(content.as_py()) for content in contents], pa.string()
            )
        ]

    raw_documents = with_file_bytes(ensure_parallelism(files)).select(
        F.col("relative_path").alias("doc_filename"), "file_bytes"
    )
    return derive_columns(
        raw_documents, "file_bytes", "doc_content string", extract_batch
    )


def extract_labelled_documents(
    files: DataFrame, pattern: str = PDF_PATTERN, extractor: Extractor = pdf_text
) -> DataFrame:
    """Return the filename, text, title and category of each matching file."""
    return with_labels(extract_texts(files.filter(path_matches(pattern)), extractor))


def compute_library_version(revisions: DataFrame) -> str:
    """Return a fingerprint that changes whenever a revision is added or removed. Only ``revision_id`` is read."""
    count, digest = revisions.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("revision_id")))
    ).first()
    return f"library.{count}.{digest}"


def get_latest_revision_ids(revisions: DataFrame) -> DataFrame:
    """Return the highest ``revision_id`` for each ``doc_filename``."""
    return revisions.groupBy("doc_filename").agg(
        F.max("revision_id").alias("revision_id")
    )


def get_current_documents(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each document, excluding removed documents.

    The latest ids are computed without reading any text, then semi-joined on the unique ``revision_id``,
    so a document with many revisions causes no skew. There is one id per document, so the join uses
    a shuffle: a broadcast would collect them all on one machine.
    """
    latest_ids = (
        get_latest_revision_ids(revisions).select("revision_id").hint("shuffle_hash")
    )
    return revisions.filter(~F.col("is_removed")).join(
        latest_ids, "revision_id", "left_semi"
    )


def passages(
    documents: DataFrame,
    size: int = PASSAGE_WORDS,
    overlap: int = PASSAGE_OVERLAP_WORDS,
) -> DataFrame:
    """Split each document into overlapping passages that cover every word, numbered from 0."""
    if not 0 <= overlap < size:
        raise ValueError(
            "the overlap must be at least zero and less than the passage size"
        )
    stride = size - overlap
    num_words = F.size("words")
    last_chunk_no = F.greatest(F.ceil((num_words - size) / stride), F.lit(0)).cast(
        "int"
    )
    chunks = F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.slice("words", chunk_no * stride + 1, size),
    )
    return (
        ensure_parallelism(
            documents.select("doc_filename", "doc_content", *LABEL_COLUMNS)
        )
        .withColumn("words", words("doc_content"))
        .select(
            "*", F.posexplode(F.when(num_words > 0, chunks)).alias("chunk_no", "chunk")
        )
        .select(
            *PASSAGE_KEY,
            F.array_join("chunk", " ").alias("chunk_text"),
            F.size("chunk").alias("word_count"),
            *LABEL_COLUMNS,
        )
    )
