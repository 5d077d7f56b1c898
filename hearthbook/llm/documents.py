"""Shared operator helpers for document keys, sampling labelled documents and batched text UDFs."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.scaling import ensure_parallelism
from hearthbook.session import register_pickle_by_value

MAX_RANK = 2**63 - 1
DOCUMENT_KEY = ["rank", "text_hash"]
BATCH_BYTES = 1 << 19


def rank() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)).alias("rank")


def document_key_columns() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, which distinguish rows that differ in id or text."""
    return [rank(), F.xxhash64("text").alias("text_hash")]


def keyed(docs: DataFrame) -> DataFrame:
    """Return the document key with the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key_columns(), F.struct("*").alias("row"))


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_batches(
    texts: Iterable[bytes], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of whole texts in order, ending each batch once it reaches ``batch_bytes``."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to small batches of texts as an Arrow UDF, returning a column of ``return_type``.

    The UDF is marked non-deterministic only to stop Spark from copying it into a filter and evaluating it twice.
    """

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(batch)
                for batch in iter_text_batches(iter_utf8_bytes(texts), batch_bytes)
            ]
        )

    register_pickle_by_value()
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name (case-insensitive)."""
    nested = df.select(F.struct("*").alias("row"), struct.alias("added"))
    added_names = {name.lower() for name in nested.schema["added"].dataType.names}
    retained_columns = [
        nested["row"][name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    ]
    return nested.select(*retained_columns, "added.*")


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``. Other values are ignored, and conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` labelled documents, sampled by id hash.

    Only the sampled labels are broadcast and only their texts are shuffled. If an id has several texts,
    the first in sort order is used.
    """
    matched_labels = get_binary_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = ensure_parallelism(docs.select("doc_id", "text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return (
        sampled_docs.repartition(n_partitions, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
