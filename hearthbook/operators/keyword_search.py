"""BM25 keyword search, based on Robertson and Zaragoza, *The Probabilistic Relevance Framework* (2009).

Queries are rows of ``query_id`` and ``query_text``. If they also have ``category_filter`` or
``title_filter``, a non-null value restricts the candidates; scores always use the whole corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.labels import all_of
from hearthbook.functions.text import tokens
from hearthbook.operators.documents import DOCUMENT_KEY, LABEL_COLUMNS, PASSAGE_KEY
from hearthbook.operators.max_score import contenders
from hearthbook.operators.scaling import (
    skew_aware_join,
    filter_by_keys,
    ensure_parallelism,
    top_k_per_group,
)
from hearthbook.sources.scratch import materialize

K1 = 1.2
B = 0.75
SCORE_PLACES = 6
HITS_PER_QUERY = 5
FILTERS = {"category_filter": "doc_category", "title_filter": "doc_title"}
# Maximum number of query terms to push down to the postings scan as an IN list.
MAX_PUSHED_TERMS = 2000
# A stored index partitions its postings into this many shards by term, plus one shard for headers.
TERM_SHARDS = 16
# Below both thresholds (unit count and query term/posting matches), pruning costs more time than it saves.
PRUNE_FROM_UNITS = 100_000
PRUNE_FROM_MATCHES = 5_000_000


@dataclass(frozen=True)
class Corpus:
    """Inverted index entries, with the total number of retrieval units and tokens.

    ``unit`` holds the key columns of a retrieval unit, such as a document or passage.
    ``is_narrowed`` means the postings are already filtered to the terms of one set of queries.
    ``is_by_unit`` means each unit's entries are contiguous within a single partition.
    """

    entries: DataFrame
    size: int
    total_length: int
    unit: tuple[str, ...] = DOCUMENT_KEY
    is_narrowed: bool = False
    is_by_unit: bool = False


def searchable_text() -> Column:
    """Concatenate a document's title and content so that both are searchable."""
    return F.concat_ws(" ", "doc_title", "doc_content")


def is_header() -> Column:
    """Return whether a ``with_term_counts`` row is a text's header rather than a posting."""
    return F.col("term").isNull()


def term_shard() -> Column:
    """Return the shard that an entry is partitioned into in a stored index."""
    return (
        F.coalesce(F.crc32("term") % TERM_SHARDS, F.lit(TERM_SHARDS))
        .cast("int")
        .alias("shard")
    )


def _get_query_filters(queries: DataFrame) -> dict[str, str]:
    return {
        filter_col: label_col
        for filter_col, label_col in FILTERS.items()
        if filter_col in queries.columns
    }


def passes_filters(queries: DataFrame) -> Column:
    """Return whether a document's labels match every non-null filter column in ``queries``."""
    filters = _get_query_filters(queries)
    return all_of(
        F.col(name).isNull() | (F.col(name) == F.col(label))
        for name, label in filters.items()
    )


def _with_term_count_array(texts: DataFrame, text_col: Column | str) -> DataFrame:
    """Add ``doc_length`` and ``_runs``, an array of the text's header followed by its term counts."""
    terms, run_ends = F.col("_terms"), F.col("_ends")

    def is_run_end(position: Column) -> Column:
        return (position == 0) | ~F.get(terms, position - 1).eqNullSafe(
            F.get(terms, position)
        )

    def to_term_count(end: Column, index: Column) -> Column:
        run_length = (end - F.get(run_ends, index - 1)).cast("bigint")
        return F.struct(
            F.get(terms, end - 1).alias("term"), run_length.alias("term_count")
        )

    return (
        texts.withColumn("_terms", F.sort_array(tokens(text_col)))
        .withColumn("_ends", F.filter(F.sequence(F.lit(0), F.size(terms)), is_run_end))
        .withColumns(
            {
                "_runs": F.transform(run_ends, to_term_count),
                "doc_length": F.size(terms).cast("bigint"),
            }
        )
        .select(*texts.columns, "_runs", "doc_length")
    )


def _explode_term_counts(units: DataFrame) -> DataFrame:
    return units.select(
        *(F.inline_outer(name) if name == "_runs" else name for name in units.columns)
    )


def with_term_counts(texts: DataFrame, text_col: Column | str) -> DataFrame:
    """Explode each row into one row per distinct ``term``, with ``term_count`` and ``doc_length``.

    Every text, even one without tokens, also gets a header row with a null term. Terms are counted
    by run-length encoding the row's sorted tokens, which avoids a shuffle.
    """
    return _explode_term_counts(_with_term_count_array(texts, text_col))


def compute_corpus_statistics(units: DataFrame) -> DataFrame:
    """Return a single row with the number of units and their total ``doc_length``."""
    total_length = F.coalesce(F.sum("doc_length"), F.lit(0))
    return units.agg(
        F.count("*").alias("document_count"), total_length.alias("total_length")
    )


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    filter_cols = [name for name in FILTERS if name in queries.columns]
    return queries.select(
        "query_id",
        *filter_cols,
        F.explode(F.array_distinct(tokens("query_text"))).alias("term"),
    )


def _collect_term_values(terms: DataFrame) -> dict[str, list] | None:
    """Collect the distinct ``term`` and ``shard`` values, or return ``None`` if there are too many terms."""
    rows = (
        terms.select("term", term_shard())
        .distinct()
        .limit(MAX_PUSHED_TERMS + 1)
        .collect()
    )
    values = {name: sorted({row[name] for row in rows}) for name in ("term", "shard")}
    return values if len(rows) <= MAX_PUSHED_TERMS else None


def _term_pushdown_filter(terms: DataFrame, is_sharded: bool = False) -> Column | None:
    """Build a pushdown predicate for the terms, or return ``None`` if there are too many."""
    values = _collect_term_values(terms)
    columns = ["term", *["shard"] * is_sharded]
    return (
        all_of(F.col(name).isin(values[name]) for name in columns) if values else None
    )


def build_temp_corpus(
    entries: DataFrame, queries: DataFrame, unit_key: tuple[str, ...] = DOCUMENT_KEY
) -> Corpus:
    """Build a corpus in scratch space from the ``with_term_counts`` entries that these queries need."""
    term_filter = _term_pushdown_filter(_explode_query_terms(queries))
    materialized = materialize(
        entries if term_filter is None else entries.filter(is_header() | term_filter)
    )
    size, total_length = compute_corpus_statistics(
        materialized.filter(is_header())
    ).first()
    return Corpus(
        materialized, size, total_length, unit_key, is_narrowed=term_filter is not None
    )


def _document_term_counts(documents: DataFrame, unit_key: tuple[str, ...]) -> DataFrame:
    texts = ensure_parallelism(
        documents.select(*unit_key, "doc_content", *LABEL_COLUMNS)
    )
    return _with_term_count_array(texts, searchable_text()).drop("doc_content")


def build_document_entries(
    documents: DataFrame, unit_key: tuple[str, ...] = DOCUMENT_KEY
) -> DataFrame:
    """Build the index entries for whole documents."""
    return _explode_term_counts(_document_term_counts(documents, unit_key))


def build_passage_entries(passages: DataFrame) -> DataFrame:
    """Build the index entries for passages. Header rows keep the passage text so that results can quote it."""
    entries = with_term_counts(passages.drop("word_count"), "chunk_text")
    return entries.withColumn("chunk_text", F.when(is_header(), F.col("chunk_text")))


def build_temp_document_corpus(
    documents: DataFrame, queries: DataFrame, unit_key: tuple[str, ...] = DOCUMENT_KEY
) -> Corpus:
    """Like ``build_temp_corpus``, for whole documents. Each is stored as one row, so its entries stay contiguous."""
    units = _document_term_counts(documents, unit_key)
    term_values = _collect_term_values(_explode_query_terms(queries))
    if term_values:
        filtered_runs = F.filter(
            "_runs",
            lambda run: run["term"].isNull() | run["term"].isin(term_values["term"]),
        )
        units = units.withColumn("_runs", filtered_runs)
    materialized = materialize(units)
    size, total_length = compute_corpus_statistics(materialized).first()
    return Corpus(
        _explode_term_counts(materialized),
        size,
        total_length,
        unit_key,
        is_narrowed=term_values is not None,
        is_by_unit=True,
    )


def _get_postings(corpus: Corpus, terms: DataFrame) -> DataFrame:
    postings = corpus.entries.filter(~is_header())
    if corpus.is_narrowed:
        return postings
    term_filter = _term_pushdown_filter(terms, "shard" in postings.columns)
    return (
        filter_by_keys(postings, terms, "term")
        if term_filter is None
        else postings.filter(term_filter)
    )


def search(
    corpus: Corpus, queries: DataFrame, k: int, candidate_filter: Column | None = None
) -> DataFrame:
    """Return the top ``k`` candidate units per query, ranked by rounded ``score`` and then by unit key.

    Postings are partitioned by unit, so each query's scores are summed within a partition and common
    terms cause no shuffle skew. For a large corpus or many queries, ``contenders`` prunes
    the units that are fully scored, using tiles whose size is independent of corpus size and query count.
    """
    terms = _explode_query_terms(queries)
    avg_doc_length = corpus.total_length / corpus.size if corpus.total_length else 1.0
    term_freq = F.col("term_count")
    doc_freq = F.count("*")
    saturation = (
        term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("doc_length") / avg_doc_length))
    )
    idf = F.log(1 + (corpus.size - doc_freq + 0.5) / (doc_freq + 0.5))
    postings = _get_postings(corpus, terms).withColumn("saturation", saturation)
    upper_bound = (idf * F.max("saturation")).alias("ceiling")
    term_stats = postings.groupBy("term").agg(
        idf.alias("idf"), upper_bound, doc_freq.alias("matches")
    )
    terms_with_stats = materialize(skew_aware_join(terms, term_stats, "term"))
    weighted_terms = terms_with_stats.drop("matches")

    candidates = (
        postings if candidate_filter is None else postings.filter(candidate_filter)
    )
    if (
        corpus.size >= PRUNE_FROM_UNITS
        or (terms_with_stats.agg(F.sum("matches")).first()[0] or 0)
        >= PRUNE_FROM_MATCHES
    ):
        # Unless the corpus is pre-filtered, its postings may have been selected by a join that reordered them.
        is_clustered = corpus.is_by_unit and corpus.is_narrowed
        scores = contenders(
            candidates,
            weighted_terms,
            corpus.unit,
            k,
            _get_query_filters(queries),
            SCORE_PLACES,
            is_clustered,
        )
        return rank_top_k(scores, corpus.unit, k)
    matched = skew_aware_join(
        candidates.repartition(*corpus.unit), weighted_terms, "term"
    ).filter(passes_filters(queries))
    score = F.round(F.sum(F.col("idf") * F.col("saturation")), SCORE_PLACES).alias(
        "score"
    )
    return rank_top_k(
        matched.groupBy("query_id", *corpus.unit, *LABEL_COLUMNS).agg(score),
        corpus.unit,
        k,
    )


def rank_top_k(scores: DataFrame, unit_key: tuple[str, ...], k: int) -> DataFrame:
    """Return the top ``k`` scored rows per query with their ``hit_rank``, breaking ties by ascending key."""
    top_hits = top_k_per_group(
        scores, "query_id", [F.desc("score"), *unit_key], k, "hit_rank"
    )
    return top_hits.select(
        "query_id", "hit_rank", *(name for name in scores.columns if name != "query_id")
    )


def with_passage_text(hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``chunk_text`` to passage hits. It is joined last to keep the text out of the ranking stages."""
    hits_with_text = skew_aware_join(
        passages.select(*PASSAGE_KEY, "chunk_text"), materialize(hits), PASSAGE_KEY
    )
    return hits_with_text.select(
        "query_id", "hit_rank", *PASSAGE_KEY, "chunk_text", *LABEL_COLUMNS, "score"
    )
