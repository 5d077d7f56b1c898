"""Persisted inverted indexes. Postings are sharded by term and sorted within shards, so a search reads few files."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.documents import (
    get_latest_revision_ids,
    compute_library_version,
)
from hearthbook.operators.keyword_search import (
    Corpus,
    compute_corpus_statistics,
    is_header,
    searchable_text,
    term_shard,
    with_term_counts,
)
from hearthbook.operators.scaling import (
    latest_per_key,
    filter_by_keys,
    ensure_parallelism,
)
from hearthbook.sources import catalog
from hearthbook.sources.filesystem import Location
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Commit, Store

# Target compressed size of the entries sorted by one task. They are about ten times larger in memory.
SORTED_BYTES = 16 * 1024 * 1024
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _rebalance_by_shard(entries: DataFrame) -> DataFrame:
    """Rebalance by shard to keep the file count per shard low and split shards too large for one task."""
    return entries.withColumn("shard", term_shard()).hint("rebalance", "shard")


@contextmanager
def _limit_sort_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the session's advisory partition size so shard writes are split at ``SORTED_BYTES``."""
    previous_size = spark.conf.get(_PARTITION_SIZE_SETTING)
    spark.conf.set(_PARTITION_SIZE_SETTING, SORTED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_PARTITION_SIZE_SETTING, previous_size)


def get_or_build_corpus(
    store: Store,
    name: str,
    version: str,
    entries: DataFrame,
    key_columns: tuple[str, ...],
) -> Corpus:
    """Return an indexed corpus of ``entries``, computing them only if ``version`` is not already stored."""
    table = store.table(
        replace(
            catalog.KEYWORD_INDEX.of(name), columns=_rebalance_by_shard(entries).schema
        )
    )
    live_commits = table.live_commits()
    is_current = live_commits and live_commits[0].label.rpartition(".")[0] == version
    label = (
        live_commits[0].label
        if is_current
        else f"{version}.{live_commits[0].number if live_commits else 0}"
    )
    with _limit_sort_size(entries.sparkSession):
        stored_entries = table.replace(_rebalance_by_shard(entries), label)
    computed_statistics = compute_corpus_statistics(stored_entries.filter(is_header()))
    statistics = store.table(catalog.KEYWORD_STATISTICS.of(name)).replace(
        computed_statistics, label
    )
    return Corpus(stored_entries, *statistics.first(), key_columns)


def _build_index_entries(revisions: DataFrame, revision_ids: DataFrame) -> DataFrame:
    """Build the index entries for the given ``revision_ids``."""
    selected_revisions = revisions.drop("embedding").join(
        revision_ids.select("revision_id"), "revision_id", "left_semi"
    )
    text = F.when(~F.col("is_removed"), searchable_text())
    return _rebalance_by_shard(
        with_term_counts(ensure_parallelism(selected_revisions), text)
    )


def _drop_superseded_entries(entries: DataFrame) -> DataFrame:
    headers = entries.filter(is_header())
    superseded_ids = headers.join(
        get_latest_revision_ids(headers), "revision_id", "left_anti"
    ).select("revision_id")
    return entries.join(materialize(superseded_ids), "revision_id", "left_anti").select(
        *entries.columns
    )


class KeywordIndex:
    """An inverted index with one *header* per revision, storing its length, and one *posting* per term in it.

    A refresh appends the entries of changed documents in a single write, so the index is always
    consistent and searchable, and the cost scales with the change rather than the library size. Readers
    filter out superseded revisions. A removal keeps its header as a tombstone, which prevents a
    late-arriving older revision from restoring the document.
    """

    def __init__(self, store: Store):
        self.entries = store.table(catalog.KEYWORD_INDEX)
        self.statistics = store.table(catalog.KEYWORD_STATISTICS)

    def rebuild(self, revisions: DataFrame) -> None:
        """Create or replace the index from all revisions."""
        with _limit_sort_size(revisions.sparkSession):
            self.entries.replace(
                _build_index_entries(revisions, get_latest_revision_ids(revisions))
            )
        self._store_statistics()

    def refresh(self, revisions: DataFrame, label: str = "") -> None:
        """Incrementally index revisions that are newer than their document's indexed revision, if any."""

        def build_new_entries(commits: list[Commit]) -> DataFrame | None:
            incoming_ids = get_latest_revision_ids(revisions)
            if not commits:
                return _build_index_entries(revisions, incoming_ids)
            indexed_headers = filter_by_keys(
                self.entries.read(commits).filter(is_header()),
                revisions,
                "doc_filename",
            )
            indexed_ids = get_latest_revision_ids(indexed_headers).withColumnRenamed(
                "revision_id", "held_id"
            )
            is_newer = F.col("held_id").isNull() | (
                F.col("revision_id") > F.col("held_id")
            )
            newer_ids = materialize(
                incoming_ids.join(indexed_ids, "doc_filename", "left").filter(is_newer)
            )
            return (
                None
                if newer_ids.isEmpty()
                else _build_index_entries(revisions, newer_ids)
            )

        # A streaming micro-batch has its own SparkSession, and that session runs the write.
        with _limit_sort_size(revisions.sparkSession):
            self.entries.extend(build_new_entries, label)
        self._store_statistics()

    def catch_up(self, revisions: DataFrame) -> None:
        """Run ``refresh`` on all revisions, unless neither they nor the index changed since the last catch-up."""
        version = compute_library_version(revisions)

        def marker_file() -> Location:
            return Location(
                self.entries.spark,
                f"{self.entries.commits()[-1].folder}/_COVERS.{version}",
            )

        if not (self.entries.exists() and marker_file().exists()):
            self.refresh(revisions)
            marker_file().write_text()

    def compact(self) -> None:
        """Rewrite the index without superseded revisions. Document text is not re-read."""
        if len(self.entries.live_commits()) > 1:
            with _limit_sort_size(self.entries.spark):
                self.entries.rewrite(
                    lambda entries: _rebalance_by_shard(
                        _drop_superseded_entries(entries)
                    )
                )
            self._store_statistics()

    def postings(self) -> DataFrame:
        """Return one row per current document and distinct term."""
        return self._current(self.entries.live_commits()).filter(~is_header())

    def corpus(self) -> Corpus:
        """Return the current snapshot of the index as a searchable corpus."""
        commits = self.entries.live_commits()
        stored_statistics = self.statistics.read_labelled(self._version(commits))
        statistics = (
            self._measure(commits) if stored_statistics is None else stored_statistics
        )
        return Corpus(self._current(commits), *statistics.first())

    def _current(self, commits: list[Commit]) -> DataFrame:
        entries = self.entries.read(commits)
        return _drop_superseded_entries(entries) if len(commits) > 1 else entries

    def _measure(self, commits: list[Commit]) -> DataFrame:
        headers = self.entries.read(commits).filter(is_header())
        if len(commits) > 1:
            headers = latest_per_key(headers, "doc_filename", "revision_id")
        return compute_corpus_statistics(headers.filter(~F.col("is_removed")))

    def _store_statistics(self) -> None:
        commits = self.entries.live_commits()
        self.statistics.replace(self._measure(commits), self._version(commits))

    @staticmethod
    def _version(commits: list[Commit]) -> str:
        return f"index.{commits[-1].token}" if commits else "index.empty"
