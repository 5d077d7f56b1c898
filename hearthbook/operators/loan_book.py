"""Storage for the loan book that keeps it consistent with its audit trail."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.applications import get_latest_changes, merge_changes
from hearthbook.operators.flagging import (
    to_audit_history,
    validate_flag_requests,
    mark_in_review,
    build_requested_flags,
)
from hearthbook.operators.incremental import append_new_rows
from hearthbook.operators.scaling import filter_by_keys, find_existing_keys
from hearthbook.sources import catalog
from hearthbook.sources.scratch import materialize
from hearthbook.sources.store import Commit, ConcurrentWriteError, Store


def _get_append_commits_after(commits: list[Commit], number: int) -> list[Commit]:
    return [
        commit
        for commit in commits
        if commit.number > number and not commit.is_snapshot
    ]


def _exclude_historical_flags(audit_rows: DataFrame) -> DataFrame:
    return audit_rows.filter(
        F.col("request_id").isNotNull() | F.col("change_id").isNotNull()
    )


class LoanBook:
    """Manages a store's loan table, audit trail and log of merged changes.

    Flags are merge-on-read: appending an audit row flags an application, and ``read`` returns the new
    status immediately. A crash therefore cannot leave the status and audit trail inconsistent, and a
    flag costs one small write regardless of table size. ``settle`` later compacts the statuses into
    the loan table. Each loan snapshot is labelled with the last audit and change commits it includes.

    A store that has no loans yet is initialized from ``initial_loans``.
    """

    def __init__(self, store: Store, initial_loans: DataFrame | None = None):
        self.loans = store.table(catalog.LOAN_APPLICATIONS)
        self.audit = store.table(catalog.EXCEPTION_LOGS)
        self.changes = store.table(catalog.MERGED_CHANGES)
        self._opening_loans = initial_loans

    def open(self) -> None:
        """Write the initial loans, unless the table already exists or a concurrent job creates it first."""
        if self._opening_loans is not None and not self.loans.exists():
            with suppress(ConcurrentWriteError):
                self.settle()

    def read(self) -> DataFrame:
        """Return the loans with their current status."""
        commits = self.loans.live_commits()
        last_applied_audit_commit, _ = self._reflected(commits)
        return self._with_flags(
            commits,
            _get_append_commits_after(self.audit.commits(), last_applied_audit_commit),
        )

    def import_history(self, logs: DataFrame) -> None:
        """Import an existing audit trail without changing any loan status."""
        append_new_rows(self.audit, to_audit_history(logs), ["log_id"])

    def flag(self, flags: DataFrame, key_col: str, label: str = "") -> DataFrame:
        """Append and return the flags whose ``key_col`` value (``request_id`` or ``change_id``) is new."""
        return append_new_rows(self.audit, flags, [key_col], label)

    def carry_out(self, requests: DataFrame, label: str = "") -> DataFrame:
        """Validate flag requests, record the successful ones, and return every request with its outcome."""
        validated = materialize(
            validate_flag_requests(requests, self._unflagged(self.loans.live_commits()))
        )
        self.flag(build_requested_flags(validated), "request_id", label)
        return validated

    def add(self, loans: DataFrame, label: str = "") -> None:
        """Append loans, marking as in review any that reuse an id previously flagged in this book.

        Pending flags are applied on read, so the audit trail is scanned only if some have been compacted.
        """

        def apply_existing_flags(commits: list[Commit]) -> DataFrame:
            if not self._reflected(commits)[0]:
                return loans
            return mark_in_review(
                loans,
                find_existing_keys(
                    _exclude_historical_flags(self.audit.read()),
                    loans,
                    "application_id",
                ),
            )

        self.open()
        self.loans.extend(apply_existing_flags, label)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge changes that are newer than the last merged change for their id, and return the stored loans.

        Replaying a feed therefore never reverts a flag, and a late-arriving change cannot restore a deleted loan.
        """
        version = F.struct("changed_at", "change_id")

        def get_newer_changes(commits: list[Commit]) -> DataFrame | None:
            if not commits:
                return get_latest_changes(changes)
            incoming = materialize(get_latest_changes(changes))
            existing = filter_by_keys(
                self.changes.read(commits), incoming, "application_id"
            )
            stored_versions = existing.groupBy("application_id").agg(
                F.max(version).alias("held")
            )
            is_newer = F.col("held").isNull() | (version > F.col("held"))
            newer_changes = materialize(
                incoming.join(stored_versions, "application_id", "left").filter(
                    is_newer
                )
            )
            return None if newer_changes.isEmpty() else newer_changes

        self.changes.extend(get_newer_changes)
        return self.settle()

    def settle(self) -> DataFrame:
        """Compact the loans and all pending flags and changes into one snapshot, if needed, and return it."""
        commits = self.loans.live_commits()
        commit_logs = (self.audit.commits(), self.changes.commits())
        audit_commits, change_commits = map(
            _get_append_commits_after, commit_logs, self._reflected(commits)
        )
        if len(commits) == 1 and not audit_commits and not change_commits:
            return self.loans.read(commits)

        def build_snapshot(_: DataFrame) -> DataFrame:
            if self.loans.live_commits() != commits:
                raise ConcurrentWriteError(
                    f"{self.loans.folder} changed meanwhile; run the job again"
                )
            flagged = self._with_flags(commits, audit_commits)
            return (
                merge_changes(flagged, self.changes.read(change_commits))
                if change_commits
                else flagged
            )

        last_commit_numbers = [str(log[-1].number if log else 0) for log in commit_logs]
        return self.loans.rewrite(
            build_snapshot,
            ".".join(["settled", *last_commit_numbers, uuid.uuid4().hex[:8]]),
        )

    def _unflagged(self, commits: list[Commit]) -> DataFrame:
        return (
            self.loans.read(commits)
            if commits or self._opening_loans is None
            else self._opening_loans
        )

    def _with_flags(
        self, commits: list[Commit], audit_commits: list[Commit]
    ) -> DataFrame:
        loans = self._unflagged(commits)
        return (
            mark_in_review(
                loans, _exclude_historical_flags(self.audit.read(audit_commits))
            )
            if audit_commits
            else loans
        )

    @staticmethod
    def _reflected(live_commits: list[Commit]) -> tuple[int, int]:
        prefix, *commit_numbers = (live_commits[0].label if live_commits else "").split(
            "."
        )
        return (
            (int(commit_numbers[0]), int(commit_numbers[1]))
            if prefix == "settled"
            else (0, 0)
        )
