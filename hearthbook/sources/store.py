"""Parquet-backed tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new numbered subdirectory and is committed by creating the claim file for that
number, which only one writer can do. A table consists of its latest snapshot plus subsequent appends.
Data is never overwritten, moved or deleted, so readers are isolated from writers, and resolving a
table's state takes two directory listings regardless of the length of its history.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.sources.filesystem import Location
from hearthbook.sources.literals import to_struct_type, empty_table
from hearthbook.sources.scratch import new_scratch_path

_MAX_APPEND_ATTEMPTS = 5
_CLAIMS_DIR = "_claims"
_LABEL_PATTERN = r"[\w.-]*"
_COMMIT_DIR_PATTERN = re.compile(
    rf"commit=(\d+)-(snapshot|append)-[0-9a-f]+-({_LABEL_PATTERN})"
)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is not committed because another job committed to the table first."""


def owner_scoped_name(name: str, owner: str) -> str:
    """Return a per-owner table or stream name, escaping ``owner`` for safe use in paths and labels."""
    return f"{name}.{re.sub(r'[^A-Za-z0-9_]', lambda match: f'-{ord(match[0]):x}-', owner)}"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. If ``key`` is set, appends act as upserts on that key.

    Files are sorted by ``sort_by``, so filters on those columns can skip most files using Parquet statistics.
    """

    name: str
    columns: StructType | str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def of(self, owner: str) -> "TableSpec":
        """Return a copy of this spec for a separate table scoped to one owner, such as an agent."""
        return replace(self, name=owner_scoped_name(self.name, owner))


@dataclass(frozen=True, order=True)
class Commit:
    """Metadata for a committed write."""

    number: int
    folder: str
    is_snapshot: bool
    label: str

    @property
    def token(self) -> str:
        """A label-safe commit identifier that stays unique even if the table is recreated."""
        return "-".join(self.folder.rpartition("commit=")[2].split("-")[:3])


def _list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List a table's commits, oldest first.

    Data is written before its claim file, so listing the claims first ensures no claimed directory is missed.
    """
    claimed_numbers = set(Location(spark, f"{folder}/{_CLAIMS_DIR}").names())
    attempts_by_number = defaultdict(list)
    for name in Location(spark, folder).names() if claimed_numbers else ():
        if (match := _COMMIT_DIR_PATTERN.fullmatch(name)) and match[
            1
        ] in claimed_numbers:
            attempts_by_number[match[1]].append(name)
    commits = []
    for number, names in attempts_by_number.items():
        name = (
            names[0]
            if len(names) == 1
            else Location(spark, f"{folder}/{_CLAIMS_DIR}/{number}").read_text()
        )
        _, commit_type, label = _COMMIT_DIR_PATTERN.fullmatch(name).groups()
        commits.append(
            Commit(int(number), f"{folder}/{name}", commit_type == "snapshot", label)
        )
    return sorted(commits)


def _commits_from_last_snapshot(commits: list[Commit]) -> list[Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.is_snapshot),
            default=0,
        ) :
    ]


class StoredTable:
    """A table stored in a directory. Labelled writes are idempotent: each label is committed at most once."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.schema = to_struct_type(spec.columns).toNullable()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return _list_commits(self.spark, self.folder)

    def live_commits(self) -> list[Commit]:
        """Return the latest snapshot and all subsequent appends."""
        return _commits_from_last_snapshot(self.commits())

    def exists(self) -> bool:
        return bool(self.commits())

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current state of the table, or only the given commits."""
        commits = self.live_commits() if commits is None else commits
        if not commits:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        df = reader.parquet(*(commit.folder for commit in commits))
        if self.spec.key and len(commits) > 1:
            value_columns = [
                name for name in self.schema.names if name not in self.spec.key
            ]
            df = df.groupBy(*self.spec.key).agg(
                *(F.max_by(name, "commit").alias(name) for name in value_columns)
            )
        return df.select(*self.schema.names)

    def read_labelled(self, label: str) -> DataFrame | None:
        """Read the commit with this label, or return None if there is no such commit."""
        matching_commits = [
            commit for commit in self.commits() if commit.label == label
        ]
        return self.read(matching_commits[:1]) if matching_commits else None

    def read_before(self, label: str) -> DataFrame:
        """Read the state of the table just before the commit with this label."""
        earlier_commits = takewhile(
            lambda commit: commit.label != label, self.commits()
        )
        return self.read(_commits_from_last_snapshot(list(earlier_commits)))

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and read back the committed rows."""
        return self.read([self._write(df, "snapshot", label, self.commits())])

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> DataFrame:
        """Apply ``transform`` to the table and commit a new snapshot. Fails rather than lose a concurrent write."""
        commits = self.commits()
        return self.read(
            [
                self._write(
                    transform(self.read(_commits_from_last_snapshot(commits))),
                    "snapshot",
                    label,
                    commits,
                )
            ]
        )

    def append(
        self, df: DataFrame, label: str = "", *, read_back: bool = True
    ) -> DataFrame | None:
        """Append ``df`` by column name, creating the table if needed, and read back the committed rows.

        Reading back lists every partition directory written. Pass ``read_back=False`` to skip this and return None.
        """
        return self.extend(lambda _: df, label, read_back=read_back)

    def extend(
        self,
        build_df: Callable[[list[Commit]], DataFrame | None],
        label: str = "",
        *,
        read_back: bool = True,
    ) -> DataFrame | None:
        """Append the rows, if any, that ``build_df`` derives from the live commits. Rebuild and retry on write conflicts."""
        for _ in range(_MAX_APPEND_ATTEMPTS):
            commits = self.commits()
            df = build_df(_commits_from_last_snapshot(commits))
            with suppress(ConcurrentWriteError):
                written_commits = (
                    [] if df is None else [self._write(df, "append", label, commits)]
                )
                return self.read(written_commits) if read_back else None
        raise ConcurrentWriteError(
            f"{self.folder} kept changing during the write; run the job again"
        )

    def compact(self) -> None:
        """Compact the live commits into a single snapshot, so readers open fewer files."""
        if len(self.live_commits()) > 1:
            self.rewrite(lambda df: df)

    def _write(
        self, df: DataFrame, commit_type: str, label: str, prior_commits: list[Commit]
    ) -> Commit:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        if matching_commits := [
            commit for commit in prior_commits if label and commit.label == label
        ]:
            return matching_commits[0]

        number = prior_commits[-1].number + 1 if prior_commits else 1
        name = f"commit={number:09d}-{commit_type}-{uuid.uuid4().hex[:8]}-{label}"
        folder = f"{self.folder}/{name}"
        output_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.spec.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.spec.partition_by, *self.spec.sort_by
            )
        output_df.write.partitionBy(*self.spec.partition_by).parquet(folder)

        staged_claim = Location(self.spark, f"{folder}/_CLAIM")
        staged_claim.write_text(name)
        if not Location(
            self.spark, f"{self.folder}/{_CLAIMS_DIR}/{number:09d}"
        ).publish(staged_claim):
            raise ConcurrentWriteError(
                f"{self.folder} changed during the write; run the job again"
            )
        return Commit(number, folder, commit_type == "snapshot", label)


class Store:
    """Root directory for stored tables, models and streaming checkpoints. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store")
        )

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{spec.name}", spec)

    def tables_like(self, spec: TableSpec) -> list[StoredTable]:
        """Return the existing tables for this spec across all owners."""
        names = Location(self.spark, self.folder).names()
        return [
            self.table(replace(spec, name=name))
            for name in names
            if name.partition(".")[0] == spec.name
        ]

    def save_result(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df`` and read back the committed rows."""
        return self.table(TableSpec(name, df.schema)).replace(df)

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.folder}/checkpoints/{stream_name}"

    def unused_folders(self) -> list[str]:
        """List the directories that new readers do not need: superseded commits and uncommitted writes.

        If a job is currently writing, the result may include its in-progress write.
        """
        commit_folders = Location(self.spark, f"{self.folder}/*/commit=*").matches()
        table_folders = {folder.rpartition("/")[0] for folder in commit_folders}
        live_folders = {
            commit.folder
            for table_folder in table_folders
            for commit in _commits_from_last_snapshot(
                _list_commits(self.spark, table_folder)
            )
        }
        return sorted(set(commit_folders) - live_folders)
