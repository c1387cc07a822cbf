"""Output tables with atomic commits, which stay readable if a write is interrupted.

A table is a directory of numbered *commits*, each a regular Spark output directory. A commit becomes
visible once Spark writes its ``_SUCCESS`` marker, and is never modified or deleted afterwards.
Replacing a table adds a full commit that supersedes all earlier ones; appends and upserts add a
commit containing only the change. Compaction merges small change commits into one that supersedes
them without rewriting the full commit. Commits before the latest full one can be expired at any time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from papertwine.runtime import resolve_hadoop_path

# Above this many active commits, an append or upsert first compacts the earlier changes.
MAX_CHANGE_COMMITS = 16
# Compaction also rewrites the full commit once the changes reach this fraction of its size.
REWRITE_SHARE = 1 / 16

_COMMIT_NAME_PATTERN = re.compile(r"(\d{8})-(full|merged|change)(?:-(.+))?")


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    kind: str
    label: str | None
    path: str

    @property
    def is_full(self) -> bool:
        """Whether this commit is a full snapshot of the table."""
        return self.kind == "full"


@dataclass(frozen=True)
class Table:
    """A table at ``path``, Parquet by default, configured by ``format``, ``options`` and ``schema``.

    ``key`` lists the columns that :meth:`upsert` matches on. A write with a ``label`` is skipped
    if the latest commit has the same label, which makes retries idempotent.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(self._finished_newest_first())

    def last_label(self) -> str | None:
        """Return the label of the latest completed commit."""
        return next((commit.label for commit in self._finished_newest_first()), None)

    def has_label(self, label: str) -> bool:
        """Return whether any completed, unexpired commit has ``label``."""
        return any(
            map(self._is_finished, (c for c in self._started() if c.label == label))
        )

    def is_fragmented(self) -> bool:
        """Return whether the next append or upsert will trigger compaction."""
        return len(self._current()) > MAX_CHANGE_COMMITS

    def needs_rewrite(self) -> bool:
        """Return whether compaction is due and will rewrite the whole table."""
        commits = self._current()
        if len(commits) <= MAX_CHANGE_COMMITS:
            return False
        base_bytes = self._bytes(commits[:1])
        change_bytes = self._bytes(commits[1:])
        return not commits[0].is_full or change_bytes >= REWRITE_SHARE * base_bytes

    def size(self) -> int:
        """Return the total size of the active commits in bytes."""
        return self._bytes(self._current())

    def folders(self) -> list[str]:
        """Return the directories of the active commits, oldest first."""
        return [commit.path for commit in self._current()]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self._current()
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no finished output in {self.path}")
            return self.spark.read.schema(self.schema).parquet()
        changes = [commit for commit in commits if not commit.is_full]
        if not (self.key and changes):
            return self._load(commits)
        rows = self._latest_changes(changes)
        upserted = rows.filter(~col("_deleted")).drop("_deleted", "_commit")
        if not commits[0].is_full:
            return upserted
        base = self._load(commits[:1])
        unchanged = base.join(rows.select(*self.key), list(self.key), "left_anti")
        return unchanged.unionByName(upserted).select(base.columns)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "full", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts")
        self._compact()
        self._write(rows, "change", label)

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all rows with matching keys, and remove the ``deleted`` keys."""
        if not self.key:
            raise ValueError("a table without a key takes appends")
        self._compact()
        change = rows.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            change = change.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            change.withColumn("_commit", lit(self._next_number())), "change", label
        )

    def _compact(self) -> None:
        if not self.is_fragmented():
            return
        if self.needs_rewrite():
            self._commit(self.read(), "full", self.last_label())
        else:
            changes = self._current()[1:]
            merged = self._latest_changes(changes) if self.key else self._load(changes)
            self._commit(merged, "merged", self.last_label())

    def _bytes(self, commits: Sequence[Commit]) -> int:
        locations = (resolve_hadoop_path(self.spark, commit.path) for commit in commits)
        return sum(
            file_system.getContentSummary(path).getLength()
            for file_system, path in locations
        )

    def _latest_changes(self, changes: Sequence[Commit]) -> DataFrame:
        rows = self._load(changes)
        if len(changes) == 1:
            return rows
        latest = rows.groupBy(*self.key).agg(F.max("_commit").alias("_commit"))
        return rows.join(latest, [*self.key, "_commit"], "left_semi").select(
            rows.columns
        )

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.options)
        if self.schema:
            is_upsert = self.key and not commits[0].is_full
            metadata_ddl = ", _deleted BOOLEAN, _commit INT" if is_upsert else ""
            reader = reader.schema(self.schema + metadata_ddl)
        return reader.load([commit.path for commit in commits])

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> None:
        if label is None or label != self.last_label():
            self._commit(rows, kind, label)

    def _commit(self, rows: DataFrame, kind: str, label: str | None) -> None:
        commit_name = "-".join(
            filter(None, [f"{self._next_number():08d}", kind, label])
        )
        writer = rows.write.format(self.format).options(**self.options)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.path}/{commit_name}")

    def _current(self) -> list[Commit]:
        commits = []
        for commit in self._finished_newest_first():
            if commit.is_full or not commits or commits[-1].kind != "merged":
                commits.append(commit)
            if commit.is_full:
                break
        return commits[::-1]

    def _finished_newest_first(self) -> Iterator[Commit]:
        return filter(self._is_finished, reversed(self._started()))

    def _is_finished(self, commit: Commit) -> bool:
        file_system, marker = resolve_hadoop_path(self.spark, f"{commit.path}/_SUCCESS")
        return file_system.exists(marker)

    def _next_number(self) -> int:
        """Return the next commit number, skipping any used by incomplete writes."""
        return 1 + max((commit.number for commit in self._started()), default=0)

    def _started(self) -> list[Commit]:
        file_system, table_dir = resolve_hadoop_path(self.spark, self.path)
        entries = (
            file_system.listStatus(table_dir) if file_system.exists(table_dir) else []
        )
        matches = (
            _COMMIT_NAME_PATTERN.fullmatch(entry.getPath().getName())
            for entry in entries
        )
        return sorted(
            Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match
        )
