"""Versioned Parquet tables with atomic, idempotent writes for batch and streaming jobs.

Each write goes to a new versioned subfolder and is committed only once Spark writes its
``_SUCCESS`` marker. An interrupted job therefore leaves the table unchanged, and a version that is
written twice, such as a retried micro-batch, is applied once. Concurrent writers are not supported.
Files are never overwritten or deleted; :meth:`StoredTable.superseded_paths` lists the paths that
are safe to expire.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.lookup import matching_rows, split_by_key_bitmap
from edgewalk.sources.folders import Folder

# Compact the upsert deltas once this many have accumulated.
MAX_UPSERTS = 16
# Deltas count as light while their total size is below this fraction of the base snapshot's size.
_LIGHT_SHARE = 0.5

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(\d+)-(full|added|gathered)")


class _TableVersion(NamedTuple):
    version: int
    attempt: int
    kind: str

    @property
    def name(self) -> str:
        return f"v{self.version:08d}-{self.attempt}-{self.kind}"


class StoredTable:
    """A table stored as its latest full snapshot plus the deltas written after it.

    Args:
        spark: the Spark session used for reads.
        path: the table's root folder.
        schema: the table schema as a DDL string.
        key: for upserts, the non-null primary key columns.
        merge: for upserts, the SQL aggregate expression used to merge each non-key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        merge: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._merge = dict(merge or {})
        self._complete: set[_TableVersion] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((commit.version + 1 for commit in self._current()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        commits = self._current(before)
        if not self._key or len(commits) < 2:
            return self._scan(commits)
        # Re-aggregate only the keys in the deltas, so small upserts shuffle little data.
        base = self._scan(commits[:1])
        deltas = self._scan(commits[1:])
        delta_keys = deltas.select(*self._key)
        merged = self._merged(
            base.join(delta_keys, self._key, "left_semi").unionByName(deltas)
        )
        unchanged = base.join(delta_keys, self._key, "left_anti")
        return unchanged.unionByName(merged).select(*self._schema.names)

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Scan the stored rows without merging. The result may contain duplicate keys."""
        return self._scan(self._current(before))

    def look_up(
        self, keys: CountedFrame | None, before: int | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys`` on a subset of key columns, shuffling only those rows.

        If ``keys`` is None, return all rows. In that case, if the deltas are small, base rows
        they do not affect skip the shuffle.
        """
        if keys is None and self._has_light_upserts(commits := self._current(before)):
            base = self._scan(commits[:1])
            deltas = self._scan(commits[1:])
            affected, unchanged = split_by_key_bitmap(
                base, CountedFrame(deltas, deltas.count()), self._key
            )
            return self._merged(affected.union(deltas)).unionByName(unchanged)
        return self._merged(matching_rows(self.read_unmerged(before), keys))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, version, "full")

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` without merging."""
        self._write(rows, version, "added")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``. On the table's first write, their keys must be unique.

        Compaction rewrites the full snapshot only once the deltas match or exceed its size.
        """
        commits = self._current(version)
        if len(commits) <= MAX_UPSERTS:
            self._write(rows, version, "added" if commits else "full")
            return
        base_size, *delta_sizes = (self._folder.size(commit.name) for commit in commits)
        full_rewrite = commits[0].kind != "full" or sum(delta_sizes) >= base_size
        rows = self._scan(commits if full_rewrite else commits[1:]).union(
            rows.select(*self._schema.names)
        )
        self._write(self._merged(rows), version, "full" if full_rewrite else "gathered")

    def superseded_paths(self) -> list[str]:
        """List the subfolders no longer needed to read the table or retry its latest write."""
        latest_version = self.next_version() - 1
        retained = {*self._current(), *self._current(before=latest_version)}
        older_writes = [
            write for write in self._attempts() if write.version < latest_version
        ]
        return [self._path(write) for write in older_writes if write not in retained]

    def _has_light_upserts(self, commits: Sequence[_TableVersion]) -> bool:
        if len(commits) < 2 or commits[0].kind != "full":
            return False
        base_size, *delta_sizes = (self._folder.size(commit.name) for commit in commits)
        return sum(delta_sizes) < _LIGHT_SHARE * base_size

    def _merged(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(aggregate).alias(name) for name, aggregate in self._merge.items()
        ]
        return rows.groupBy(*self._key).agg(*agg_exprs)

    def _write(self, rows: DataFrame, version: int | None, kind: str) -> None:
        version = self.next_version() if version is None else version
        prior_attempts = [
            write.attempt for write in self._attempts() if write.version == version
        ]
        write = _TableVersion(version, max(prior_attempts, default=-1) + 1, kind)
        if self._key:
            # Sort by key so lookups can skip most Parquet pages using min/max statistics.
            rows = rows.sortWithinPartitions(*self._key)
        self._folder.write(write.name, rows.to(self._schema))

    def _scan(self, commits: Sequence[_TableVersion]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, commits))

    def _path(self, write: _TableVersion) -> str:
        return f"{self._folder.path}/{write.name}"

    def _attempts(self) -> list[_TableVersion]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._folder.entries())
        )
        return sorted(
            _TableVersion(int(match[1]), int(match[2]), match[3]) for match in matches
        )

    def _is_complete(self, write: _TableVersion) -> bool:
        if write not in self._complete and self._folder.is_complete(write.name):
            self._complete.add(write)
        return write in self._complete

    def _current(self, before: int | None = None) -> list[_TableVersion]:
        """Return the last committed attempt of each version, starting at the latest full snapshot.

        A compacted (``gathered``) delta supersedes all deltas between the snapshot and itself.
        """
        commits: list[_TableVersion] = []
        for write in reversed(self._attempts()):
            if (before is None or write.version < before) and self._is_complete(write):
                if (
                    write.kind == "full"
                    or not commits
                    or commits[-1].kind != "gathered"
                ):
                    commits.append(write)
                before = write.version
                if write.kind == "full":
                    break
        return commits[::-1]
