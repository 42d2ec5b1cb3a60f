"""Keyed Parquet tables with atomic, versioned commits.

Plain Parquet can't be updated in place, and a failed overwrite loses the old rows. Here each
version is written to a new directory and is committed only once Spark has marked it complete::

    0000000000-snapshot/    full snapshot
    0000000001-changes/     rows inserted, updated or deleted in version 1

A failed write therefore leaves the previous version readable, and retrying the last commit is a
no-op. This provides the idempotency a streaming sink needs when a batch is replayed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import BooleanType, StructType

from pricetide.operators.relational import keep_first
from pricetide.operators.skew import join_lookup
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import materialize
from pricetide.runtime.session import empty_dataframe
from pricetide.schemas import LONG, build_schema
from pricetide.sources.formats import overwrite_output

# Write the ``_SUCCESS`` marker even if the cluster has disabled it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class _MergeOnReadTable(ABC):
    """Base class for tables that merge versioned records into one row per key at read time."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 10

    @abstractmethod
    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""

    def _unfinished(self, version: int | None) -> int | None:
        """Return the version to write, or None if this is a replay of the last commit."""
        next_version = self.next_version()
        if version is None:
            return next_version
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is past step {version}; was a checkpoint reset?"
            )
        return version if version >= next_version else None

    def _entries(self, subdirs: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, _version=LONG, _deleted=BooleanType())
        if not subdirs:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in subdirs)
        )

    def _current(self, entries_df: DataFrame) -> DataFrame:
        latest_df = keep_first(entries_df, self.keys, desc("_version"), "_deleted")
        return latest_df.filter("NOT _deleted").select(self.schema.names)

    def _changes(
        self, upserts: DataFrame, deletes: DataFrame | None, version: int
    ) -> DataFrame:
        changes_df = self._stamped(upserts, version)
        return (
            changes_df
            if deletes is None
            else changes_df.union(self._stamped(deletes, version, True))
        )

    def _stamped(self, df: DataFrame, version: int, deleted: bool = False) -> DataFrame:
        metadata_exprs = f"{version}L AS _version", f"{deleted} AS _deleted"
        return df.to(self.schema).selectExpr("*", *metadata_exprs)


class VersionedTable(_MergeOnReadTable):
    """A table that is read in full and compacted to a snapshot every ``snapshot_every`` commits."""

    def next_version(self) -> int:
        version_dirs = self._folders()
        return _parse_version(version_dirs[-1]) + 1 if version_dirs else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``."""
        version_dirs = self._folders(before)
        entries_df = self._entries(version_dirs)
        return (
            self._current(entries_df)
            if len(version_dirs) > 1
            else entries_df.select(self.schema.names)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        version = self._unfinished(version)
        if version is not None:
            self._write(self._stamped(df, version), version, "snapshot")

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``deletes`` and then ``upserts`` in a single atomic commit."""
        version = self._unfinished(version)
        if version is None:
            return
        version_dirs = self._folders()
        changes_df = self._changes(upserts, deletes, version)
        if not version_dirs:
            self.replace(upserts, version)
        elif len(version_dirs) >= self.snapshot_every:
            self.replace(
                self._current(self._entries(version_dirs).union(changes_df)), version
            )
        else:
            self._write(changes_df, version, "changes")

    def _folders(self, before: int | None = None) -> list[str]:
        """List the directories of the latest committed snapshot and all later commits."""
        version_dirs: list[str] = []
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            in_range = before is None or _parse_version(name) < before
            if in_range and filesystem.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                version_dirs.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return version_dirs

    def _write(self, entries_df: DataFrame, version: int, commit_type: str) -> None:
        overwrite_output(
            entries_df,
            f"{self.path}/{version:010d}-{commit_type}",
            "parquet",
            **_SUCCESS_MARKER_OPTIONS,
        )


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(_MergeOnReadTable):
    """A large table where each commit reads, writes and compacts only the affected partitions.

    ``partition`` is a SQL expression that derives an integer partition ID from the keys. A version
    is committed by writing a manifest that maps each partition to the versions holding its records.
    """

    partition: str

    def next_version(self) -> int:
        latest_dir = self._latest()
        return 0 if latest_dir is None else int(latest_dir) + 1

    def partitions_of(self, df: DataFrame) -> set[int]:
        return {
            part_id for (part_id,) in df.selectExpr(self.partition).distinct().collect()
        }

    def read(
        self, before: int | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``.

        ``touched_by`` holds distinct values of enough key columns to determine their partitions.
        Only those partitions are scanned, and only matching rows are shuffled and returned.
        """
        manifest = self._manifest(before)
        if touched_by is None:
            return self._current(self._entries_in(manifest, manifest))
        entries_df = self._entries_in(manifest, self.partitions_of(touched_by))
        return self._current(
            join_lookup(entries_df, touched_by, touched_by.columns, "left_semi")
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``deletes`` and then ``upserts`` in a single atomic commit."""
        version = self._unfinished(version)
        if version is None:
            return
        changes_df, manifest = (
            materialize(self._changes(upserts, deletes, version)),
            self._manifest(),
        )
        to_compact = {
            part_id
            for part_id, commits in manifest.items()
            if len(commits) >= self.snapshot_every
        }
        to_compact = to_compact and to_compact & self.partitions_of(changes_df)
        if to_compact:
            needs_compaction = expr(self.partition).isin(sorted(to_compact))
            compacted_df = self._current(
                self._entries_in(manifest, to_compact).union(
                    changes_df.filter(needs_compaction)
                )
            )
            changes_df = changes_df.filter(~needs_compaction).union(
                self._stamped(compacted_df, version)
            )

        version_dir = f"{self.path}/{version:010d}"
        partitioned_df = changes_df.withColumn("part", expr(self.partition)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(version_dir, "overwrite", "part")
        manifest = {
            part_id: commits
            for part_id, commits in manifest.items()
            if part_id not in to_compact
        }
        for name in filesystem.list_names(self.spark, version_dir):
            manifest.setdefault(int(name.removeprefix("part=")), []).append(version)
        filesystem.write_json(
            self.spark, f"{version_dir}/{_MANIFEST}", list(manifest.items())
        )

    def _latest(self, before: int | None = None) -> str | None:
        """Return the directory name of the latest committed version, if any."""
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            in_range = before is None or int(name) < before
            if in_range and filesystem.exists(
                self.spark, f"{self.path}/{name}/{_MANIFEST}"
            ):
                return name
        return None

    def _manifest(self, before: int | None = None) -> dict[int, list[int]]:
        latest_dir = self._latest(before)
        if latest_dir is None:
            return {}
        return dict(
            filesystem.read_json(self.spark, f"{self.path}/{latest_dir}/{_MANIFEST}")
        )

    def _entries_in(
        self, manifest: Mapping[int, list[int]], partitions: Iterable[int]
    ) -> DataFrame:
        part_versions = (
            (part_id, version)
            for part_id in partitions
            for version in manifest.get(part_id, [])
        )
        return self._entries(
            [f"{version:010d}/part={part_id}" for part_id, version in part_versions]
        )


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
