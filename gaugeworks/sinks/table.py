"""A versioned Parquet table with a declared schema and atomic commits."""

import json
from collections.abc import Callable, Collection
from dataclasses import replace
from random import randrange

from pyspark.sql import DataFrame, DataFrameWriter

from gaugeworks.files import Location
from gaugeworks.operators.merge import upsert_rows
from gaugeworks.runtime import materialized
from gaugeworks.sinks.commits import CommitLog
from gaugeworks.sinks.snapshots import Snapshot
from gaugeworks.sinks.spec import Partition, TableSpec

# Pre-commit hook that receives the newly written rows. Raising an exception aborts the commit.
Validator = Callable[[DataFrame], None]


def append_parquet(writer: DataFrameWriter, location: Location) -> None:
    """Append to a plain Parquet directory using a random application attempt ID.

    Otherwise writes share a staging directory and would commit files left by a killed job.
    """
    writer = writer.option("mapreduce.job.application.attempt.id", randrange(1, 2**31))
    writer.parquet(location.path, mode="append")


class Table:
    """A table that writes each change to a new directory, then commits the active directory list.

    Readers see the previous snapshot until the commit completes, and a failed write needs no
    recovery. Extra keyword arguments to a write are stored as commit metadata in
    :attr:`Snapshot.notes`. Assumes a single writer.
    """

    def __init__(self, spec: TableSpec, location: Location):
        self.spec = spec
        self.location = location
        self.spark = location.spark
        self._commits = CommitLog(location / "_versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._commits.count() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version -1 is the empty table."""
        version = self._commits.count() - 1 if version is None else version
        manifest = json.loads(self._commits.note(version)) if version >= 0 else {}
        return Snapshot(self.spec, self.location, version, **manifest)

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        latest = self.snapshot()
        if latest.version < 0:
            raise FileNotFoundError(f"{self.location.path} has no complete version")
        return latest.read()

    def create_if_missing(self, initial_rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or from ``initial_rows``."""
        if not self.exists():
            arranged = initial_rows is not None and self.spec.is_arranged(initial_rows)
            self._store(initial_rows, self.snapshot(-1), arranged=arranged)

    def replace(
        self, rows: DataFrame, check: Validator | None = None, **notes
    ) -> Snapshot:
        """Overwrite the entire table with ``rows``."""
        return self._store(rows, self.snapshot(-1), check, **notes)

    def append(
        self,
        rows: DataFrame,
        onto: Snapshot | None = None,
        check: Validator | None = None,
        **notes,
    ) -> Snapshot:
        """Append ``rows`` to the ``onto`` snapshot (default: latest) without checking keys.

        Fragmented partitions are compacted in the same write, so the directory count grows with
        the number of partitions rather than the number of appends.
        """
        base = onto or self.snapshot()
        if fragmented := base.scattered():
            rows = base.read(fragmented).unionByName(
                rows.select(self.spec.column_names)
            )
        return self._store(rows, base.without(fragmented), check, **notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        check: Validator | None = None,
        arranged: bool = False,
        **notes,
    ) -> Snapshot:
        """Overwrite ``partitions`` with ``rows``, reusing the files of all other partitions.

        For ``arranged``, see :meth:`TableSpec.writer`.
        """
        return self._store(
            rows, self.snapshot().without(partitions), check, arranged, **notes
        )

    def upsert(self, rows: DataFrame) -> None:
        """Replace all stored rows that share a key with ``rows``, and insert the new keys.

        A row's key must determine its partition. Each affected partition is written once.
        """
        base, affected_partitions = self.snapshot(), set()
        with materialized(self.spark, rows.select(self.spec.column_names)) as df:
            if base.folders:
                affected_partitions = self.spec.partitions_of(df)
                df = upsert_rows(base.read(affected_partitions), df, self.spec.key)
            self.replace_partitions(df, affected_partitions)

    def _store(
        self,
        rows: DataFrame | None,
        kept: Snapshot,
        check: Validator | None = None,
        arranged: bool = False,
        **notes,
    ) -> Snapshot:
        version = self._commits.count()
        new_folders = (
            self._write(rows, f"commit={version}", arranged) if rows is not None else []
        )
        if check:
            check(replace(kept, folders=new_folders).read())
        manifest = {
            "folders": [*kept.folders, *new_folders],
            "notes": {**kept.notes, **notes},
        }
        self._commits.commit(version, json.dumps(manifest))
        return replace(kept, version=version, **manifest)

    def _write(self, rows: DataFrame, folder_name: str, arranged: bool) -> list[str]:
        folder = self.location / folder_name
        self.spec.writer(rows, arranged).mode("overwrite").parquet(folder.path)
        if self.spec.partitioning:
            return [f"{folder_name}/{partition}" for partition in folder.subfolders()]
        return [folder_name]


def find_superseded_folders(location: Location, keep_versions: int = 2) -> list[str]:
    """List data directories at or below ``location`` that no retained table version references.

    Nothing is deleted here, because a reader may still be using the files. Deletion is left to
    the retention job.
    """
    if keep_versions < 1:
        raise ValueError("the newest version must be kept")
    names = location.subfolders()
    if "_versions" not in names:
        nested = (
            find_superseded_folders(location / name, keep_versions) for name in names
        )
        return [path for paths in nested for path in paths]
    commits = CommitLog(location / "_versions")
    versions = range(commits.count())
    in_use = {
        f
        for v in versions[-keep_versions:]
        for f in json.loads(commits.note(v))["folders"]
    }
    expired_commits = {f"commit={v}" for v in versions[:-keep_versions]}.intersection(
        names
    )
    folders = (
        folder
        for name in sorted(expired_commits)
        for folder in [f"{name}/{part}" for part in (location / name).subfolders()]
        or [name]
    )
    return [(location / folder).path for folder in folders if folder not in in_use]
