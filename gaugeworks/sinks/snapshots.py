"""Immutable snapshots of a table at a given version."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from gaugeworks.files import Location
from gaugeworks.sinks.spec import Partition, TableSpec

# A partition is compacted once it has this many folders or is unchanged for this many versions.
COMPACTION_THRESHOLD = 24


@dataclass(frozen=True)
class Snapshot:
    """A table version made of immutable ``commit=<n>`` or ``commit=<n>/<partition>`` folders.

    ``notes`` holds metadata committed atomically with the rows, such as a job's progress.
    """

    spec: TableSpec
    location: Location
    version: int = -1
    folders: Collection[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others' folders."""
        selected_folders = (
            f
            for f in self.folders
            if partitions is None or self._partition(f) in partitions
        )
        df = self.spec.scan(self.location, selected_folders)
        if partitions is not None and self.spec.partitioning:
            df = df.filter(self.spec.partitioning.is_among(partitions))
        return df.select(self.spec.column_names)

    def without(self, partitions: Collection[Partition]) -> Snapshot:
        remaining_folders = [
            folder
            for folder in self.folders
            if self._partition(folder) not in partitions
        ]
        return replace(self, folders=remaining_folders)

    def unshared_with(self, other: Snapshot) -> Snapshot:
        """Return a snapshot of only the folders that are not in ``other``."""
        return replace(self, folders=sorted({*self.folders} - {*other.folders}))

    def partitions_from(self, start_date: date) -> set[Partition]:
        """Return the partitions on or after ``start_date``, for a table partitioned by date."""
        dates = filter(None, self._versions_by_partition())
        # Years beyond 9999 are written with a plus sign.
        return {
            value
            for value in dates
            if value >= start_date.isoformat() or value.startswith("+")
        }

    def changed_after(self, version: int) -> set[Partition]:
        """Return the partitions written to after ``version``."""
        return {
            partition
            for partition, versions in self._versions_by_partition().items()
            if max(versions) > version
        }

    def scattered(self) -> set[Partition]:
        """Return partitions to compact: those with many folders, or several and no recent write."""
        return {
            partition
            for partition, versions in self._versions_by_partition().items()
            if len(versions) >= COMPACTION_THRESHOLD
            or len(versions) > 1
            and self.version - max(versions) >= COMPACTION_THRESHOLD
        }

    def _versions_by_partition(self) -> dict[Partition, list[int]]:
        versions = defaultdict(list)
        for folder in self.folders:
            versions[self._partition(folder)].append(
                int(folder.split("/")[0].split("=")[1])
            )
        return versions

    def _partition(self, folder: str) -> Partition:
        partitioning = self.spec.partitioning
        return partitioning.value_of(folder.split("/")[1]) if partitioning else None
