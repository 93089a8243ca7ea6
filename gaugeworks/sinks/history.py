"""An insert-only table that applies every API response exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.files import Location
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.operators.pruning import build_pruning_filter
from gaugeworks.runtime import alongside, run_concurrently
from gaugeworks.sinks.snapshots import Snapshot
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.table import Table

_LEDGER_SPEC = TableSpec(
    "replies", "run_utc timestamp_ntz, response_id bigint", ("run_utc", "response_id")
)


class HistoryTable:
    """An insert-only ``table`` with a ledger of the responses that each load has applied.

    The table's commit records the ledger version, so a load is atomic even if interrupted. The
    ledger prevents rows with a null key, which match nothing, from being inserted twice. It is
    read only for responses that are no later than the last applied run.

    Stored rows have two internal columns hidden from readers: ``run_utc``, the run that inserted
    the row (null for seed rows), and ``copies``, the number of original rows it represents.
    """

    def __init__(self, spec: TableSpec, location: Location, state_dir: Location):
        self.spec = spec
        self.spark = location.spark
        stored_schema = f"{spec.columns}, run_utc timestamp_ntz, copies bigint"
        self.table = Table(replace(spec, columns=stored_schema), location)
        # The ledger uses the table's partition granularity, which suits how often its feed runs.
        ledger_partitioning = replace(spec.partitioning, source="run_utc")
        self._ledger = Table(
            replace(_LEDGER_SPEC, partitioning=ledger_partitioning),
            state_dir / _LEDGER_SPEC.name,
        )

    def exists(self) -> bool:
        return self.table.exists()

    def create_if_missing(self, seed_df: DataFrame | None = None) -> None:
        """Create the history if it does not exist, either empty or seeded from ``seed_df``."""
        self.table.create_if_missing(seed_df and to_seed_rows(seed_df))

    def read(self, since: date | None = None) -> DataFrame:
        """Read all rows or, for a history partitioned by day, those from ``since`` onward."""
        snapshot = self.table.snapshot()
        return snapshot.read(since and snapshot.partitions_from(since)).select(
            self.spec.column_names
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the stored rows whose timestamp occurs in ``rows``."""
        snapshot = self.table.snapshot()
        time_col = self.spec.partitioning.source
        if not snapshot.folders:
            return self.read()
        partitions, time_filter = run_concurrently(
            self.spark,
            lambda: self.spec.partitions_of(rows),
            lambda: build_pruning_filter(time_col, rows.select(time_col)),
        )
        return (
            snapshot.read(partitions).filter(time_filter).select(self.spec.column_names)
        )

    def last_run(self) -> datetime | None:
        """Return the latest ``run_utc`` among the applied responses."""
        iso_timestamp = self.table.snapshot().notes.get("last_run")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def unapplied(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose ``run_utc`` and ``response_id`` are not in the ledger."""
        applied_df = self._applied().read(self._ledger.spec.partitions_of(rows))
        return rows.join(applied_df, list(_LEDGER_SPEC.key), "left_anti")

    def merge(
        self,
        rows: DataFrame,
        responses: DataFrame,
        batch: str,
        *,
        null_safe: bool = False,
        beside: Sequence[Callable[[], object]] = (),
        **notes,
    ) -> None:
        """Insert the ``rows`` whose key is new, and record their ``responses`` as applied.

        ``rows`` carry the ``run_utc`` and ``response_id`` of their response. The result is the same
        as merging them one ``batch`` value at a time; see :func:`select_rows_to_insert`.

        The actions in ``beside`` run concurrently. The merge commits only after they all succeed.
        """
        key, last_run = self.spec.key, self.last_run()
        with alongside(self.spark, *beside) as wait_for_actions:
            if (
                last_run
                and (rows.agg(F.min("run_utc")).first()[0] or datetime.max) <= last_run
            ):
                rows = self.unapplied(rows)
            inserts_df, ledger_metadata = run_concurrently(
                self.spark,
                lambda: select_rows_to_insert(
                    rows, key, batch, self.read_near(rows), null_safe=null_safe
                ),
                lambda: self._enter(responses),
            )
            self.table.append(
                _with_single_copy(inserts_df),
                check=lambda _: wait_for_actions(),
                **ledger_metadata,
                **notes,
            )

    def append(self, rows: DataFrame, responses: DataFrame, **notes) -> None:
        """Append ``rows`` without a key check, and record their ``responses`` as applied."""
        self.table.append(_with_single_copy(rows), **self._enter(responses), **notes)

    def _enter(self, responses: DataFrame) -> dict:
        """Write ``responses`` to the ledger and return the metadata for the table's commit.

        The responses count as applied only once that metadata is committed.
        """
        responses = responses.select(*_LEDGER_SPEC.key)
        last_run = self.last_run() or datetime.min
        min_run, max_run = responses.agg(F.min("run_utc"), F.max("run_utc")).first()
        if min_run is None:
            return {}
        new_responses = self.unapplied(responses) if min_run <= last_run else responses
        ledger_snapshot = self._ledger.append(new_responses, onto=self._applied())
        return {
            "ledger": ledger_snapshot.version,
            "last_run": max(max_run, last_run).isoformat(),
        }

    def _applied(self) -> Snapshot:
        return self._ledger.snapshot(self.table.snapshot().notes.get("ledger", -1))


def to_seed_rows(rows: DataFrame) -> DataFrame:
    """Add the internal history columns for seed rows: a null ``run_utc`` and ``copies`` of 1."""
    return _with_single_copy(
        rows.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS run_utc")
    )


def _with_single_copy(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "1L AS copies")
