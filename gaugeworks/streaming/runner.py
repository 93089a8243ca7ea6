"""Run streaming queries that write to tables and store their checkpoints in the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse

# A backlog of readings is processed in checkpointed micro-batches of about this size.
MAX_BYTES_PER_TRIGGER = 256 << 30


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the named checkpoint.

    Returns once all available files are processed. If ``every`` is set, such as ``"5 minutes"``,
    triggers at that interval until stopped. The last micro-batch may be replayed after a restart.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", (warehouse.state(checkpoint_name) / "stream").path
        )
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )


def sync_aggregate_table(
    aggregate: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Keep a table in sync with a streaming ``aggregate``, and return its rows.

    Spark holds the running aggregates in its state store and emits the groups that changed. A
    replayed micro-batch emits the same rows, so the upsert is idempotent.
    """
    table = warehouse.table(spec)
    run_foreach_batch(
        aggregate,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        spec.name,
        every,
    )
    table.create_if_missing()
    return table.read()
