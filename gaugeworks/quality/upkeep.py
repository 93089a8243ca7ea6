"""Air history maintenance: compaction, correction upserts and incremental summary refresh."""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, xxhash64

from gaugeworks import tables
from gaugeworks.feeds.air import parse_air_readings
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import valid
from gaugeworks.functions.times import batch_hour, date_of, timestamp_ntz_lit
from gaugeworks.operators.joins import find_hot_key_hashes
from gaugeworks.operators.merge import select_latest_batch_per_key
from gaugeworks.operators.pruning import build_pruning_filter
from gaugeworks.operators.runs import (
    RUN_CHECKSUM_SCHEMA,
    find_changed_runs,
    compute_run_checksums,
)
from gaugeworks.plans.hourly import AIR, HourlyJob
from gaugeworks.runtime import checkpoint, materialized, run_concurrently
from gaugeworks.schemas import AIR_POLLED_SCHEMA
from gaugeworks.sinks.history import HistoryTable, to_seed_rows
from gaugeworks.sinks.spec import TableSpec, by_day
from gaugeworks.sinks.table import Table
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs

CORRECTED_AIR = replace(tables.AIR_HISTORY, name="raw_data/air_quality_corrected")
_CORRECTED_RUNS = TableSpec(f"state/{CORRECTED_AIR.name}/runs", RUN_CHECKSUM_SCHEMA)
NULL_KEY_AIR = TableSpec(
    "quarantine/air_readings_without_key",
    AIR_POLLED_SCHEMA,
    ("batch_hour",),
    by_day("batch_hour"),
)
STATION_DAILY_SUMMARY = TableSpec(
    "analytics/daily_air_quality_by_station",
    "station_code string, date date, readings bigint, added_readings bigint, "
    "avg_pm10 double, avg_pm25 double, max_pm25 double",
    ("station_code", "date"),
    by_day("date"),
)

# Rows held in memory by one compaction task, and therefore roughly the maximum rows per file.
ROWS_PER_TASK = 500_000


def deduplicate_readings(rows: DataFrame, dedup_cols: list[str]) -> DataFrame:
    """Deduplicate rows on ``dedup_cols`` after range partitioning by those columns.

    Nearly all readings are distinct, so map-side aggregation would hold a whole input split in
    memory for no benefit. Only hot keys, which would skew a task, are pre-aggregated.
    """

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(dedup_cols).agg(
            F.min("batch_hour").alias("batch_hour"),
            expr("if(count(run_utc) = count(*), min(run_utc), NULL) AS run_utc"),
            F.sum("copies").alias("copies"),
        )

    num_partitions = max(ceil(rows.count() / ROWS_PER_TASK), 1)
    if num_partitions > 1 and (
        hot_hashes := find_hot_key_hashes(rows, dedup_cols, num_partitions)
    ):
        is_hot = xxhash64(*dedup_cols).isin(hot_hashes)
        rows = rows.filter(~is_hot).unionByName(
            aggregate_duplicates(rows.filter(is_hot))
        )
    return aggregate_duplicates(rows.repartitionByRange(num_partitions, *dedup_cols))


def compact(history: HistoryTable, seed_df: DataFrame) -> DataFrame:
    """Deduplicate the history, keeping each reading's earliest ``batch_hour`` and total ``copies``.

    Only date partitions changed since the last compaction are rewritten; a history that does not
    exist yet is seeded from ``seed_df``. The new files are committed for reports and later merges
    only if the sum of ``copies`` matches that of the input.
    """
    old_snapshot = history.table.snapshot()
    changed_dates = old_snapshot.changed_after(old_snapshot.notes.get("compacted", -1))
    rows = (
        old_snapshot.read(changed_dates) if history.exists() else to_seed_rows(seed_df)
    )
    dedup_cols = [name for name in history.spec.column_names if name != "batch_hour"]
    # The timestamp is the first column, so each date spans few tasks and needs no second shuffle.
    deduped_df = deduplicate_readings(rows, dedup_cols)

    def reconcile_counts(written_df: DataFrame) -> None:
        output_count, input_count = (
            df.agg(F.sum("copies")).first()[0] for df in (written_df, rows)
        )
        if output_count != input_count:
            raise RuntimeError(
                f"the compacted table accounts for {output_count} of {input_count} rows"
            )

    new_snapshot = history.table.replace_partitions(
        deduped_df,
        changed_dates,
        reconcile_counts,
        arranged=True,
        compacted=old_snapshot.version + 1,
    )
    return new_snapshot.read().drop("run_utc")


def apply_corrections(table: Table, quarantine_table: Table, polled: DataFrame) -> None:
    """Upsert complete polls in batch order. Null-key rows match nothing and are quarantined."""
    key = table.spec.key
    run_concurrently(
        table.spark,
        lambda: table.upsert(
            select_latest_batch_per_key(
                polled.filter(all_not_null(*key)), key, "batch_hour"
            )
        ),
        lambda: quarantine_table.upsert(polled.filter(~all_not_null(*key))),
    )


def station_days(rows: DataFrame) -> DataFrame:
    """Aggregate particulate statistics per station and date, and count readings added by runs."""
    return (
        rows.filter(all_not_null("station_code", "datetime"))
        .groupBy("station_code", date_of("datetime").alias("date"))
        .agg(
            count("*").alias("readings"),
            count("run_utc").alias("added_readings"),
            avg(valid("pm10")).alias("avg_pm10"),
            avg(valid("pm25")).alias("avg_pm25"),
            F.max(valid("pm25")).alias("max_pm25"),
        )
    )


def refresh_station_daily_summary(summary: Table, history: HistoryTable) -> None:
    """Recompute the summary for the ``history`` date partitions changed since the last refresh.

    No other partition is read. The refresh is idempotent, and an interrupted one is redone on the
    next call.
    """
    snapshot = history.table.snapshot()
    if stale_dates := snapshot.changed_after(
        summary.snapshot().notes.get("history_version", -1)
    ):
        daily_df = station_days(snapshot.read(stale_dates))
        summary.replace_partitions(
            daily_df, stale_dates, history_version=snapshot.version
        )
    summary.create_if_missing()


def air_history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the air history into a few files per day and remove duplicate rows."""
    job = HourlyJob(AIR, spark, data_dir, output_dir)
    return compact(job.history, AIR.earlier_readings(job.inputs))


def air_upsert_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a corrected air history in which later polls overwrite stored readings.

    Polls are replayed from the earliest one that has changed, so that a backfilled poll cannot
    undo a later correction.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(CORRECTED_AIR)
    state_table = warehouse.table(_CORRECTED_RUNS)
    if not table.exists():
        table.create_if_missing(AIR.readings_to_copy(inputs))
    runs_df = checkpoint(compute_run_checksums(inputs.log("air")))
    changed_runs_df = (
        find_changed_runs(runs_df, state_table.read())
        if state_table.exists()
        else runs_df
    )
    if replay_from := changed_runs_df.agg(F.min(batch_hour())).first()[0]:
        replay_filter = build_pruning_filter(
            "run_utc",
            runs_df.filter(batch_hour() >= timestamp_ntz_lit(replay_from)).select(
                "run_utc"
            ),
        )
        readings = parse_air_readings(
            inputs.log("air", only=replay_filter), inputs.provinces
        )
        with materialized(spark, readings) as polled:
            apply_corrections(table, warehouse.table(NULL_KEY_AIR), polled)
        state_table.replace(runs_df)
    return table.read()


def air_daily_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily station summary for the dates that have new rows."""
    job = HourlyJob(AIR, spark, data_dir, output_dir)
    summary = job.warehouse.table(STATION_DAILY_SUMMARY)
    job.load()
    refresh_station_daily_summary(summary, job.history)
    return summary.read()
