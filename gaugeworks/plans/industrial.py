"""Industrial water jobs that build the plant directory and the daily and weekly sample histories."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import tables
from gaugeworks.feeds.industrial import (
    DAILY,
    WEEKLY,
    SampleFeed,
    parse_industrial_samples,
)
from gaugeworks.plans.backlog import find_backlog
from gaugeworks.plans.registers import ReferenceTables
from gaugeworks.plans.staging import stage_latest_batch
from gaugeworks.runtime import materialized
from gaugeworks.sinks.csv import export_csv
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs

SAMPLE_HISTORIES = {DAILY: tables.DAILY_SAMPLES, WEEKLY: tables.WEEKLY_SAMPLES}
_STAGING_SPECS = {
    DAILY: tables.DAILY_SAMPLES_STAGING,
    WEEKLY: tables.WEEKLY_SAMPLES_STAGING,
}


def load_samples(inputs: Inputs, warehouse: Warehouse, feed: SampleFeed) -> DataFrame:
    """Stage and export the latest run, merge all new runs, and return the history table.

    The merge commits last and all earlier steps are idempotent, so a failed job is safe to rerun.
    """
    history = warehouse.history(SAMPLE_HISTORIES[feed])
    staging = warehouse.table(_STAGING_SPECS[feed])

    def export_staged(staged: DataFrame) -> None:
        export_csv(staged.drop("run_utc"), warehouse.export_path(history.spec.name))

    if backlog := find_backlog(inputs, "industrial", history, own=feed.own):
        parsed = parse_industrial_samples(
            backlog.replies, ReferenceTables(inputs, warehouse).plants(), feed
        )
        with materialized(warehouse.spark, parsed) as samples:
            steps = [
                lambda: stage_latest_batch(staging, samples, "run_utc", export_staged)
            ]
            history.merge(
                samples,
                backlog.replies,
                "run_utc",
                beside=steps,
                bookmark=backlog.bookmark,
            )
    return history.read()


def plant_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the water plant directory from the plant list and the address reference table."""
    warehouse = Warehouse(spark, output_dir)
    plants = ReferenceTables(Inputs(spark, data_dir), warehouse).plants()
    return warehouse.publish(tables.PLANTS, plants, export=True)


def industrial_water_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the overlapping daily runs of every plant into the daily sample history table."""
    return load_samples(Inputs(spark, data_dir), Warehouse(spark, output_dir), DAILY)


def industrial_water_weekly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the weekly laboratory results of every plant into the weekly sample history table."""
    return load_samples(Inputs(spark, data_dir), Warehouse(spark, output_dir), WEEKLY)
