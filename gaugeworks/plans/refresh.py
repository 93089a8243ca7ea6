"""Entry points that load every feed and rebuild every dashboard table."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gaugeworks import tables
from gaugeworks.operators.shapes import union_with_label
from gaugeworks.plans import household, industrial, solar
from gaugeworks.plans.hourly import (
    AIR,
    DEFAULT_AS_OF,
    WATER,
    HourlyFeedConfig,
    HourlyJob,
)
from gaugeworks.runtime import run_concurrently
from gaugeworks.sinks.snapshots import Snapshot
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs

# Loads one feed and publishes its tables. Called with (spark, data_dir, output_dir).
FeedLoader = Callable[[SparkSession, str, str], object]

# Output table of each refresh job.
OUTPUTS = {
    "plant_directory": tables.PLANTS,
    "air_hourly_load": tables.AIR_HISTORY,
    "water_hourly_load": tables.WATER_HISTORY,
    "industrial_water_daily_load": tables.DAILY_SAMPLES,
    "industrial_water_weekly_load": tables.WEEKLY_SAMPLES,
    "electricity_usage_load": tables.ELECTRICITY_USAGE,
    "energy_bills_load": tables.ENERGY_BILLS,
    "solar_merge_load": tables.SOLAR_HISTORY,
    "air_current_by_metro": tables.AIR_CURRENT,
    "air_last_7_days": tables.AIR_RECENT,
    "water_current_by_metro": tables.WATER_CURRENT,
    "water_last_7_days": tables.WATER_RECENT,
    "electricity_by_region": tables.REGIONAL_ELECTRICITY,
    "bills_by_district": tables.DISTRICT_BILLS,
    "solar_by_region": tables.REGIONAL_SOLAR,
}


def refresh_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all feeds concurrently, publish their tables and return each job's row count.

    A failed feed does not stop the others, and its dashboard tables are left unchanged.
    Failures are raised together at the end. Rerunning is safe: history tables skip replies
    that were already applied, and every other table is overwritten.
    """
    warehouse = Warehouse(spark, output_dir)
    _run_feeds_concurrently(_feeds(as_of), data_dir, warehouse)
    row_count = count("*").alias("row_count")
    counts = {
        job: warehouse.table(spec).read().agg(row_count)
        for job, spec in OUTPUTS.items()
    }
    return union_with_label(counts, "job")


def update_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh all feeds, append new solar runs, and report the rows added and removed per table.

    Tables stay readable throughout. Only directories written or dropped by the update are compared.
    """
    warehouse = Warehouse(spark, output_dir)
    outputs = OUTPUTS | {"solar_append_load": tables.SOLAR_FETCHES}
    before = {job: warehouse.table(spec).snapshot() for job, spec in outputs.items()}
    with solar.decoding(Inputs(spark, data_dir)) as decoder:
        loaders = _feeds(as_of) | {
            "solar": partial(solar.solar_by_region, decoder=decoder),
            "solar fetches": partial(solar.solar_append_load, decoder=decoder),
        }
        _run_feeds_concurrently(loaders, data_dir, warehouse)
    after = {job: warehouse.table(spec).snapshot() for job, spec in outputs.items()}
    return union_with_label(
        {job: _count_row_changes(before[job], after[job]) for job in outputs}, "job"
    )


def _feeds(as_of: date) -> dict[str, FeedLoader]:
    return {
        "air": partial(_refresh_hourly_feed, AIR, as_of),
        "water": partial(_refresh_hourly_feed, WATER, as_of),
        "electricity": household.electricity_by_region,
        "bills": household.bills_by_district,
        "solar": solar.solar_by_region,
        "plants": industrial.plant_directory,
        "daily samples": industrial.industrial_water_daily_load,
        "weekly samples": industrial.industrial_water_weekly_load,
    }


def _run_feeds_concurrently(
    loaders: Mapping[str, FeedLoader], data_dir: str, warehouse: Warehouse
) -> None:
    failures: dict[str, Exception] = {}

    def refresh_feed(name: str) -> None:
        try:
            loaders[name](warehouse.spark, data_dir, warehouse.root.path)
        except Exception as error:
            failures[name] = error

    run_concurrently(
        warehouse.spark, *(partial(refresh_feed, name) for name in loaders)
    )
    if failures:
        raise ExceptionGroup(
            f"failed feeds: {', '.join(sorted(failures))}", [*failures.values()]
        )


def _refresh_hourly_feed(
    feed: HourlyFeedConfig,
    as_of: date,
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
) -> None:
    job = HourlyJob(feed, spark, data_dir, output_dir)
    job.load()
    job.publish_current()
    job.publish_recent(as_of)


def _count_row_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return one row with both snapshots' row counts and the number of rows added and removed."""
    removed_df = before.unshared_with(after).read().withColumn("change", lit(-1))
    added_df = after.unshared_with(before).read().withColumn("change", lit(1))
    before_df = before.read().select(lit(1).alias("held"))
    return (
        removed_df.unionByName(added_df)
        .groupBy(before.spec.column_names)
        .agg(F.sum("change").alias("net"))
        .select("net")
        .unionByName(before_df, allowMissingColumns=True)
        .selectExpr(
            "count(held) AS rows_before",
            "count(held) + zeroifnull(sum(net)) AS rows_after",
            "zeroifnull(sum(greatest(net, 0))) AS rows_added",
            "zeroifnull(sum(greatest(-net, 0))) AS rows_removed",
        )
    )
