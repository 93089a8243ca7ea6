"""Reconciliation of the records each load received against the rows it stored."""

import warnings
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from gaugeworks import tables
from gaugeworks.feeds import LAYOUTS
from gaugeworks.feeds.industrial import DAILY, WEEKLY, SampleFeed
from gaugeworks.feeds.solar import FETCH_KEY, filter_valid_fetches, solar_generation
from gaugeworks.functions.times import timestamp_ntz_lit, parse_ymd
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.operators.pruning import build_time_filter
from gaugeworks.operators.shapes import union_with_label, union_batches
from gaugeworks.plans import household, solar
from gaugeworks.plans.hourly import AIR, WATER, HourlyFeedConfig, HourlyJob
from gaugeworks.plans.industrial import SAMPLE_HISTORIES, load_samples
from gaugeworks.plans.registers import ReferenceTables
from gaugeworks.runtime import checkpoint, materialize, run_concurrently
from gaugeworks.sinks.history import HistoryTable
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.sources.replies import narrow_layout, read_records, record_count

LOAD_DIFFERENCES = TableSpec(
    "quarantine/load_differences",
    "feed string, run_utc timestamp_ntz, expected_rows bigint, stored_rows bigint",
)

_METRIC_COLUMNS = (
    "received",
    "admitted",
    "stored",
    "superseded",
    "expected_rows",
    "stored_rows",
)


def load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records per feed and run by outcome: stored, ignored as duplicate, refused or superseded.

    Runs the loads first, then recomputes each record's outcome from the logs. Only ``stored_rows``
    is read from the tables. Runs whose expected and stored row counts differ, e.g. after a backfill
    or a lost file, trigger a warning and are written to ``LOAD_DIFFERENCES``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reconcilers = {
        "air": partial(_reconcile_hourly, AIR),
        "water": partial(_reconcile_hourly, WATER),
        "solar": _reconcile_solar,
        "electricity": partial(
            _reconcile_full_refresh, "electricity", household.electricity_usage_load
        ),
        "bill": partial(_reconcile_full_refresh, "bill", household.energy_bills_load),
        "industrial_daily": partial(_reconcile_samples, DAILY),
        "industrial_weekly": partial(_reconcile_samples, WEEKLY),
    }

    def reconcile_feed(name: str) -> DataFrame:
        return checkpoint(union_batches(reconcilers[name](inputs, warehouse)))

    feed_counts = dict(
        zip(
            reconcilers,
            run_concurrently(
                spark, *(partial(reconcile_feed, name) for name in reconcilers)
            ),
        )
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS)
    run_counts = (
        union_with_label(feed_counts, "feed").groupBy("feed", "run_utc").agg(*totals)
    )
    differences = run_counts.filter("expected_rows != stored_rows")
    if count := warehouse.publish(LOAD_DIFFERENCES, differences).count():
        warnings.warn(
            f"{count} runs differ from the tables; see {LOAD_DIFFERENCES.name}"
        )
    return run_counts.selectExpr(
        "feed",
        "run_utc",
        "received",
        "stored",
        "received - admitted AS refused",
        "superseded",
        "admitted - stored - superseded AS ignored",
        "stored_rows",
    )


def _count_by_run(
    df: DataFrame, *metrics: str, amount: Column | str | None = None
) -> DataFrame:
    """Count rows (or sum ``amount``) per run, returning the result under each name in ``metrics``."""
    total = F.count("*") if amount is None else F.sum(amount)
    return df.groupBy("run_utc").agg(*(total.alias(name) for name in metrics))


def _base_run_counts(replies: DataFrame, history: HistoryTable) -> list[DataFrame]:
    stored_df = history.table.snapshot().read().filter("run_utc IS NOT NULL")
    return [
        replies.select("run_utc").distinct(),
        _count_by_run(stored_df, "stored_rows", amount="copies"),
    ]


def _reconcile_hourly(
    feed: HourlyFeedConfig, inputs: Inputs, warehouse: Warehouse
) -> list[DataFrame]:
    job = HourlyJob(feed, inputs.spark, inputs.root.path, warehouse.root.path)
    job.load()
    replies = inputs.log(feed.name)
    key = feed.history.key
    polled_df = materialize(
        feed.clean(replies, inputs).select(*key, "batch_hour", "run_utc")
    )
    existing_df = feed.earlier_readings(inputs).filter(
        build_time_filter(polled_df, "datetime")
    )
    return [
        *_base_run_counts(replies, job.history),
        _count_by_run(polled_df, "received", "admitted"),
        _count_by_run(
            select_rows_to_insert(polled_df, key, "batch_hour", existing_df),
            "stored",
            "expected_rows",
        ),
    ]


def _reconcile_solar(inputs: Inputs, warehouse: Warehouse) -> list[DataFrame]:
    solar.solar_merge_load(inputs.spark, inputs.root.path, warehouse.root.path)
    replies = inputs.log("solar")
    history = warehouse.history(tables.SOLAR_HISTORY)
    parsed_df = solar_generation(replies, inputs.provinces)
    generation = materialize(
        parsed_df.select(*dict.fromkeys(FETCH_KEY + history.spec.key))
    )
    valid_df = filter_valid_fetches(generation)
    return [
        *_base_run_counts(replies, history),
        _count_by_run(generation, "received"),
        _count_by_run(valid_df, "admitted"),
        _count_by_run(
            select_rows_to_insert(valid_df, history.spec.key, "run_utc"),
            "stored",
            "expected_rows",
        ),
    ]


def _reconcile_samples(
    feed: SampleFeed, inputs: Inputs, warehouse: Warehouse
) -> list[DataFrame]:
    load_samples(inputs, warehouse, feed)
    replies = feed.own(inputs.log("industrial"))
    history = warehouse.history(SAMPLE_HISTORIES[feed])
    # Records with the same run, plant and day have the same outcome, regardless of join fan-out.
    daily_counts = materialize(
        read_records(replies, narrow_layout(feed.layout, "mesurede"))
        .groupBy("run_utc", "fltplt", parse_ymd("mesurede").alias("mesurede"))
        .agg(F.count("*").alias("records"))
    )
    plants = checkpoint(
        ReferenceTables(inputs, warehouse).plants().select("fltplt", "fltpltnm")
    )
    matched_df = balanced_join(
        daily_counts, plants.select("fltplt"), ["fltplt"], "left_semi"
    )
    insert_counts = (
        select_rows_to_insert(
            balanced_join(daily_counts, plants, ["fltplt"]), history.spec.key, "run_utc"
        )
        .groupBy(daily_counts.columns)
        .agg(F.sum("records").alias("made"))
        .groupBy("run_utc")
        .agg(F.sum("records").alias("stored"), F.sum("made").alias("expected_rows"))
    )
    return [
        *_base_run_counts(replies, history),
        _count_by_run(daily_counts, "received", amount="records"),
        _count_by_run(matched_df, "admitted", amount="records"),
        insert_counts,
    ]


def _reconcile_full_refresh(
    feed: str, load: Callable[..., DataFrame], inputs: Inputs, warehouse: Warehouse
) -> list[DataFrame]:
    loaded_df = load(inputs.spark, inputs.root.path, warehouse.root.path)
    num_records = record_count(LAYOUTS[feed])
    run_counts = checkpoint(
        _count_by_run(inputs.log(feed), "received", "admitted", amount=num_records)
    )
    latest_run = run_counts.filter("received > 0").agg(F.max("run_utc")).first()[0]
    is_latest = (
        col("run_utc") == timestamp_ntz_lit(latest_run) if latest_run else lit(False)
    )
    stored_count = when(is_latest, col("received"))
    metrics = {
        "stored": stored_count,
        "expected_rows": stored_count,
        "stored_rows": when(is_latest, loaded_df.count()).cast("bigint"),
        "superseded": when(~is_latest, col("received")),
    }
    return [run_counts.withColumns(metrics)]
