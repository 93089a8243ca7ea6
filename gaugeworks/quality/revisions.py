"""Detection of records that the source APIs resent with different values."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by

from gaugeworks import tables
from gaugeworks.feeds.air import parse_air_readings
from gaugeworks.feeds.bills import energy_bills
from gaugeworks.feeds.electricity import electricity_usage
from gaugeworks.feeds.solar import filter_valid_fetches, solar_generation
from gaugeworks.functions.columns import all_not_null
from gaugeworks.operators.changes import diff_rows
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.operators.pruning import build_time_filter
from gaugeworks.operators.shapes import union_with_label
from gaugeworks.plans.newest import find_latest_run
from gaugeworks.runtime import checkpoint, materialize
from gaugeworks.schemas import POLLUTANTS
from gaugeworks.sources.inputs import Inputs


def find_ignored_corrections(polled_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return polled air readings whose key exists in the history, but only with different values."""
    key = list(tables.AIR_HISTORY.key)
    reading_columns = [*key, *POLLUTANTS]
    readings_by_source = {
        "polled": polled_df.select(reading_columns),
        "stored": history_df.select(reading_columns),
    }
    corrections = checkpoint(
        union_with_label(readings_by_source, "side")
        .filter(all_not_null(*key))
        .groupBy(reading_columns)
        .agg(expr("bool_and(side = 'polled') AS unstored"))
        .filter("unstored")
    )
    stored_stats = (
        balanced_join(history_df, corrections.select(key).distinct(), key, "left_semi")
        .groupBy(key)
        .agg(
            count("*").alias("stored_rows"),
            F.min("batch_hour").alias("stored_batch_hour"),
        )
    )
    return balanced_join(
        balanced_join(polled_df, corrections, reading_columns, "left_semi"),
        stored_stats,
        key,
    )


def find_revised_solar_days(extract_df: DataFrame) -> DataFrame:
    """Summarize, per operator, province and date, the hours whose first and last fetch differ.

    Returns the number of revised hours and their stored and revised totals. Duplicates within
    a run are reduced to the hour's maximum amount, so they do not count as revisions.
    """
    day_key = ["network_id", "metro", "date"]
    return (
        extract_df.filter(all_not_null("date", "hour"))
        .groupBy(*day_key, "hour", "run_utc")
        .agg(F.max("amgo").alias("amgo"))
        .groupBy(*day_key, "hour")
        .agg(
            min_by("amgo", "run_utc").alias("old"),
            max_by("amgo", "run_utc").alias("new"),
        )
        .filter("old IS DISTINCT FROM new")
        .groupBy(day_key)
        .agg(
            count("*").alias("revised_hours"),
            F.sum("old").alias("stored_amgo"),
            F.sum("new").alias("revised_amgo"),
        )
    )


def diff_latest_refresh(
    inputs: Inputs,
    feed: str,
    transform: Callable[[DataFrame], DataFrame],
    key_columns: list[str],
) -> DataFrame:
    """Diff the latest non-empty full refresh against the previous one, if any."""
    latest_run = find_latest_run(inputs, feed)
    previous_run = (
        find_latest_run(inputs, feed, before=latest_run.time)
        if latest_run.time
        else latest_run
    )
    previous_df = transform(previous_run.replies)
    latest_df = transform(latest_run.replies)
    return diff_rows(previous_df, latest_df, key_columns)


def air_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polled air readings that the merge skipped even though their values differ."""
    inputs = Inputs(spark, data_dir)
    history_df = inputs.table("air_history")
    readings = parse_air_readings(inputs.log("air"), inputs.provinces)
    polled_df = materialize(readings.select(history_df.columns))
    # Only history rows with a polled key matter. Materialize them, as they are read three times.
    key = tables.AIR_HISTORY.key
    pruned_df = history_df.filter(build_time_filter(polled_df, "datetime"))
    existing_df = materialize(
        balanced_join(pruned_df, polled_df.select(*key).distinct(), key, "left_semi")
    )
    inserted_df = select_rows_to_insert(polled_df, key, "batch_hour", existing_df)
    return find_ignored_corrections(polled_df, existing_df.unionByName(inserted_df))


def solar_ignored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the solar history would change if refetched days overwrote stored ones."""
    inputs = Inputs(spark, data_dir)
    generation = materialize(solar_generation(inputs.log("solar"), inputs.provinces))
    return find_revised_solar_days(filter_valid_fetches(generation))


def electricity_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added, removed or revised by the latest electricity refresh."""
    inputs = Inputs(spark, data_dir)
    transform = partial(electricity_usage, provinces=inputs.provinces)
    return diff_latest_refresh(
        inputs, "electricity", transform, ["metro", "city", "year_month"]
    )


def bill_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added, removed or revised by the latest bill refresh."""
    key_columns = ["year_month", "district_code"]
    return diff_latest_refresh(
        Inputs(spark, data_dir), "bill", energy_bills, key_columns
    )
