"""Sensor fault detection: reporting gaps, stuck values and outliers relative to peer stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, when

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid, valid, is_non_constant
from gaugeworks.functions.times import to_hour_index, hour_start
from gaugeworks.operators.histograms import Histograms
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.series import (
    is_consecutive_hour,
    aggregate_hourly,
    assign_run_ids,
    equals_previous_row,
    hourly_window,
)
from gaugeworks.operators.shapes import unpivot_valid_values
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.schemas import DUST, POLLUTANTS, WATER_MEASURES


def find_reporting_gaps(
    readings: DataFrame, site_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each range of missing hours between two hours in which a site had a valid value."""
    valid_df = readings.filter(coalesce(*map(valid, measures)).isNotNull())
    return (
        aggregate_hourly(valid_df, [site_col], readings=count("*"))
        .withColumn("resumed", lead("hour").over(hourly_window(site_col)))
        .filter("resumed > hour + 1")
        .select(
            site_col,
            hour_start(expr("hour + 1")).alias("first_missing"),
            hour_start(expr("resumed - 1")).alias("last_missing"),
            expr("resumed - hour - 1").alias("missing_hours"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, site_col: str, measures: Sequence[str], min_hours: int = 6
) -> DataFrame:
    """Return runs of consecutive hours in which all valid values of a measure are equal.

    Only runs of at least ``min_hours`` are returned, which must be two or more.
    """
    constant_aggs = {
        name: when(~is_non_constant(valid(name)), F.min(valid(name)))
        for name in measures
    }
    hourly_df = unpivot_valid_values(
        aggregate_hourly(readings, [site_col], **constant_aggs),
        [site_col, "hour"],
        measures,
        "pollutant",
    )
    window = hourly_window(site_col, "pollutant")
    is_repeat = is_consecutive_hour(window) & equals_previous_row(window, "value")
    # Most values differ from both adjacent rows, so drop them early to avoid assigning run IDs.
    candidates_df = hourly_df.withColumns(
        {"repeats": is_repeat, "next": lead("value").over(window)}
    ).filter("repeats OR value = next")
    return (
        assign_run_ids(candidates_df, window, col("repeats"))
        .groupBy(site_col, "pollutant", "run")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            count("*").alias("hours"),
            F.min("value").alias("stuck_value"),
        )
        .filter(col("hours") >= min_hours)
        .drop("run")
    )


def find_peer_outliers(readings: DataFrame, mad_threshold: float = 6.0) -> DataFrame:
    """Return PM2.5 readings more than ``mad_threshold`` MADs from their peer group's median.

    A peer group shares a province and clock hour. Groups whose median absolute deviation (MAD)
    is zero produce no outliers.
    """
    group_cols = ["metro", "hour"]
    valid_df = readings.filter(
        all_not_null("metro", "datetime") & is_valid("pm25")
    ).select(
        "metro",
        "datetime",
        "station_code",
        "pm25",
        to_hour_index("datetime").alias("hour"),
    )
    peer_stats_df = Histograms.of(
        valid_df.withColumnRenamed("pm25", "value"), group_cols
    ).median_and_mad()
    return (
        balanced_join(valid_df, peer_stats_df.filter("mad > 0"), group_cols)
        .filter(expr("abs(pm25 - median)") > col("mad") * mad_threshold)
        .select(
            "metro", "datetime", "station_code", "pm25", "readings", "median", "mad"
        )
        .withColumnsRenamed(
            {"readings": "peers", "median": "peer_median", "mad": "peer_mad"}
        )
    )


def air_reporting_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find every range of hours in which an air station reported no valid reading."""
    return find_reporting_gaps(
        TableProvider(spark, data_dir, output_dir).air(), "station_code", POLLUTANTS
    )


def water_reporting_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find every range of hours in which a drinking water facility reported no valid reading."""
    readings = TableProvider(spark, data_dir, output_dir).water()
    return find_reporting_gaps(readings, "faculty_code", WATER_MEASURES)


def air_stuck_sensors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect particulate sensors that report the same value for several consecutive hours."""
    return find_stuck_runs(
        TableProvider(spark, data_dir, output_dir).air(), "station_code", DUST
    )


def air_peer_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag PM2.5 readings that are outliers within their province and hour."""
    return find_peer_outliers(TableProvider(spark, data_dir, output_dir).air())
