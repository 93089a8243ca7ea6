"""Air quality time series: rolling means, ozone peaks, pollution episodes and gap filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lead, least

from gaugeworks.functions.numbers import is_valid, valid
from gaugeworks.functions.times import date_of, hour_start
from gaugeworks.operators.series import (
    is_consecutive_hour,
    aggregate_hourly,
    assign_run_ids,
    hourly_window,
)
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.schemas import DUST


def compute_rolling_pm_means(
    readings: DataFrame, hours: int = 24, min_hours: int = 18
) -> DataFrame:
    """Compute rolling means of hourly PM values per station over the last ``hours`` clock hours.

    A mean is null unless its window contains at least ``min_hours`` hourly values.
    """
    series = aggregate_hourly(
        readings, ["station_code"], **{name: avg(valid(name)) for name in DUST}
    )
    window = hourly_window("station_code").rangeBetween(1 - hours, 0)
    sums = series.select(
        "station_code",
        hour_start("hour").alias("hour_start"),
        *(count(name).over(window).alias(f"{name}_hours") for name in DUST),
        *(F.sum(name).over(window).alias(name) for name in DUST),
    )
    means = {
        f"{name}_{hours}h": expr(
            f"if({name}_hours >= {min_hours}, {name} / {name}_hours, NULL)"
        )
        for name in DUST
    }
    return sums.withColumns(means).drop(*DUST)


def compute_daily_ozone_peaks(
    readings: DataFrame, hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute the maximum ``hours``-hour rolling ozone mean per station and date.

    A window belongs to the date on which it ends. It needs at least ``min_hours`` hourly values,
    but its last hour may be missing.
    """
    station_window = hourly_window("station_code")
    rolling_window = station_window.rangeBetween(1 - hours, 0)
    series = aggregate_hourly(
        readings.filter(is_valid("o3")), ["station_code"], o3=avg("o3")
    )
    # Only the first few hours of a gap can end a window that still has enough values.
    last_end = least(
        lead("hour").over(station_window) - 1, col("hour") + (hours - min_hours)
    )
    window_ends = (
        series.withColumn("last_end", last_end)
        .selectExpr(
            "station_code", "o3", "posexplode(sequence(hour, last_end)) AS (idle, hour)"
        )
        .selectExpr("station_code", "hour", "if(idle = 0, o3, NULL) AS o3")
    )
    return (
        window_ends.withColumns(
            {
                "held": count("o3").over(rolling_window),
                "mean": avg("o3").over(rolling_window),
            }
        )
        .filter(col("held") >= min_hours)
        .groupBy("station_code", date_of(hour_start("hour")).alias("date"))
        .agg(count("*").alias("windows"), F.max("mean").alias(f"max_o3_{hours}h"))
    )


def find_pm_episodes(
    readings: DataFrame, threshold: float = 35.0, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` where a province's mean PM2.5 exceeds ``threshold``."""
    window = hourly_window("metro")
    hourly_means = aggregate_hourly(
        readings.filter(is_valid("pm25")), ["metro"], level=avg("pm25")
    )
    return (
        assign_run_ids(
            hourly_means.filter(col("level") > threshold),
            window,
            is_consecutive_hour(window),
        )
        .groupBy("metro", "run")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            count("*").alias("hours"),
            F.max("level").alias("peak_pm25"),
            avg("level").alias("mean_pm25"),
        )
        .filter(col("hours") >= min_hours)
        .drop("run")
    )


def interpolate_pm_gaps(readings: DataFrame, max_gap: int = 6) -> DataFrame:
    """Return hourly PM2.5 per station, linearly interpolating gaps of up to ``max_gap`` hours."""
    window = hourly_window("station_code")
    series = aggregate_hourly(
        readings.filter(is_valid("pm25")), ["station_code"], observed=avg("pm25")
    )
    hours_to_next = lead("hour").over(window) - col("hour")
    steps = expr(f"sequence(0, if(distance <= {max_gap + 1}, distance - 1, 0))")
    return (
        series.withColumns(
            {"distance": hours_to_next, "target": lead("observed").over(window)}
        )
        .withColumn("step", explode(steps))
        .withColumn("hour_start", hour_start(expr("hour + step")))
        .selectExpr(
            "station_code",
            "hour_start",
            "if(step = 0, observed, observed + (target - observed) * step / distance) AS pm25",
            "step > 0 AS filled",
        )
    )


def air_rolling_24h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rolling 24-hour means of PM10 and PM2.5 per station and hour."""
    return compute_rolling_pm_means(TableProvider(spark, data_dir, output_dir).air())


def ozone_daily_max_8h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each station's daily maximum 8-hour ozone mean."""
    return compute_daily_ozone_peaks(TableProvider(spark, data_dir, output_dir).air())


def air_pollution_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find episodes of consecutive hours with high PM2.5 in each province."""
    return find_pm_episodes(TableProvider(spark, data_dir, output_dir).air())


def air_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build hourly PM2.5 series for charts, with short gaps interpolated."""
    return interpolate_pm_gaps(TableProvider(spark, data_dir, output_dir).air())
