"""Estimate each station's multiplicative PM2.5 bias relative to its province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gaugeworks.functions.numbers import is_valid
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.series import aggregate_hourly
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import materialize

_STATION_KEYS = ["metro", "station_code"]
_HOUR_KEYS = ["metro", "hour"]


def fit_station_factors(readings: DataFrame, passes: int = 10) -> DataFrame:
    """Model PM2.5 as a station factor multiplied by the province's hourly level.

    Simple station means would be biased because stations cover different hours. Factors are
    initialised to 1, and each iteration updates the levels and then the factors.

    Readings are pre-aggregated per station and hour, and repartitioned by station once. Each
    iteration joins the levels to those rows and shuffles only partial sums per province and hour.
    """
    valid_df = readings.filter(is_valid("pm25") & (col("pm25") > 0))
    hourly_df = materialize(
        aggregate_hourly(valid_df, _STATION_KEYS, n=count("*"), total=F.sum("pm25"))
    )
    levels = hourly_df.groupBy(_HOUR_KEYS).agg(expr("sum(total) / sum(n) AS level"))
    station_window = Window.partitionBy(_STATION_KEYS)
    factor = F.sum("total").over(station_window) / F.sum(expr("n * level")).over(
        station_window
    )
    by_station = (
        hourly_df.repartition(*_STATION_KEYS)
        .sortWithinPartitions(_STATION_KEYS)
        .persist()
    )
    try:
        # Materialise the cache first; Spark only reuses its partitioning once it is populated.
        by_station.count()
        for _ in range(passes - 1):
            levels = (
                balanced_join(by_station, levels, _HOUR_KEYS)
                .withColumn("factor", factor)
                .groupBy(_HOUR_KEYS)
                .agg(expr("sum(total) / sum(n * factor) AS level"))
            )
        with_levels = balanced_join(hourly_df, levels, _HOUR_KEYS)
    finally:
        by_station.unpersist()
    return with_levels.groupBy(_STATION_KEYS).agg(
        F.sum("n").alias("readings"), expr("sum(total) / sum(n * level) AS factor")
    )


def air_station_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each station's PM2.5 bias relative to its province."""
    return fit_station_factors(TableProvider(spark, data_dir, output_dir).air())
