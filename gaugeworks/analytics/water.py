"""Water quality reports: drinking-water limit breaches and combined industrial feeds."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr

from gaugeworks.feeds.industrial import DAILY, WEEKLY
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import valid
from gaugeworks.functions.times import date_of
from gaugeworks.operators.joins import join_as_of
from gaugeworks.operators.shapes import move_columns_first, union_with_label
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import run_concurrently
from gaugeworks.schemas import DAILY_MEASURES, WATER_MEASURES, WEEKLY_MEASURES

# Drinking-water limits (inclusive bounds): residual chlorine in mg/L, pH, turbidity in NTU.
TURBIDITY_LIMIT = 0.5
DRINKING_WATER_LIMITS = {
    "cl": (0.1, 4.0),
    "ph": (5.8, 8.5),
    "tb": (0.0, TURBIDITY_LIMIT),
}

Limits = Mapping[str, tuple[float, float]]


def count_limit_breaches(
    readings: DataFrame, limits: Limits = DRINKING_WATER_LIMITS
) -> DataFrame:
    """Count distinct clock hours measured, and in breach of each limit, per facility and date."""

    def count_distinct_hours(condition: str) -> Column:
        # A bitmask with one bit per hour of the day counts distinct hours in a single aggregation.
        return expr(f"bigint(bit_count(bit_or(if({condition}, hour_bit, 0))))")

    breach_conditions = {
        m: f"{m} NOT BETWEEN {low}D AND {high}D" for m, (low, high) in limits.items()
    }
    return (
        readings.filter(all_not_null("faculty_code", "datetime"))
        .withColumns({name: valid(name) for name in WATER_MEASURES})
        .withColumn("hour_bit", expr("shiftleft(1, hour(datetime))"))
        .filter(coalesce(*WATER_MEASURES).isNotNull())
        .groupBy("faculty_code", date_of("datetime").alias("date"))
        .agg(
            count_distinct_hours("true").alias("measured_hours"),
            *(
                count_distinct_hours(condition).alias(f"{name}_hours")
                for name, condition in breach_conditions.items()
            ),
            count_distinct_hours(" OR ".join(breach_conditions.values())).alias(
                "breach_hours"
            ),
            F.max("tb").alias("max_tb"),
        )
    )


def union_samples(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Union daily and weekly samples, labeled by ``feed``. The other feed's measures are null."""
    samples = union_with_label({"daily": daily, "weekly": weekly}, "feed")
    return move_columns_first(
        samples, "feed", "mesurede", "fltplt", "fltpltnm", "address", "add_code"
    )


def join_latest_weekly_samples(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """As-of join each dated daily sample to its plant's latest weekly means up to that date."""
    weekly_means = (
        weekly.filter(all_not_null("mesurede"))
        .groupBy("fltplt", col("mesurede").alias("weekly_date"))
        .agg(*(avg(name).alias(name) for name in WEEKLY_MEASURES))
    )
    samples = daily.filter(all_not_null("mesurede")).select(
        "fltplt", "mesurede", *DAILY_MEASURES
    )
    return join_as_of(samples, weekly_means, ["fltplt"], "mesurede", "weekly_date")


def _load_sample_histories(tables: TableProvider) -> list[DataFrame]:
    loaders = (partial(tables.samples, feed) for feed in (DAILY, WEEKLY))
    return run_concurrently(tables.spark, *loaders)


def water_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = DRINKING_WATER_LIMITS,
) -> DataFrame:
    """Count the hours in breach of drinking-water limits per facility and day."""
    return count_limit_breaches(
        TableProvider(spark, data_dir, output_dir).water(), limits
    )


def industrial_water_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the daily and weekly industrial-water histories into one table of samples."""
    return union_samples(
        *_load_sample_histories(TableProvider(spark, data_dir, output_dir))
    )


def industrial_daily_with_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each daily sample to its plant's most recent weekly laboratory result."""
    return join_latest_weekly_samples(
        *_load_sample_histories(TableProvider(spark, data_dir, output_dir))
    )
