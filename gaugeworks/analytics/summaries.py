"""Daily, weekly and monthly aggregates per province, for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from gaugeworks.feeds.industrial import DAILY
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import valid
from gaugeworks.functions.places import first_word
from gaugeworks.functions.times import date_of, parse_year_month
from gaugeworks.operators.periods import GRAINS, summarize_by_period
from gaugeworks.operators.shapes import move_columns_first
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.schemas import CHARGES, DAILY_MEASURES, POLLUTANTS, WATER_MEASURES


def summarize_air(
    readings: DataFrame, provinces: ProvinceLookup, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Average the valid values of each pollutant per period and known province."""
    normalized = readings.select(
        provinces.official_name("metro").alias("metro"),
        date_of("datetime").alias("date"),
        *(valid(name).alias(name) for name in POLLUTANTS),
    )
    return _add_iso_code(
        summarize_by_period(normalized, ["metro"], means=POLLUTANTS, grains=grains),
        provinces,
    )


def summarize_water(
    readings: DataFrame, provinces: ProvinceLookup, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Average the valid values and count facilities per period and known province."""
    normalized = readings.select(
        provinces.official_name(first_word("faculty_addr")).alias("metro"),
        date_of("datetime").alias("date"),
        "faculty_code",
        *(valid(name).alias(name) for name in WATER_MEASURES),
    )
    summary = summarize_by_period(
        normalized, ["metro"], means=WATER_MEASURES, site="faculty_code", grains=grains
    )
    return _add_iso_code(summary, provinces).withColumnRenamed("sites", "facilities")


def summarize_samples(samples: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Average the daily measures and count plants per period and known province."""
    normalized = samples.withColumnRenamed("mesurede", "date").withColumn(
        "metro", provinces.official_name(first_word("address"))
    )
    summary = summarize_by_period(
        normalized, ["metro"], means=DAILY_MEASURES, site="fltplt"
    )
    renamed = summary.withColumnsRenamed({"readings": "samples", "sites": "plants"})
    return _add_iso_code(renamed, provinces)


def summarize_solar(
    history: DataFrame, provinces: ProvinceLookup, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Sum generation across all grid operators per period and province."""
    return _add_iso_code(
        summarize_by_period(history, ["metro"], totals=["amgo"], grains=grains),
        provinces,
    )


def summarize_electricity(regional_usage: DataFrame) -> DataFrame:
    """Compute the household count, total usage and mean bill per month and province."""
    return (
        regional_usage.withColumn("month_start", parse_year_month("year_month"))
        .filter(all_not_null("metro", "month_start"))
        .groupBy("month_start", "metro", "iso_code")
        .agg(
            count("*").alias("city_rows"),
            F.sum("house_count").alias("households"),
            F.sum("total_usage").alias("total_usage"),
            avg("bill").alias("avg_bill"),
        )
    )


def summarize_bills(district_bills: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Average charges per month and province. A city listed with its wards is double-counted."""
    return (
        district_bills.filter(all_not_null("iso_code"))
        .groupBy(
            "year_month", "iso_code", provinces.official_name("metro").alias("metro")
        )
        .agg(
            count("*").alias("bills"),
            *(avg(name).alias(f"avg_{name}") for name in CHARGES),
        )
    )


def _add_iso_code(summary: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    with_iso_code = provinces.tag(summary, "iso_code")
    return move_columns_first(
        with_iso_code, "grain", "period_start", "metro", "iso_code"
    )


def air_period_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean air quality per province by day, week and month."""
    tables = TableProvider(spark, data_dir, output_dir)
    return summarize_air(tables.air(), tables.provinces)


def water_period_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean chlorine, pH and turbidity per province by day, week and month."""
    tables = TableProvider(spark, data_dir, output_dir)
    return summarize_water(tables.water(), tables.provinces)


def industrial_water_period_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean industrial-water quality per province by day, week and month."""
    tables = TableProvider(spark, data_dir, output_dir)
    return summarize_samples(tables.samples(DAILY), tables.provinces)


def solar_period_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute total solar generation per province by day, week and month."""
    tables = TableProvider(spark, data_dir, output_dir)
    return summarize_solar(tables.solar(), tables.provinces)


def electricity_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute household electricity usage and the mean bill per province and month."""
    return summarize_electricity(
        TableProvider(spark, data_dir, output_dir).regional_usage()
    )


def bills_monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean electricity, heating and water charges per province and month."""
    tables = TableProvider(spark, data_dir, output_dir)
    return summarize_bills(tables.district_bills(), tables.provinces)
