"""Detailed reports on energy usage, charges and solar generation."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.places import strip_first_word, first_word
from gaugeworks.functions.times import to_month_index, parse_year_month
from gaugeworks.operators.series import is_consecutive_hour, hourly_window
from gaugeworks.operators.shapes import move_columns_first
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.schemas import CHARGES


def compute_monthly_city_usage(usage: DataFrame) -> DataFrame:
    """Compute mean household usage per province, city and month, skipping null usage."""
    grouped = _group_by_month(usage.filter(all_not_null("power_use")), "metro", "city")
    return grouped.agg(avg("power_use").alias("power_use"))


def compute_year_over_year(usage: DataFrame) -> DataFrame:
    """Compare each city's monthly usage with a year earlier and its trailing 12-month mean."""
    window = Window.partitionBy("metro", "city").orderBy("month")
    return (
        compute_monthly_city_usage(usage)
        .withColumn("month", to_month_index("month_start"))
        .withColumn(
            "power_use_year_before",
            F.max("power_use").over(window.rangeBetween(-12, -12)),
        )
        .withColumn("year_ratio", try_divide("power_use", "power_use_year_before"))
        .withColumn("trailing_12m", avg("power_use").over(window.rangeBetween(-11, 0)))
        .drop("month")
    )


def join_usage_with_bills(
    regional_usage: DataFrame, district_bills: DataFrame
) -> DataFrame:
    """Inner-join mean usage and mean charges by city and month."""
    total = expr(" + ".join(f"double({name})" for name in CHARGES))
    usage = _group_by_month(regional_usage, "iso_code", "city").agg(
        avg("power_use").alias("power_use")
    )
    charges = _group_by_month(district_bills, "iso_code", "city").agg(
        avg("electricity").alias("electricity"), avg(total).alias("total_charges")
    )
    joined = usage.join(charges, ["iso_code", "city", "month_start"])
    return joined.withColumn("charge_per_kwh", try_divide("electricity", "power_use"))


def roll_up_leaf_districts(district_bills: DataFrame) -> DataFrame:
    """Roll up mean charges by town, province and nation.

    If a town has ward-level rows for a month, they are used instead of its town-level rows.
    """
    town_month_keys = ["iso_code", "town", "year_month"]
    is_ward = coalesce(strip_first_word("city") != "", lit(False))
    subtotals = (
        district_bills.filter(all_not_null("iso_code"))
        .withColumns({"town": first_word("city"), "is_ward": is_ward})
        .groupBy(*town_month_keys, "is_ward")
        .agg(
            count("*").alias("n"), *(expr(f"sum(double({c})) AS {c}") for c in CHARGES)
        )
    )
    has_wards = F.max("is_ward").over(Window.partitionBy(town_month_keys))
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'nation' END"
    )
    rolled_up = (
        subtotals.withColumn("has_wards", has_wards)
        .filter("is_ward = has_wards")
        .rollup("iso_code", "town")
        .agg(
            expr(level_sql).alias("level"),
            F.sum("n").alias("bills"),
            *(expr(f"sum({name}) / sum(n) AS avg_{name}") for name in CHARGES),
        )
    )
    return move_columns_first(rolled_up, "level")


def compute_daily_solar_peaks(solar: DataFrame) -> DataFrame:
    """Compute the daily peak, peak hour (1 to 24) and maximum ramp-up per operator and province."""
    keys = ["network_id", "metro", "date"]
    window = hourly_window(*keys)
    hourly_delta = when(
        is_consecutive_hour(window), col("amount") - lag("amount").over(window)
    )
    return (
        solar.filter(all_not_null("date", "hour", "amgo"))
        .withColumn("hour", expr("if(hour = '00:00:00', 24, int(left(hour, 2)))"))
        .groupBy(*keys, "hour")
        .agg(F.max("amgo").alias("amount"))
        .withColumns(
            {
                "rise": hourly_delta,
                "peak": F.max("amount").over(Window.partitionBy(keys)),
            }
        )
        .groupBy(keys)
        .agg(
            F.max("amount").alias("peak_amgo"),
            expr("min(hour) FILTER (WHERE amount = peak)").alias("peak_hour"),
            expr("count_if(amount > 0)").alias("producing_hours"),
            F.max("rise").alias("steepest_rise"),
        )
    )


def _group_by_month(df: DataFrame, *keys: str) -> GroupedData:
    with_month = df.withColumn("month_start", parse_year_month("year_month"))
    return with_month.filter(all_not_null(*keys, "month_start")).groupBy(
        *keys, "month_start"
    )


def electricity_year_over_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each city's year-over-year electricity usage ratio and trailing 12-month mean."""
    return compute_year_over_year(TableProvider(spark, data_dir, output_dir).usage())


def city_usage_and_bills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each city's monthly electricity usage with its charges and derive the charge per kWh."""
    tables = TableProvider(spark, data_dir, output_dir)
    return join_usage_with_bills(tables.regional_usage(), tables.district_bills())


def bills_leaf_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up charges from city to nation without double-counting cities and their wards."""
    return roll_up_leaf_districts(
        TableProvider(spark, data_dir, output_dir).district_bills()
    )


def solar_daily_peaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily solar peak, producing hours and max ramp-up per grid operator and province."""
    return compute_daily_solar_peaks(TableProvider(spark, data_dir, output_dir).solar())
