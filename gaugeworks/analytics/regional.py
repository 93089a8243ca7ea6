"""Reports that combine feeds. Each feed is aggregated first to avoid join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from gaugeworks.analytics.summaries import (
    summarize_air,
    summarize_electricity,
    summarize_solar,
    summarize_water,
)
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import safe_corr
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.schemas import columns_ddl
from gaugeworks.sinks.spec import TableSpec

DAILY_DASHBOARD = TableSpec(
    "analytics/regional_daily_dashboard",
    "date date, metro string, iso_code string, "
    "air_readings bigint, water_readings bigint, solar_readings bigint, "
    f"{columns_ddl(('pm10', 'pm25', 'o3', 'cl', 'ph', 'tb'), 'double', 'avg_')}, total_amgo double",
)


def join_daily_summaries(
    air: DataFrame, water: DataFrame, solar: DataFrame, provinces: ProvinceLookup
) -> DataFrame:
    """Full-outer-join the daily air, water and solar summaries by province and date."""
    keys = ["grain", "period_start", "metro", "iso_code"]
    count_cols = ["air_readings", "water_readings", "solar_readings"]
    summaries = (
        summarize_air(air, provinces, ["day"]),
        summarize_water(water, provinces, ["day"]),
        summarize_solar(solar, provinces, ["day"]),
    )
    air, water, solar = (
        df.withColumnRenamed("readings", name)
        for df, name in zip(summaries, count_cols)
    )
    joined = air.join(water, keys, "full").join(solar, keys, "full")
    return (
        joined.fillna(0, count_cols)
        .withColumnRenamed("period_start", "date")
        .drop("grain")
    )


def compute_energy_balance(
    solar: DataFrame, regional_usage: DataFrame, provinces: ProvinceLookup
) -> DataFrame:
    """Compute solar generation, household usage (in MWh) and their ratio per month and province."""
    generation = summarize_solar(solar, provinces, ["month"]).selectExpr(
        "period_start AS month_start", "metro", "total_amgo AS solar_mwh"
    )
    usage = summarize_electricity(regional_usage).selectExpr(
        "month_start", "metro", "total_usage / 1000 AS household_mwh"
    )
    joined = generation.join(usage, ["month_start", "metro"], "full")
    return joined.withColumn("solar_share", try_divide("solar_mwh", "household_mwh"))


def regress_solar_on_pm(
    air: DataFrame, solar: DataFrame, provinces: ProvinceLookup, min_days: int = 3
) -> DataFrame:
    """Compute the correlation and least-squares fit of daily generation on PM2.5 per province."""
    pm25_col = "avg_pm25"
    generation_col = "total_amgo"
    fits = (
        summarize_air(air, provinces, ["day"])
        .join(summarize_solar(solar, provinces, ["day"]), ["period_start", "metro"])
        .filter(all_not_null(pm25_col, generation_col))
        .groupBy("metro")
        .agg(
            count("*").alias("days"),
            safe_corr(pm25_col, generation_col).alias("correlation"),
            regr_slope(generation_col, pm25_col).alias("slope"),
            regr_intercept(generation_col, pm25_col).alias("intercept"),
        )
    )
    is_valid_fit = expr(f"days >= {min_days} AND correlation IS NOT NULL")
    stat_cols = ("correlation", "slope", "intercept")
    return fits.withColumns({name: when(is_valid_fit, col(name)) for name in stat_cols})


def regional_daily_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish air quality, water quality and solar generation per province and day."""
    tables = TableProvider(spark, data_dir, output_dir)
    dashboard = join_daily_summaries(
        tables.air(), tables.water(), tables.solar(), tables.provinces
    )
    return tables.warehouse.publish(DAILY_DASHBOARD, dashboard)


def regional_energy_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each province's monthly solar generation with its household electricity usage."""
    tables = TableProvider(spark, data_dir, output_dir)
    return compute_energy_balance(
        tables.solar(), tables.regional_usage(), tables.provinces
    )


def air_solar_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress daily solar generation on PM2.5 for each province."""
    tables = TableProvider(spark, data_dir, output_dir)
    return regress_solar_on_pm(tables.air(), tables.solar(), tables.provinces)
