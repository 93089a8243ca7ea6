"""Forecasting models for solar generation and household electricity usage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log1p, when, zeroifnull

from gaugeworks.analytics.energy import compute_monthly_city_usage
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_finite, valid
from gaugeworks.functions.times import to_month_index
from gaugeworks.models.linear import fit_least_squares, safe_expm1
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import checkpoint


def forecast_solar(history: DataFrame, held_out_from: date) -> DataFrame:
    """Forecast hourly generation per province, for every date from ``held_out_from`` onwards.

    The baseline is the trailing two-week mean for the same hour of day. A regression on the
    residual captures the persistence of recent deviations from that baseline and seasonal drift.
    """
    same_hour_window = Window.partitionBy("metro", "hour").orderBy("date")
    finite_actual = when(is_finite("actual"), col("actual"))

    def trailing_mean(days: int) -> Column:
        return zeroifnull(
            avg(finite_actual).over(same_hour_window.rowsBetween(-days, -1))
        )

    features = {
        "usual": trailing_mean(14),
        "yesterday": trailing_mean(1) - trailing_mean(14),
        "last_days": trailing_mean(3) - trailing_mean(14),
    }
    hourly_df = checkpoint(
        history.filter(all_not_null("date", "hour", "amgo"))
        .groupBy("metro", "date", "hour")
        .agg(F.sum("amgo").alias("actual"))
        .withColumns(features)
        .withColumn("departure", finite_actual - col("usual"))
    )
    is_holdout = col("date") >= lit(held_out_from)
    train_df = hourly_df.filter(~is_holdout & (col("usual") > 0))
    predicted_residual = fit_least_squares(
        train_df, list(features), "departure", intercept=False
    )
    return (
        hourly_df.filter(is_holdout)
        .withColumn("predicted", col("usual") + predicted_residual)
        .withColumn("predicted", zeroifnull(valid("predicted")))
        .select("metro", "date", "hour", "actual", "predicted")
    )


def forecast_usage(usage: DataFrame, held_out_from: date) -> DataFrame:
    """Forecast each city's monthly usage per household, from ``held_out_from`` onwards.

    The model is log-linear, with a fixed effect per city and shared seasonality and trend.
    Subtracting each city's training means from all columns removes the fixed effects, so the
    regression stays small regardless of the number of cities.
    """
    features = {"trend": to_month_index("month_start")} | {
        f"month_{month}": expr(f"int(month(month_start) = {month})")
        for month in range(2, 13)
    }
    city_window = Window.partitionBy("metro", "city")

    def training_mean(column: Column) -> Column:
        return avg(when(all_not_null("observed"), column)).over(city_window)

    is_holdout = col("month_start") >= lit(held_out_from)
    monthly_df = checkpoint(
        compute_monthly_city_usage(usage)
        .withColumnRenamed("power_use", "actual")
        .withColumn("observed", when(~is_holdout, log1p(valid("actual"))))
        .withColumns(
            {name: column - training_mean(column) for name, column in features.items()}
            | {
                "level": avg("observed").over(city_window),
                "trained": F.max(~is_holdout).over(city_window),
            }
        )
        .withColumn("departure", expr("observed - level"))
    )
    predicted_residual = fit_least_squares(
        monthly_df, list(features), "departure", intercept=False
    )
    predicted = safe_expm1(col("level") + predicted_residual)
    return monthly_df.filter(is_holdout & col("trained")).select(
        "metro", "city", "month_start", "actual", predicted.alias("predicted")
    )


def solar_day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2024, 1, 18),
) -> DataFrame:
    """Train a model to forecast each province's hourly solar generation one day ahead."""
    return forecast_solar(
        TableProvider(spark, data_dir, output_dir).solar(), held_out_from
    )


def electricity_usage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = date(2023, 8, 1),
) -> DataFrame:
    """Fit level, seasonality and trend of household electricity usage, and forecast each city."""
    return forecast_usage(
        TableProvider(spark, data_dir, output_dir).usage(), held_out_from
    )
