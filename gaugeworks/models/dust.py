"""PM2.5 forecasting, and imputation for readings without a PM2.5 measurement.

Both models are fitted on a log scale, because particulate levels vary multiplicatively and
spikes would dominate an untransformed fit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    hour,
    isnull,
    lit,
    log,
    log1p,
    zeroifnull,
)

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid, valid
from gaugeworks.functions.times import to_hour_index, hour_start, start_of_day
from gaugeworks.models.linear import fit_least_squares, safe_expm1
from gaugeworks.operators.series import aggregate_hourly, hourly_window
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import materialize

HOLDOUT_START = date(2024, 2, 13)

# The resolution at which each gas is reported, in ppm.
_GAS_RESOLUTIONS = {"so2": 0.001, "co": 0.1, "o3": 0.001, "no2": 0.001}

# Encode the hour of day as Fourier terms with 24-hour and 12-hour periods.
_DAILY_FOURIER_TERMS = {
    f"{func}_{k}": f"{func}({k} * hour_of_day * pi() / 12)"
    for k in (1, 2)
    for func in ("sin", "cos")
}


def forecast_dust(
    readings: DataFrame, held_out_from: date, hours_ahead: int = 6
) -> DataFrame:
    """Forecast hourly PM2.5 per station, for every hour from ``held_out_from`` onwards.

    A pooled regression across all stations predicts the change from the current value. Features
    capture that value's deviation from the station's rolling and long-term means, and the
    station's daily seasonality. No feature uses future data, and a new station starts with
    neutral feature values.
    """
    station_window = hourly_window("station_code")
    expanding_frame = (Window.unboundedPreceding, 0)
    # Offset of the most recent hour with the same hour of day as the forecast target.
    seasonal_offset = -(-hours_ahead % 24)

    def mean_minus_current(column: str, start: int, end: int) -> Column:
        return zeroifnull(
            avg(column).over(station_window.rangeBetween(start, end)) - col("level")
        )

    features = {
        "last_hours": mean_minus_current("level", -2, 0),
        "last_day": mean_minus_current("level", -23, 0),
        "all_time": mean_minus_current("level", *expanding_frame),
        "usual_now": expr("usual - level"),
        "usual_then": mean_minus_current("usual", seasonal_offset, seasonal_offset),
    }
    hourly_df = materialize(
        aggregate_hourly(
            readings.filter(is_valid("pm25")), ["station_code"], pm25_now=avg("pm25")
        )
        .selectExpr("*", "log1p(pm25_now) AS level", "pmod(hour, 24) AS hour_of_day")
        .withColumn(
            "usual",
            avg("level").over(
                hourly_window("station_code", "hour_of_day").rowsBetween(
                    *expanding_frame
                )
            ),
        )
        .withColumn(
            "actual",
            F.max("pm25_now").over(
                station_window.rangeBetween(hours_ahead, hours_ahead)
            ),
        )
        .withColumns(features)
    ).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _DAILY_FOURIER_TERMS.items())
    )
    cutoff_hour = to_hour_index(start_of_day(lit(held_out_from)))
    train_df = hourly_df.filter(col("hour") + hours_ahead < cutoff_hour).selectExpr(
        "*", "log1p(actual) - level AS change"
    )
    predicted_change = fit_least_squares(
        train_df, [*features, *_DAILY_FOURIER_TERMS], "change"
    )
    return hourly_df.filter(col("hour") >= cutoff_hour).select(
        "station_code",
        hour_start("hour").alias("hour_start"),
        "pm25_now",
        "actual",
        safe_expm1(col("level") + predicted_change).alias("predicted"),
    )


def impute_dust(readings: DataFrame, held_out_from: date) -> DataFrame:
    """Estimate PM2.5 for each reading from PM10, gas concentrations and the hour of day."""
    features = {"coarse": log1p("pm10")} | {
        n: expr(sql) for n, sql in _DAILY_FOURIER_TERMS.items()
    }
    for gas, resolution in _GAS_RESOLUTIONS.items():
        features[f"log_{gas}"] = zeroifnull(log(valid(gas) + resolution))
        features[f"lacks_{gas}"] = isnull(valid(gas)).cast("double")
    features_df = (
        readings.filter(all_not_null("datetime") & is_valid("pm10"))
        .withColumn("hour_of_day", hour("datetime"))
        .withColumns(features)
        .withColumn("measured", valid("pm25"))
        .withColumn("held_out", col("datetime") >= start_of_day(lit(held_out_from)))
    )
    train_df = features_df.filter("NOT held_out").withColumn("fine", log1p("measured"))
    estimated = safe_expm1(fit_least_squares(train_df, list(features), "fine"))
    return features_df.select(
        "datetime",
        "station_code",
        "pm10",
        "measured",
        "held_out",
        estimated.alias("estimated"),
    )


def air_pm25_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train a six-hour-ahead PM2.5 model and forecast each station over the holdout period."""
    return forecast_dust(
        TableProvider(spark, data_dir, output_dir).air(), held_out_from
    )


def air_pm25_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train a model to impute PM2.5 from a reading's other pollutants."""
    return impute_dust(TableProvider(spark, data_dir, output_dir).air(), held_out_from)
