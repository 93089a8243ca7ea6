"""Air quality grades on Korea's four-level public reporting scale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, greatest

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import valid
from gaugeworks.functions.times import date_of, truncate_to_period
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.schemas import DUST

GRADES = ("good", "moderate", "bad", "very_bad")

# Inclusive upper bounds of the first three grades: gases in ppm, PM in micrograms per cubic meter.
BAND_LIMITS = {
    "so2": (0.02, 0.05, 0.15),
    "co": (2.0, 9.0, 15.0),
    "o3": (0.03, 0.09, 0.15),
    "no2": (0.03, 0.06, 0.2),
    "pm10": (30.0, 80.0, 150.0),
    "pm25": (15.0, 35.0, 75.0),
}


def compute_daily_grades(readings: DataFrame) -> DataFrame:
    """Compute the ``grade`` (0 to 3) per station and date, determined by the worst pollutant.

    Particulate matter is graded on its daily mean and gases on their daily maximum.
    """

    def grade_pollutant(name: str) -> Column:
        return expr(
            " + ".join(f"int({name} > {limit}D)" for limit in BAND_LIMITS[name])
        )

    keys = ["metro", "station_code", "date"]
    return (
        readings.withColumn("date", date_of("datetime"))
        .filter(all_not_null(*keys))
        .groupBy(keys)
        .agg(
            *(
                (avg if name in DUST else F.max)(valid(name)).alias(name)
                for name in BAND_LIMITS
            )
        )
        .select(*keys, greatest(*map(grade_pollutant, BAND_LIMITS)).alias("grade"))
        .filter(all_not_null("grade"))
    )


def air_grade_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count station-days in each air quality grade per province and month."""
    counts = (
        expr(f"count_if(grade = {n}) AS {name}_days") for n, name in enumerate(GRADES)
    )
    return (
        compute_daily_grades(TableProvider(spark, data_dir, output_dir).air())
        .groupBy("metro", truncate_to_period("date", "month").alias("month_start"))
        .agg(count("*").alias("station_days"), *counts)
    )
