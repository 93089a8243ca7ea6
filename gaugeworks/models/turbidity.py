"""Early-warning model for turbidity limit breaches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, zeroifnull

from gaugeworks.analytics.water import TURBIDITY_LIMIT
from gaugeworks.functions.numbers import valid
from gaugeworks.functions.times import to_hour_index, hour_start, start_of_day
from gaugeworks.models.linear import fit_logistic_regression
from gaugeworks.operators.series import aggregate_hourly, hourly_window
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import materialize

HOLDOUT_START = date(2024, 2, 13)

# Offset in NTU, added to avoid log(0) when turbidity is zero.
_TURBIDITY_FLOOR = 0.01


def predict_breaches(
    readings: DataFrame, held_out_from: date, hours_ahead: int = 3
) -> DataFrame:
    """Predict the probability of a breach in the next ``hours_ahead`` hours, per facility and hour.

    Uses logistic regression on current log turbidity and its change from the previous hour.
    Chlorine, pH and longer-term trends gave no improvement on the last week of the training period.
    Returns only hours that are within the limit, from ``held_out_from`` onwards.
    """
    facility_window = hourly_window("faculty_code")
    rise = zeroifnull(
        col("level") - avg("level").over(facility_window.rangeBetween(-1, -1))
    )
    breached = (
        F.max("tb_now").over(facility_window.rangeBetween(1, hours_ahead))
        > TURBIDITY_LIMIT
    )
    hourly_df = materialize(
        aggregate_hourly(readings, ["faculty_code"], tb_now=F.max(valid("tb")))
        .withColumn("level", log(col("tb_now") + _TURBIDITY_FLOOR))
        .withColumns({"rise": rise, "breached": breached})
        .filter(col("tb_now") <= TURBIDITY_LIMIT)
    )
    cutoff_hour = to_hour_index(start_of_day(lit(held_out_from)))
    train_df = hourly_df.filter(col("hour") + hours_ahead < cutoff_hour)
    probability = fit_logistic_regression(train_df, ["level", "rise"], "breached")
    return hourly_df.filter(col("hour") >= cutoff_hour).select(
        "faculty_code",
        hour_start("hour").alias("hour_start"),
        "tb_now",
        "breached",
        probability.alias("probability"),
    )


def water_turbidity_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train a model to predict turbidity breaches up to three hours ahead."""
    return predict_breaches(
        TableProvider(spark, data_dir, output_dir).water(), held_out_from
    )
