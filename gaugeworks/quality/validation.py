"""Data quality checks on the air and water histories: row validation and arrival delays."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid
from gaugeworks.functions.places import first_word
from gaugeworks.functions.times import to_hour_index
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.shapes import union_with_label
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.runtime import run_concurrently
from gaugeworks.schemas import POLLUTANTS, WATER_MEASURES
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.tables import AIR_HISTORY, WATER_HISTORY


@dataclass(frozen=True)
class ValidationRules:
    """The site code, measure and optional address columns used to validate a history table.

    The province is parsed from ``address`` if it is set, and read from ``metro`` otherwise.
    """

    table: str
    stored: TableSpec
    code: str
    measures: tuple[str, ...]
    address: str | None = None

    def checks(self, provinces: ProvinceLookup) -> dict[str, Column]:
        """Map each check name to a condition that is true for a failing row."""
        province = first_word(self.address) if self.address else "metro"
        return {
            "null_time": isnull("datetime"),
            "null_code": isnull(self.code),
            "unknown_province": isnull(provinces.official_name(province)),
            "future_time": expr("datetime > batch_hour + INTERVAL 1 HOUR"),
            "no_values": isnull(coalesce(*self.measures)),
            "invalid_value": ~least(*map(is_valid, self.measures)),
            "repeated_key": all_not_null("rows_with_key"),
        }


RULES = (
    ValidationRules("air_history", AIR_HISTORY, "station_code", POLLUTANTS),
    ValidationRules(
        "water_history", WATER_HISTORY, "faculty_code", WATER_MEASURES, "faculty_addr"
    ),
)


def validate(
    df: DataFrame,
    rules: ValidationRules,
    provinces: ProvinceLookup,
    warehouse: Warehouse,
) -> DataFrame:
    """Quarantine the failing rows with their ``failed_checks``, and count the failures by check."""
    checks = rules.checks(provinces)
    key = ["datetime", rules.code]
    duplicate_keys_df = (
        df.filter(all_not_null(*key))
        .groupBy(key)
        .agg(count("*").alias("rows_with_key"))
        .filter("rows_with_key > 1")
    )
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_df = (
        balanced_join(df, duplicate_keys_df, key, "left", sparse=True)
        .filter(greatest(*checks.values()))
        .withColumn("failed_checks", failed_checks)
    )
    quarantine_schema = f"{rules.stored.columns}, failed_checks array<string>"
    quarantined_df = warehouse.publish(
        TableSpec(f"quarantine/{rules.table}", quarantine_schema), invalid_df
    )
    failure_counts = (
        count_if(array_contains("failed_checks", name)).alias(name) for name in checks
    )
    return (
        quarantined_df.agg(*failure_counts)
        .unpivot([], list(checks), "check_name", "failed_rows")
        .withColumn("total_rows", df.agg(count("*")).scalar())
    )


def compute_delay_distribution(
    readings: DataFrame, site_col: str, max_hours: int = 240
) -> DataFrame:
    """Count readings and sites per ``feed`` and hour of delay, with the cumulative reading share.

    Delays are clamped: readings dated after their poll count as -1, and delays beyond
    ``max_hours`` count as ``max_hours + 1``.
    """
    delay = to_hour_index("batch_hour") - to_hour_index("datetime")
    clamped_delay = greatest(least(delay, lit(max_hours + 1)), lit(-1)).cast("int")
    delays_df = (
        readings.filter(all_not_null("datetime"))
        .groupBy("feed", clamped_delay.alias("delay_hours"))
        .agg(count("*").alias("readings"), count_distinct(site_col).alias("sites"))
    )
    feed_window = Window.partitionBy("feed")
    running_total = F.sum("readings").over(feed_window.orderBy("delay_hours"))
    return delays_df.withColumn(
        "cumulative_share", running_total / F.sum("readings").over(feed_window)
    )


def history_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the schema and rows of both histories, quarantining and counting failing rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    provinces = inputs.provinces

    def validate_table(rules: ValidationRules) -> DataFrame:
        # The schema of a history in the warehouse was already validated on write.
        df = warehouse.read(rules.stored) or inputs.checked_table(rules.table)
        return validate(df, rules, provinces, warehouse)

    failure_counts = run_concurrently(
        spark, *(partial(validate_table, rules) for rules in RULES)
    )
    return union_with_label(
        {rules.table: df for rules, df in zip(RULES, failure_counts)}, "table_name"
    )


def arrival_delay_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how late readings arrive, to size the lookback window for reloads."""
    provider = TableProvider(spark, data_dir, output_dir)
    air_df = provider.air().withColumnRenamed("station_code", "site")
    water_df = provider.water().withColumnRenamed("faculty_code", "site")
    return compute_delay_distribution(
        union_with_label({"air": air_df, "water": water_df}, "feed"), "site"
    )
