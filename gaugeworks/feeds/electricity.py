"""Monthly household electricity use per city."""

from pyspark.sql import DataFrame

from gaugeworks.functions.numbers import parse_double, parse_integer
from gaugeworks.functions.times import join_year_month
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.sources.replies import JsonLayout, read_records

LAYOUT = JsonLayout(
    "data", ("year", "month", "metro", "city", "houseCnt", "powerUsage", "bill")
)


def electricity_usage(replies: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Parse one row per record, mapping legacy province names to current and unknown to null."""
    return read_records(replies, LAYOUT).select(
        provinces.official_name("metro").alias("metro"),
        "city",
        join_year_month("year", "month").alias("year_month"),
        parse_integer("houseCnt").alias("house_count"),
        parse_double("powerUsage").alias("power_use"),
        parse_double("bill").alias("bill"),
    )
