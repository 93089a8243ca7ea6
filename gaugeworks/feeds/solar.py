"""Hourly solar generation per province and grid operator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from gaugeworks.functions.numbers import parse_double, parse_integer
from gaugeworks.functions.times import format_trading_hour, parse_ymd
from gaugeworks.operators.joins import balanced_join
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.sources.replies import JsonLayout, read_records

LAYOUT = JsonLayout(
    "response.body.items.item", ("tradeYmd", "tradeNo", "regionNm", "amgo")
)

# Identifies a fetch: all pages and retries of one request.
FETCH_KEY = ("run_utc", "network_id", "trade_ymd")


def solar_generation(replies: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Parse one typed row per record, without validation. Unknown regions get a null ``metro``."""
    return read_records(replies, LAYOUT).select(
        *FETCH_KEY,
        "response_id",
        format_trading_hour(parse_integer("tradeNo")).alias("hour"),
        parse_ymd("tradeYmd").alias("date"),
        provinces.from_solar_name("regionNm").alias("metro"),
        parse_double("amgo").alias("amgo"),
        provinces.solar_code("regionNm").alias("region_code"),
        col("regionNm").alias("region_name"),
    )


def find_rejected_fetches(generation_df: DataFrame) -> DataFrame:
    """Count the records with an unknown region, grouped by fetch and region name."""
    unmatched_df = generation_df.filter("metro IS NULL")
    return unmatched_df.groupBy(*FETCH_KEY, "region_name").agg(
        count("*").alias("records")
    )


def filter_valid_fetches(generation_df: DataFrame) -> DataFrame:
    """Keep only the rows of fetches with no unknown regions.

    The entire fetch is rejected because a partial load would look like a complete day.
    """
    rejected_df = generation_df.filter("metro IS NULL").select(*FETCH_KEY).distinct()
    return balanced_join(generation_df, rejected_df, FETCH_KEY, "left_anti").drop(
        "region_name", "trade_ymd"
    )
