"""Hourly air quality: six pollutants per monitoring station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions.numbers import parse_double
from gaugeworks.functions.times import batch_hour, parse_clock24
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.schemas import POLLUTANTS
from gaugeworks.sources.replies import JsonLayout, read_records

LAYOUT = JsonLayout(
    "response.body.items",
    (
        "dataTime",
        "sidoName",
        "stationName",
        "stationCode",
        *(f"{p}Value" for p in POLLUTANTS),
    ),
)


def parse_air_readings(responses_df: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Parse each record into a typed reading with batch metadata. Unparseable values are null."""
    return read_records(responses_df, LAYOUT).select(
        parse_clock24("dataTime").alias("datetime"),
        provinces.from_air_name("sidoName").alias("metro"),
        col("stationName").alias("station_name"),
        col("stationCode").alias("station_code"),
        *(parse_double(f"{name}Value").alias(name) for name in POLLUTANTS),
        batch_hour().alias("batch_hour"),
        "run_utc",
        "response_id",
    )
