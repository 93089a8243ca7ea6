"""Hourly drinking-water quality: chlorine, pH and turbidity per facility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions.numbers import parse_double
from gaugeworks.functions.times import batch_hour, parse_hour24
from gaugeworks.schemas import WATER_MEASURES
from gaugeworks.sources.replies import JsonLayout, read_records

LAYOUT = JsonLayout(
    "response.body.items.item",
    (
        "occrrncDt",
        "fcltyAddr",
        "fcltyMngNm",
        "fcltyMngNo",
        *(f"{m}Val" for m in WATER_MEASURES),
    ),
)


def parse_water_readings(responses_df: DataFrame) -> DataFrame:
    """Parse each record into a typed reading with batch metadata. Unparseable values are null."""
    return read_records(responses_df, LAYOUT).select(
        parse_hour24("occrrncDt").alias("datetime"),
        col("fcltyAddr").alias("faculty_addr"),
        col("fcltyMngNm").alias("faculty_name"),
        col("fcltyMngNo").alias("faculty_code"),
        *(parse_double(f"{name}Val").alias(name) for name in WATER_MEASURES),
        batch_hour().alias("batch_hour"),
        "run_utc",
        "response_id",
    )
