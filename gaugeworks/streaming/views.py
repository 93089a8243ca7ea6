"""Live views over streams of readings. The aggregations also work on batch DataFrames."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, window

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid, valid
from gaugeworks.functions.places import first_word
from gaugeworks.functions.times import hour_start
from gaugeworks.operators.series import aggregate_hourly
from gaugeworks.operators.shapes import union_with_label
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.sinks.spec import TableSpec, by_hash, by_month
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.streaming.runner import MAX_BYTES_PER_TRIGGER, sync_aggregate_table

BOARD_BUCKETS = 8

DUST_WINDOWS = TableSpec(
    "live/dust_windows",
    "metro string, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint, "
    "avg_pm10 double, avg_pm25 double, max_pm25 double",
    ("metro", "window_start"),
    by_month("window_start"),
)
STATION_BOARD = TableSpec(
    "live/station_board",
    "station_code string, datetime timestamp_ntz, pm25 double, batch_hour timestamp_ntz, "
    "last_heard timestamp_ntz, readings bigint",
    ("station_code",),
    by_hash("station_code", BOARD_BUCKETS),
)
HOURLY_CONDITIONS = TableSpec(
    "live/hourly_conditions",
    "iso_code string, hour_start timestamp_ntz, air_readings bigint, water_readings bigint, "
    "avg_pm25 double, avg_tb double",
    ("iso_code", "hour_start"),
    by_month("hour_start"),
)


def aggregate_dust_windows(readings: DataFrame) -> DataFrame:
    """Aggregate PM10 and PM2.5 per province over 24-hour windows that slide every six hours."""
    return (
        readings.filter(all_not_null("metro", "datetime"))
        .groupBy("metro", window("datetime", "24 hours", "6 hours"))
        .agg(
            count("*").alias("readings"),
            avg(valid("pm10")).alias("avg_pm10"),
            avg(valid("pm25")).alias("avg_pm25"),
            F.max(valid("pm25")).alias("max_pm25"),
        )
        .selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid PM2.5 reading for each station.

    Readings timestamped over an hour after their ``batch_hour`` are dropped as clock skew. Ties
    are broken by earliest arrival, then by highest value.
    """
    sort_key = expr(
        "struct(datetime, datetime - batch_hour AS promptness, pm25, batch_hour)"
    )
    return (
        readings.filter(all_not_null("station_code") & is_valid("pm25"))
        .filter("datetime <= batch_hour + INTERVAL 1 HOUR")
        .groupBy("station_code")
        .agg(
            F.max(sort_key).alias("latest"),
            F.max("batch_hour").alias("last_heard"),
            count("*").alias("readings"),
        )
        .select("station_code", "latest.*", "last_heard", "readings")
        .drop("promptness")
    )


def aggregate_hourly_conditions(
    air: DataFrame, water: DataFrame, provinces: ProvinceLookup
) -> DataFrame:
    """Aggregate PM2.5 and turbidity per province and hour.

    Uses a union instead of a stream-stream join, so neither stream waits for the other and no
    readings are buffered.
    """
    water = water.withColumn("metro", first_word("faculty_addr"))
    hourly = aggregate_hourly(
        provinces.tag(
            union_with_label({"air": air, "water": water}, "feed"), "iso_code"
        ),
        ["iso_code"],
        air_readings=expr("count_if(feed = 'air')"),
        water_readings=expr("count_if(feed = 'water')"),
        avg_pm25=avg(valid("pm25")),
        avg_tb=avg(valid("tb")),
    )
    return hourly.withColumn("hour_start", hour_start("hour")).drop("hour")


def air_stream_sliding_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain sliding 24-hour PM10 and PM2.5 aggregates per province from streaming readings."""
    readings = Inputs(spark, data_dir).stream("air_history", MAX_BYTES_PER_TRIGGER)
    return sync_aggregate_table(
        aggregate_dust_windows(readings),
        DUST_WINDOWS,
        Warehouse(spark, output_dir),
        every,
    )


def air_stream_latest_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = BOARD_BUCKETS,
) -> DataFrame:
    """Maintain a table of each station's latest PM2.5 reading and last-seen time.

    Each trigger rewrites only the hash buckets that contain a changed station, once each. The
    number of ``buckets`` cannot change after the table is created.
    """
    readings = Inputs(spark, data_dir).stream("air_history", MAX_BYTES_PER_TRIGGER)
    board_spec = replace(STATION_BOARD, partitioning=by_hash("station_code", buckets))
    return sync_aggregate_table(
        get_latest_readings(readings), board_spec, Warehouse(spark, output_dir), every
    )


def regional_stream_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Combine the air and water streams into one live hourly view per province."""
    inputs = Inputs(spark, data_dir)
    air, water = (
        inputs.stream(f"{feed}_history", MAX_BYTES_PER_TRIGGER)
        for feed in ("air", "water")
    )
    conditions = aggregate_hourly_conditions(air, water, inputs.provinces)
    return sync_aggregate_table(
        conditions, HOURLY_CONDITIONS, Warehouse(spark, output_dir), every
    )
