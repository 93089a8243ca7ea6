"""Air station version history and lineage, derived from readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, struct

from gaugeworks.functions.columns import all_not_null
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.series import assign_run_ids, equals_previous_row
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.runtime import materialize
from gaugeworks.sinks.spec import TableSpec

STATION_DIMENSION = TableSpec(
    "analytics/air_station_versions",
    "station_code string, version int, station_name string, metro string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, hours_seen bigint",
)

_TRACKED_COLUMNS = ["station_name", "metro"]


def build_station_versions(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station dimension, with a new version per change of name or province.

    Late-arriving readings are excluded because they carry the station name as of their send time.
    Conflicts within an hour are resolved by taking the lowest name, then the lowest province.
    """
    time_window = Window.partitionBy("station_code").orderBy("datetime")
    version_window = Window.partitionBy("station_code").orderBy("version")
    snapshots = (
        readings.filter(
            all_not_null("station_code", *_TRACKED_COLUMNS)
            & expr("datetime = batch_hour")
        )
        .groupBy("station_code", "datetime")
        .agg(F.min(struct(_TRACKED_COLUMNS)).alias("site"))
        .select("station_code", "datetime", "site.*")
    )
    return (
        assign_run_ids(
            snapshots, time_window, equals_previous_row(time_window, *_TRACKED_COLUMNS)
        )
        .groupBy(
            "station_code", col("run").cast("int").alias("version"), *_TRACKED_COLUMNS
        )
        .agg(F.min("datetime").alias("valid_from"), count("*").alias("hours_seen"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def build_station_lineage(readings: DataFrame) -> DataFrame:
    """Map each station code to its connected component, linking codes by name and province."""
    code_site_counts = materialize(
        readings.filter(all_not_null("station_code"))
        .groupBy("station_code", *_TRACKED_COLUMNS)
        .count()
    )
    # Linking each code to its site's lowest code connects them without generating all pairs.
    named_sites = code_site_counts.filter(all_not_null(*_TRACKED_COLUMNS))
    min_codes = named_sites.groupBy(_TRACKED_COLUMNS).agg(
        F.min("station_code").alias("anchor")
    )
    components = connected_components(
        balanced_join(named_sites, min_codes, _TRACKED_COLUMNS).select(
            "station_code", "anchor"
        )
    )
    codes = (
        code_site_counts.groupBy("station_code")
        .agg(F.sum("count").alias("readings"))
        .join(components, expr("station_code = node"), "left")
        .selectExpr(
            "station_code", "coalesce(root, station_code) AS lineage_code", "readings"
        )
    )
    lineages = codes.groupBy("lineage_code").agg(
        count("*").alias("lineage_size"), F.sum("readings").alias("lineage_readings")
    )
    return balanced_join(codes, lineages, ["lineage_code"]).drop("readings")


def air_station_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 station dimension that tracks name and province changes."""
    tables = TableProvider(spark, data_dir, output_dir)
    return tables.warehouse.publish(
        STATION_DIMENSION, build_station_versions(tables.air())
    )


def air_station_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link station codes that belong to the same site across name and code changes."""
    return build_station_lineage(TableProvider(spark, data_dir, output_dir).air())
