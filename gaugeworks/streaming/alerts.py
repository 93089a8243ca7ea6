"""Turbidity alerts: sessionize breaches that are close in time into a single incident.

Spark's session windows need a watermark to emit anything less than their full state. Late
breaches must still extend or merge alerts, so the alerts table is used as the state instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeworks.analytics.water import TURBIDITY_LIMIT
from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import is_valid
from gaugeworks.functions.times import to_hour_index
from gaugeworks.operators.series import sessionize_spans
from gaugeworks.runtime import checkpoint, materialized
from gaugeworks.sinks.spec import TableSpec, by_day
from gaugeworks.sinks.table import Table
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.streaming.runner import MAX_BYTES_PER_TRIGGER, run_foreach_batch

MAX_HOURS_BETWEEN_BREACHES = 3

# Partitioned by end date so that new breaches do not rewrite the files of old alerts.
TURBIDITY_ALERTS = TableSpec(
    "live/turbidity_alerts",
    "faculty_code string, first_breach timestamp_ntz, last_breach timestamp_ntz, "
    "breaches bigint, peak_tb double",
    ("faculty_code", "first_breach"),
    by_day("last_breach"),
)


def build_breach_spans(readings: DataFrame) -> DataFrame:
    """Pre-aggregate breaches into one alert per facility and clock hour."""
    breaches = readings.filter(
        all_not_null("faculty_code", "datetime")
        & is_valid("tb")
        & (col("tb") > TURBIDITY_LIMIT)
    ).selectExpr(
        "faculty_code",
        "datetime AS first_breach",
        "datetime AS last_breach",
        "1L AS breaches",
        "tb AS peak_tb",
    )
    hour = to_hour_index("first_breach").alias("hour")
    return _aggregate_alerts(breaches.groupBy("faculty_code", hour)).drop("hour")


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge each facility's alerts that overlap or fall within the session gap."""
    gap = expr(f"INTERVAL {MAX_HOURS_BETWEEN_BREACHES} HOURS")
    sessionized = sessionize_spans(
        alerts, ["faculty_code"], "first_breach", "last_breach", gap
    )
    return _aggregate_alerts(sessionized.groupBy("faculty_code", "run")).drop("run")


def update_alerts(alerts: Table, readings: DataFrame, idempotency_token: str) -> None:
    """Merge ``readings`` into the ``alerts`` table, unless the last update used the same token."""
    snapshot = alerts.snapshot()
    partitioning = alerts.spec.partitioning
    if snapshot.notes.get("token") == idempotency_token:
        return
    with materialized(alerts.spark, build_breach_spans(readings)) as spans:
        earliest_breach = spans.agg(F.min("first_breach")).first()[0]
        if earliest_breach is None:
            return
        lookback_date = (
            earliest_breach - timedelta(hours=MAX_HOURS_BETWEEN_BREACHES)
        ).date()
        facilities = spans.select("faculty_code").distinct()
        recent = snapshot.read(snapshot.partitions_from(lookback_date))
        existing = recent.join(facilities, "faculty_code", "left_semi")
        merged = checkpoint(merge_alerts(existing.unionByName(spans)))
        changed = (
            existing.unionByName(merged)
            .groupBy(merged.columns)
            .count()
            .filter("count = 1")
        )
        changed_partitions = alerts.spec.partitions_of(changed)
        unaffected = snapshot.read(changed_partitions).join(
            facilities, "faculty_code", "left_anti"
        )
        updated = merged.withColumn(
            partitioning.name, partitioning.derive(partitioning.source)
        ).filter(partitioning.is_among(changed_partitions))
        alerts.replace_partitions(
            unaffected.unionByName(updated.drop(partitioning.name)),
            changed_partitions,
            token=idempotency_token,
        )


def _aggregate_alerts(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_breach").alias("first_breach"),
        F.max("last_breach").alias("last_breach"),
        F.sum("breaches").alias("breaches"),
        F.max("peak_tb").alias("peak_tb"),
    )


def water_stream_turbidity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group streaming turbidity breaches into one alert per incident at each facility."""
    warehouse = Warehouse(spark, output_dir)
    alerts = warehouse.table(TURBIDITY_ALERTS)
    alerts.create_if_missing()
    run_foreach_batch(
        Inputs(spark, data_dir).stream("water_history", MAX_BYTES_PER_TRIGGER),
        lambda readings, batch_id: update_alerts(
            alerts, readings, f"micro-batch {batch_id}"
        ),
        warehouse,
        TURBIDITY_ALERTS.name,
        every,
    )
    return alerts.read()
