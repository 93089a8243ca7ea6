"""Streaming ingestion of response files. Each trigger reads all new files, so no poll is split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from gaugeworks import tables
from gaugeworks.feeds.solar import filter_valid_fetches, solar_generation
from gaugeworks.functions.columns import all_not_null
from gaugeworks.marts import local_today
from gaugeworks.plans.hourly import AIR, DEFAULT_AS_OF, WATER, HourlyJob
from gaugeworks.runtime import materialized, run_concurrently
from gaugeworks.sinks.spec import TableSpec, by_month
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs
from gaugeworks.streaming.runner import run_foreach_batch

SOLAR_DAILY_TOTALS = TableSpec(
    "live/solar_daily_totals",
    "metro string, date date, networks bigint, readings bigint, total_amgo double",
    ("metro", "date"),
    by_month("date"),
)


def ingest_polls(
    job: HourlyJob, as_of: date | None, every: str | None = None
) -> DataFrame:
    """Stage and merge each micro-batch, rebuild both dashboard tables, and return the history.

    The merge uses null-safe key equality, so a poll redelivered under new IDs adds no duplicates.
    Without ``as_of``, the seven-day window ends on the date each micro-batch is processed.
    """

    def process_batch(responses: DataFrame, _: int) -> None:
        job.apply(responses, archive=False, null_safe=True)
        run_concurrently(
            job.spark,
            job.publish_current,
            lambda: job.publish_recent(as_of or local_today()),
        )

    responses = job.inputs.stream(f"{job.feed.name}_responses")
    run_foreach_batch(
        responses, process_batch, job.warehouse, job.feed.history.name, every
    )
    job.start_history()
    return job.history.read()


def aggregate_solar_daily(history: DataFrame) -> DataFrame:
    """Aggregate operator count, reading count and total generation per province and date.

    Rows with a null date or hour are excluded.
    """
    return (
        history.filter(all_not_null("date", "hour"))
        .groupBy("metro", "date")
        .agg(
            count_distinct("network_id").alias("networks"),
            count("*").alias("readings"),
            F.sum("amgo").alias("total_amgo"),
        )
    )


def air_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = DEFAULT_AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Ingest air polls as they arrive, keeping the history and both dashboard tables current."""
    return ingest_polls(HourlyJob(AIR, spark, data_dir, output_dir), as_of, every)


def water_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = DEFAULT_AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Ingest water polls as they arrive, keeping the history and both dashboard tables current."""
    return ingest_polls(HourlyJob(WATER, spark, data_dir, output_dir), as_of, every)


def solar_stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily solar totals as fetches arrive, without double-counting a refetched day.

    Each micro-batch is merged into the solar history, from which the affected dates are recomputed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    history = warehouse.history(tables.SOLAR_HISTORY)
    totals = warehouse.table(SOLAR_DAILY_TOTALS)

    def process_batch(responses: DataFrame, _: int) -> None:
        with materialized(
            spark, solar_generation(responses, inputs.provinces)
        ) as generation:
            history.merge(filter_valid_fetches(generation), responses, "run_utc")
            updated_totals = aggregate_solar_daily(history.read_near(generation))
        totals.upsert(updated_totals)

    run_foreach_batch(
        inputs.stream("solar_responses"),
        process_batch,
        warehouse,
        SOLAR_DAILY_TOTALS.name,
        every,
    )
    totals.create_if_missing()
    return totals.read()
