"""Hourly air and water jobs that archive, stage, merge and publish each poll."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeworks import marts, tables
from gaugeworks.feeds.air import parse_air_readings
from gaugeworks.feeds.water import parse_water_readings
from gaugeworks.functions.times import batch_hour, format_hour_stamp, start_of_day
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.operators.pruning import build_time_filter
from gaugeworks.plans.backlog import find_backlog
from gaugeworks.plans.newest import read_latest_poll_replies
from gaugeworks.plans.quarantine import load_with_quarantine
from gaugeworks.plans.staging import stage_latest_batch
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.runtime import (
    alongside,
    materialize,
    materialized,
    with_max_file_writers,
)
from gaugeworks.sinks.csv import archive_csv
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.csv import read_with_schema
from gaugeworks.sources.inputs import Inputs

# A fixed date keeps library calls reproducible. The CLI passes today's date instead.
DEFAULT_AS_OF = date(2024, 2, 29)


@dataclass(frozen=True)
class HourlyFeedConfig:
    """Feed-specific configuration for the air and water jobs."""

    name: str
    clean: Callable[[DataFrame, Inputs], DataFrame]
    history: TableSpec
    staging: TableSpec
    current: TableSpec
    recent: TableSpec
    build_current: Callable[[DataFrame, ProvinceLookup], DataFrame]
    build_recent: Callable[[DataFrame, ProvinceLookup, date], DataFrame]

    def earlier_readings(self, inputs: Inputs) -> DataFrame:
        """Return the readings that predate the reply log, used to seed a new history table."""
        return inputs.table_or_empty(f"{self.name}_history")

    def readings_to_copy(self, inputs: Inputs) -> DataFrame:
        """Read :meth:`earlier_readings` so they can be written to a new table without a shuffle."""
        return self.earlier_readings(
            Inputs(with_max_file_writers(inputs.spark), inputs.root.path)
        )


AIR = HourlyFeedConfig(
    name="air",
    clean=lambda replies, inputs: parse_air_readings(replies, inputs.provinces),
    history=tables.AIR_HISTORY,
    staging=tables.AIR_STAGING,
    current=tables.AIR_CURRENT,
    recent=tables.AIR_RECENT,
    build_current=marts.air_current,
    build_recent=marts.air_recent,
)
WATER = HourlyFeedConfig(
    name="water",
    clean=lambda replies, _: parse_water_readings(replies),
    history=tables.WATER_HISTORY,
    staging=tables.WATER_STAGING,
    current=tables.WATER_CURRENT,
    recent=tables.WATER_RECENT,
    build_current=marts.water_current,
    build_recent=marts.water_recent,
)


class HourlyJob:
    """Pipeline steps for one hourly feed, bound to an input directory and a warehouse."""

    def __init__(
        self,
        feed: HourlyFeedConfig,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
    ):
        self.feed = feed
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.history = self.warehouse.history(feed.history)
        self.staging = self.warehouse.table(feed.staging)
        self.archive_path = self.warehouse.export_path(f"landing/{feed.name}")

    def land(self) -> DataFrame:
        """Archive every poll in the log, quarantine failed replies, and return the archived rows."""

        def archive(decoded: DataFrame) -> None:
            self._archive(self._clean(decoded))

        load_with_quarantine(
            self.warehouse, self.feed.name, self.inputs.log(self.feed.name), archive
        )
        return read_with_schema(
            self.spark, self.archive_path, self.feed.history.columns, "\n"
        )

    def load(self) -> None:
        """Archive, stage and merge the polls in the log that have not been applied yet."""
        if backlog := find_backlog(
            self.inputs, self.feed.name, self.history, batch_hour
        ):
            self.apply(
                backlog.replies,
                archive=True,
                null_safe=False,
                bookmark=backlog.bookmark,
            )

    def apply(
        self, replies: DataFrame, *, archive: bool, null_safe: bool, **notes
    ) -> None:
        """Stage and merge complete polls, decoding them only once.

        The merge commits last and all earlier steps are idempotent, so a failed job is safe to rerun.
        """
        with (
            alongside(self.spark, self.start_history) as wait_for_history,
            materialized(self.spark, self._clean(replies)) as readings,
        ):
            steps = [lambda: stage_latest_batch(self.staging, readings, "batch_hour")]
            if archive:
                steps.append(lambda: self._archive(readings))
            wait_for_history()
            self.history.merge(
                readings,
                replies,
                "batch_hour",
                null_safe=null_safe,
                beside=steps,
                **notes,
            )

    def start_history(self) -> None:
        """Create the history table from the seed readings if it does not exist."""
        if not self.history.exists():
            self.history.create_if_missing(self.feed.readings_to_copy(self.inputs))

    def stage(self) -> None:
        """Stage the latest non-empty poll in the log without decoding older polls."""
        replies = read_latest_poll_replies(self.inputs, self.feed.name)
        stage_latest_batch(self.staging, self._clean(replies), "batch_hour")

    def publish_current(self) -> DataFrame:
        """Rebuild the current table from staging, so it reflects corrections that the merge ignores."""
        current_df = self.feed.build_current(self.staging.read(), self.inputs.provinces)
        return self.warehouse.publish(self.feed.current, current_df)

    def publish_recent(self, as_of: date) -> DataFrame:
        """Rebuild the seven-day table from the latest partitions of the history table."""
        return self._publish_recent(
            self.history.read(since=marts.window_start_date(as_of)), as_of
        )

    def catch_up_recent(self, as_of: date) -> DataFrame:
        """Rebuild the seven-day table so that it reflects every poll in the log.

        If the history table exists, it is updated and read. Otherwise the merge is computed for the
        seven-day window only. The result is the same because the timestamp is part of the merge key.
        """
        if self.history.exists():
            self.load()
            return self.publish_recent(as_of)
        is_recent = col("datetime") >= start_of_day(lit(marts.window_start_date(as_of)))
        seed_readings = self.feed.earlier_readings(self.inputs).filter(is_recent)
        readings = self._clean(self.inputs.log(self.feed.name))
        incoming = materialize(readings.filter(is_recent).select(seed_readings.columns))
        existing = seed_readings.filter(build_time_filter(incoming, "datetime"))
        inserts = select_rows_to_insert(
            incoming, self.feed.history.key, "batch_hour", existing
        )
        return self._publish_recent(seed_readings.unionByName(inserts), as_of)

    def _publish_recent(self, readings: DataFrame, as_of: date) -> DataFrame:
        recent_df = self.feed.build_recent(readings, self.inputs.provinces, as_of)
        published_df = self.warehouse.publish(self.feed.recent, recent_df)
        # Use the file row index as a tiebreaker so the sort can split a skewed hour across tasks.
        return published_df.orderBy("datetime", "_metadata.row_index")

    def _clean(self, replies: DataFrame) -> DataFrame:
        return self.feed.clean(replies, self.inputs)

    def _archive(self, readings: DataFrame) -> None:
        columns = self.feed.history.column_names
        archive_csv(
            readings,
            self.archive_path,
            "hour",
            format_hour_stamp("batch_hour"),
            columns,
        )


def air_hourly_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse air replies into typed station readings and archive each poll as CSV."""
    return HourlyJob(AIR, spark, data_dir, output_dir).land()


def air_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new air polls into the history table (first write wins)."""
    job = HourlyJob(AIR, spark, data_dir, output_dir)
    job.load()
    return job.history.read()


def air_current_by_metro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each province's mean air quality in the latest poll."""
    job = HourlyJob(AIR, spark, data_dir, output_dir)
    job.stage()
    return job.publish_current()


def air_last_7_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the last seven days of station readings and return them oldest first."""
    return HourlyJob(AIR, spark, data_dir, output_dir).catch_up_recent(as_of)


def water_hourly_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse water replies into typed facility readings and archive each poll as CSV."""
    return HourlyJob(WATER, spark, data_dir, output_dir).land()


def water_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, overlapping water polls into the history table (first write wins)."""
    job = HourlyJob(WATER, spark, data_dir, output_dir)
    job.load()
    return job.history.read()


def water_current_by_metro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facility readings of the latest water poll with their provinces."""
    job = HourlyJob(WATER, spark, data_dir, output_dir)
    job.stage()
    return job.publish_current()


def water_last_7_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the last seven days of facility readings and return them oldest first."""
    return HourlyJob(WATER, spark, data_dir, output_dir).catch_up_recent(as_of)
