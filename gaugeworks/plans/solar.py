"""Daily solar jobs: extract, load (append or merge) and publish."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, replace, substring_index

from gaugeworks import marts, tables
from gaugeworks.feeds.solar import (
    filter_valid_fetches,
    find_rejected_fetches,
    solar_generation,
)
from gaugeworks.files import Location
from gaugeworks.functions.times import format_run_stamp
from gaugeworks.operators.pruning import build_pruning_filter
from gaugeworks.plans.backlog import Backlog, find_backlog
from gaugeworks.runtime import materialize, materialized, run_concurrently
from gaugeworks.sinks.csv import archive_csv, clear_csv
from gaugeworks.sinks.history import to_seed_rows
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.csv import read_with_schema
from gaugeworks.sources.inputs import Inputs

REJECTED_FETCHES = TableSpec(
    "quarantine/solar_fetches",
    "run_utc timestamp_ntz, network_id bigint, trade_ymd string, "
    "region_name string, records bigint",
    ("run_utc",),
)

_EXTRACTS_DIR = "landing/solar"

# Returns the backlog to mark as applied, along with its parsed rows.
Decoder = Callable[[Backlog], tuple[Backlog, DataFrame]]


@contextmanager
def decoding(inputs: Inputs, shared: Decoder | None = None) -> Iterator[Decoder]:
    """Yield the ``shared`` decoder, or a new one that caches its results until the context exits.

    Loads that share a decoder and have the same backlog parse it only once. They all receive the
    first caller's backlog, so a reply that arrived after parsing is never marked as applied.
    """
    lock, cache = Lock(), []

    def decode(backlog: Backlog) -> tuple[Backlog, DataFrame]:
        replies = backlog.replies
        with lock:
            for cached_backlog, generation in cache:
                if (
                    cached_backlog.bookmark == backlog.bookmark
                    and cached_backlog.replies.sameSemantics(replies)
                ):
                    return cached_backlog, generation
            parsed_df = solar_generation(replies, inputs.provinces)
            cache.append(
                (backlog, stack.enter_context(materialized(inputs.spark, parsed_df)))
            )
            return cache[-1]

    with ExitStack() as stack:
        yield shared or decode


def append_extracts(warehouse: Warehouse, path: str) -> DataFrame:
    """Append the extract files under ``path`` without deduplicating, and return the table.

    Nothing is appended if any file's column order differs from the schema.
    """
    fetches = warehouse.history(tables.SOLAR_FETCHES)
    fetches.table.append(
        to_seed_rows(read_with_schema(warehouse.spark, path, fetches.spec.columns))
    )
    return fetches.read()


def _write_extracts(
    warehouse: Warehouse, generation: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Overwrite each run's CSV extract and quarantine its rejected fetches.

    Returns the valid rows and the directories they were written to.
    """
    valid_df = filter_valid_fetches(generation)
    columns = tables.SOLAR_FETCHES.column_names
    extracts_dir = Location(warehouse.spark, warehouse.export_path(_EXTRACTS_DIR))

    def collect_run_partitions(df: DataFrame) -> set[str]:
        # Safe to collect: the schedule produces only one run per day.
        stamps = (
            df.select("run_utc")
            .distinct()
            .select(format_run_stamp("run_utc"))
            .collect()
        )
        return {f"run={stamp}" for (stamp,) in stamps}

    all_partitions, valid_partitions, *_ = run_concurrently(
        warehouse.spark,
        lambda: collect_run_partitions(generation),
        lambda: collect_run_partitions(valid_df),
        lambda: archive_csv(
            valid_df, extracts_dir.path, "run", format_run_stamp("run_utc"), columns
        ),
        lambda: warehouse.table(REJECTED_FETCHES).upsert(
            find_rejected_fetches(generation)
        ),
    )
    for partition in all_partitions - valid_partitions:
        if (extracts_dir / partition).exists():
            clear_csv(valid_df.select(columns), (extracts_dir / partition).path)
    return valid_df, [
        (extracts_dir / partition).path for partition in sorted(valid_partitions)
    ]


def _read_extracts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the extracts in ``folders``, deriving ``run_utc`` from each directory name."""
    df = read_with_schema(spark, folders, tables.SOLAR_FETCHES.columns, "\n")
    # Avoid a regex: this is evaluated per row, where it would cost more than reading the row.
    stamp = substring_index(substring_index("_metadata.file_path", "/run=", -1), "/", 1)
    run_time = replace(substring_index(stamp, "_", -1), lit("-"), lit(":"))
    run_utc = concat_ws(" ", substring_index(stamp, "_", 1), run_time)
    return df.withColumn("run_utc", run_utc.cast("timestamp_ntz"))


def solar_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each solar run as CSV, quarantining fetches that contain an unknown region."""
    inputs = Inputs(spark, data_dir)
    generation = materialize(solar_generation(inputs.log("solar"), inputs.provinces))
    valid_df, _ = _write_extracts(Warehouse(spark, output_dir), generation)
    return valid_df.drop("response_id")


def solar_refused_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rejected solar fetches with the region names that caused the rejection."""
    inputs = Inputs(spark, data_dir)
    rejected_df = find_rejected_fetches(
        solar_generation(inputs.log("solar"), inputs.provinces)
    )
    return Warehouse(spark, output_dir).publish(REJECTED_FETCHES, rejected_df)


def solar_append_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Extract new solar runs and append their files, keeping every fetch of the same day.

    A late-arriving page of an already loaded run adds only its own rows. Rows are never deleted.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fetches = warehouse.history(tables.SOLAR_FETCHES)
    if backlog := find_backlog(inputs, "solar", fetches):
        with decoding(inputs, decoder) as decode:
            backlog, generation = decode(backlog)
            new_df = _read_extracts(spark, _write_extracts(warehouse, generation)[1])
        if (snapshot := fetches.table.snapshot()).folders:
            run_filter = build_pruning_filter(
                "run_utc", backlog.replies.select("run_utc")
            )
            existing_df = snapshot.read(fetches.spec.partitions_of(new_df)).filter(
                run_filter
            )
            new_df = new_df.exceptAll(existing_df.select(new_df.columns))
        fetches.append(new_df, backlog.replies, bookmark=backlog.bookmark)
    return fetches.read()


def solar_merge_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Merge new solar runs into the history, inserting only the missing hours of refetched days."""
    inputs = Inputs(spark, data_dir)
    history = Warehouse(spark, output_dir).history(tables.SOLAR_HISTORY)
    if backlog := find_backlog(inputs, "solar", history):
        with decoding(inputs, decoder) as decode:
            backlog, generation = decode(backlog)
            valid_df = filter_valid_fetches(generation)
            history.merge(
                valid_df, backlog.replies, "run_utc", bookmark=backlog.bookmark
            )
    return history.read()


def solar_by_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Update the solar history and publish it in full with ISO 3166-2 codes."""
    warehouse = Warehouse(spark, output_dir)
    history = solar_merge_load(spark, data_dir, warehouse.root.path, decoder=decoder)
    regional_df = marts.build_regional_solar(history, Inputs(spark, data_dir).provinces)
    return warehouse.publish(tables.REGIONAL_SOLAR, regional_df)
