import os
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeworks import tables
from gaugeworks.plans import hourly
from gaugeworks.plans.quarantine import failed_replies_spec
from gaugeworks.sinks.commits import CommitLog
from gaugeworks.sinks.history import HistoryTable
from gaugeworks.sinks.table import Table
from tests.building import (
    HOUR,
    air_poll,
    air_record,
    ts,
    row_multiset,
    get_file_mtimes,
    water_poll,
    water_record,
)
from tests.failing import stopping_at

MIDNIGHT = "2023-12-31 24:00"
READING_COLUMNS = ("station_code", "pm10")


def first_poll():
    return air_poll(
        "2024-01-01 00:00",
        air_record(MIDNIGHT, "1001", "30"),
        air_record(MIDNIGHT, "1002", "45"),
        air_record(MIDNIGHT, "1003", "-"),
        air_record(MIDNIGHT, "1004", "-", "강원"),
        air_record(None, "1005", "10", "부산"),
        air_record(MIDNIGHT, "1006", "99", "unknown"),
    )


def second_poll():
    return air_poll(
        "2024-01-01 01:00",
        air_record(MIDNIGHT, "1001", "31"),
        air_record(None, "1005", "10"),
        *[air_record("2020-01-01 05:00", "late", "7")] * 2,
    )


FIRST_POLL_ROWS = Counter(
    zip("1001 1002 1003 1004 1005 1006".split(), [30, 45, None, None, 10, 99])
)
ALL_ROWS = FIRST_POLL_ROWS + Counter({("1005", 10): 1, ("late", 7): 2})


def test_current_averages_skip_null_values_null_timestamps_and_unknown_provinces(
    spark, folder
):
    failed_poll = air_poll(
        "2024-01-01 02:00", air_record(MIDNIGHT, "1001"), http_status=500
    )
    folder.add(
        "air_responses", [first_poll(), air_poll("2024-01-01 01:00"), failed_poll]
    )
    current_df = hourly.air_current_by_metro(spark, folder.path)
    assert row_multiset(
        current_df, "iso_3166_2_code", "datetime", "metro", "avg_pm10"
    ) == {
        ("KR-11", ts("2024-01-01"), "서울특별시", 37.5): 1,
        ("KR-42", ts("2024-01-01"), "강원특별자치도", None): 1,
    }


def test_finds_latest_successful_poll_after_long_outage(spark, folder):
    failed_polls = [
        air_poll(str(ts("2024-01-02") + n * HOUR), http_status=503) for n in range(200)
    ]
    empty_polls = [air_poll("2024-01-01 00:00") for _ in range(500)]
    folder.add("air_responses", [*empty_polls, first_poll(), *failed_polls])
    assert hourly.air_current_by_metro(spark, folder.path).count() == 2


def test_history_keeps_first_write_and_current_table_shows_correction(
    spark, folder, output
):
    folder.add("air_responses", [first_poll()])
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == FIRST_POLL_ROWS
    )
    archive_mtimes = get_file_mtimes(f"{output}/csv/landing/air/hour=2024-01-01_00")
    folder.add("air_responses", [second_poll()])
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == ALL_ROWS
    )
    assert archive_mtimes and archive_mtimes == get_file_mtimes(
        f"{output}/csv/landing/air/hour=2024-01-01_00"
    )
    current_rows = row_multiset(
        hourly.air_current_by_metro(spark, folder.path, output), "datetime", "avg_pm10"
    )
    assert current_rows == {(ts("2024-01-01"), 31): 1, (ts("2020-01-01 05:00"), 7): 1}


def test_rerun_or_empty_poll_leaves_data_files_unchanged(spark, folder, output):
    folder.add("air_responses", [first_poll(), second_poll()])
    hourly.air_hourly_load(spark, folder.path, output)
    mtimes_before = get_file_mtimes(f"{output}/raw_data") | get_file_mtimes(
        f"{output}/csv"
    )
    folder.add("air_responses", [air_poll("2024-01-01 02:00")])
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == ALL_ROWS
    )
    assert (
        get_file_mtimes(f"{output}/raw_data") | get_file_mtimes(f"{output}/csv")
        == mtimes_before
    )


@pytest.mark.parametrize(
    "step",
    [
        (Table, "replace"),
        (hourly, "archive_csv"),
        (HistoryTable, "read_near"),
        (CommitLog, "commit"),
    ],
)
def test_interrupted_load_leaves_history_unchanged_and_retry_applies_exactly_once(
    spark, folder, output, warehouse, step
):
    folder.add("air_responses", [first_poll()])
    hourly.air_hourly_load(spark, folder.path, output)
    folder.add("air_responses", [second_poll()])
    with stopping_at(*step):
        hourly.air_hourly_load(spark, folder.path, output)
    assert (
        row_multiset(warehouse.history(tables.AIR_HISTORY).read(), *READING_COLUMNS)
        == FIRST_POLL_ROWS
    )
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == ALL_ROWS
    )


def test_backfilled_response_is_added_to_its_poll_without_duplicates(
    spark, folder, output, warehouse
):
    folder.add("air_responses", [first_poll(), second_poll()])
    hourly.air_hourly_load(spark, folder.path, output)
    backfill = air_poll(
        "2024-01-01 00:00", air_record(MIDNIGHT, "2001", "5"), network_id=2
    )
    folder.add("air_responses", [backfill | {"run_utc": ts("2023-12-31 15:00")}])
    history_df = hourly.air_hourly_load(spark, folder.path, output)
    assert row_multiset(history_df, *READING_COLUMNS) == ALL_ROWS + Counter(
        [("2001", 5)]
    )
    assert (
        spark.read.csv(
            f"{output}/csv/landing/air/hour=2024-01-01_00", header=True
        ).count()
        == 7
    )
    staging_df = warehouse.table(tables.AIR_STAGING).read()
    assert row_multiset(staging_df, "batch_hour") == {(ts("2024-01-01 01:00"),): 4}


def test_landing_partitions_by_poll_hour_and_quarantines_failed_responses(
    spark, folder, output, warehouse
):
    # The body is intentionally truncated.
    malformed_poll = air_poll("2024-01-01 02:00") | {"body": '{"resp'}
    folder.add("air_responses", [first_poll(), second_poll(), malformed_poll])
    assert hourly.air_hourly_landing(spark, folder.path, output).count() == 10
    partitions = {path.name for path in Path(output, "csv/landing/air").glob("hour=*")}
    assert partitions == {"hour=2024-01-01_00", "hour=2024-01-01_01"}
    failed_df = warehouse.table(failed_replies_spec("air")).read()
    assert row_multiset(failed_df, "body", "reason") == {('{"resp', "malformed"): 1}


@pytest.mark.parametrize("loaded_before", [False, True])
def test_seven_day_window_starts_at_midnight_and_has_no_upper_bound(
    spark, folder, output, loaded_before
):
    records = [
        water_record(2024030101),
        water_record(2024022824, tb="점검중"),
        water_record(2024022223),
        water_record(2024022224),
        water_record(2024022901, address="전북 B 2"),
        water_record(2024022925),
    ]
    folder.add("water_responses", [water_poll("2024-02-29 00:00", *records[:2])])
    if loaded_before:
        hourly.water_hourly_load(spark, folder.path, output)
    folder.add("water_responses", [water_poll("2024-02-29 01:00", *records)])
    recent_df = hourly.water_last_7_days(
        spark, folder.path, output, as_of=date(2024, 2, 29)
    )
    assert [
        (row.datetime, row.tb, row.iso_3166_2_code) for row in recent_df.collect()
    ] == [
        (ts("2024-02-23"), 0.1, "KR-41"),
        (ts("2024-02-29"), None, "KR-41"),
        (ts("2024-03-01 01:00"), 0.1, "KR-41"),
    ]
    current_df = hourly.water_current_by_metro(spark, folder.path, output)
    assert (current_df.count(), current_df.filter("datetime IS NULL").count()) == (5, 1)


def test_incremental_load_skips_bodies_and_ledger_rows_of_processed_polls(
    spark, folder, output
):
    processed_poll = first_poll()
    folder.add("air_responses", [processed_poll])
    hourly.air_hourly_load(spark, folder.path, output)
    # Corrupt the file by changing the type of the body column, so that reading the column fails.
    (file,) = (folder.root / "air_responses.parquet").iterdir()
    table = (
        pq.read_table(file).drop_columns("body").append_column("body", pa.array([1.5]))
    )
    pq.write_table(table, file)
    os.utime(file, (1, 1))
    # Corrupt the ledger too, since loading a later poll should not need to read it.
    for ledger_file in get_file_mtimes(f"{output}/state"):
        ledger_file.write_text("not Parquet")
    folder.add("air_responses", [second_poll()])
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == ALL_ROWS
    )
    assert hourly.air_current_by_metro(spark, folder.path, output).count() == 2


def test_failure_between_ledger_write_and_history_append_loses_no_polls(
    spark, folder, output
):
    folder.add("air_responses", [first_poll()])
    job = hourly.HourlyJob(hourly.AIR, spark, folder.path, output)
    job.load()
    folder.add("air_responses", [second_poll()])
    with stopping_at(job.history.table, "append"):
        job.load()
    # An old modification time forces the load to fall back to the ledger.
    for file in (folder.root / "air_responses.parquet").iterdir():
        os.utime(file, (1, 1))
    assert (
        row_multiset(
            hourly.air_hourly_load(spark, folder.path, output), *READING_COLUMNS
        )
        == ALL_ROWS
    )
    with patch.object(hourly.HourlyJob, "apply") as mock_apply:
        job.load()
    assert not mock_apply.called
