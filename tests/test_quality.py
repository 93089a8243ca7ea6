"""Tests for what the data quality and maintenance jobs write, in addition to the rows they return."""

import pyarrow as pa
import pytest

from gaugeworks.plans.hourly import air_hourly_load
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.quality import replies, upkeep, validation
from gaugeworks.schemas import SchemaMismatch
from gaugeworks.sinks.commits import CommitLog
from gaugeworks.sinks.table import Table
from gaugeworks.sources.inputs import Inputs
from tests.building import (
    NAN,
    air_poll,
    air_record,
    ts,
    row_multiset,
    get_file_mtimes,
    sample_reply,
)
from tests.failing import stopping_at


def make_reading(
    event_time: str | None, pm10=1.0, station_code="1", arrival="2024-01-05"
) -> dict:
    return {
        "datetime": event_time and ts(event_time),
        "metro": "서울특별시",
        "station_code": station_code,
        "pm10": pm10,
        "batch_hour": ts(arrival),
    }


def test_rejected_responses_are_quarantined_and_valid_ones_pass_through(
    spark, folder, warehouse
):
    valid_response = sample_reply("2024-01-01", "P1", {"item1": "1"})
    timed_out_response = sample_reply(
        "2024-01-01", "P2", None, http_status=None, error_text="timed out"
    )
    folder.add("industrial_responses", [valid_response, timed_out_response])
    responses_df = Inputs(spark, folder.path).table("industrial_responses")
    rejected_df = replies.quarantine_rejected_replies(
        {"industrial": responses_df}, warehouse
    )
    quarantined_rows = row_multiset(rejected_df, "reason", "body", "error_text")
    assert quarantined_rows == {
        ("no_answer", timed_out_response["body"], "timed out"): 1
    }
    valid_df = replies.filter_usable_replies(responses_df, "industrial", warehouse)
    assert row_multiset(valid_df) == row_multiset(responses_df.filter("fltplt = 'P1'"))
    assert (
        spark.read.parquet(*map(str, get_file_mtimes(warehouse.root.path))).count() == 1
    )


def test_invalid_rows_are_quarantined_with_all_failed_checks(spark, folder, output):
    rows = [
        make_reading("2024-01-01"),
        make_reading(None, NAN, None),
        *[make_reading("2024-02-01", None)] * 2,
    ]
    folder.add("air_history", rows)
    folder.add("water_history", [])
    assert validation.history_validation(spark, folder.path, output).count() == 14
    quarantined_rows = spark.read.parquet(f"{output}/quarantine/air_history").collect()
    assert sorted(row.failed_checks for row in quarantined_rows) == [
        *[["future_time", "no_values", "repeated_key"]] * 2,
        ["null_time", "null_code", "invalid_value"],
    ]


def test_validation_reports_missing_columns_and_type_mismatches(spark, folder):
    folder.add("air_history", pa.table({"station_code": [1001]}))
    folder.add("water_history", [])
    error_pattern = (
        "air_history: datetime .* absent.*station_code should be string but is bigint"
    )
    with pytest.raises(SchemaMismatch, match=error_pattern):
        validation.history_validation(spark, folder.path)


def test_reports_and_merges_use_compacted_history(spark, folder, output):
    for arrival in ("2024-01-06", "2024-01-05", "2024-01-07"):
        rows = [
            make_reading("2024-01-01", NAN),
            make_reading("2024-01-01 01:00"),
            make_reading(None),
        ]
        folder.add("air_history", [row | {"batch_hour": ts(arrival)} for row in rows])
    compacted_df = upkeep.air_history_compaction(spark, folder.path, output)
    assert row_multiset(compacted_df, "batch_hour", "copies") == {
        (ts("2024-01-05"), 3): 3
    }
    assert len(get_file_mtimes(output)) == 2
    records = [
        air_record(event_time, "1", "7")
        for event_time in ("2024-01-01 01:00", None, None)
    ]
    poll = air_poll("2024-01-09 00:00", *records)
    folder.add("air_responses", [poll])
    assert air_hourly_load(spark, folder.path, output).count() == 5
    with stopping_at(CommitLog, "commit"):
        upkeep.air_history_compaction(spark, folder.path, output)
    assert TableProvider(spark, folder.path, output).air().count() == 5

    compacted_df = upkeep.air_history_compaction(spark, folder.path, output)
    assert row_multiset(compacted_df, "copies") == {(3,): 3, (2,): 1}
    folder.add("air_responses", [poll])
    air_hourly_load(spark, folder.path, output)
    history_df = TableProvider(spark, folder.path, output).air()
    assert (history_df.count(), len(history_df.inputFiles())) == (4, 2)


def test_upsert_applies_corrections_and_quarantines_null_keys(
    spark, folder, output, warehouse
):
    folder.add(
        "air_history",
        [
            make_reading("2024-01-01"),
            *[make_reading("2024-01-02")] * 2,
            make_reading(None),
        ],
    )
    null_key_record = air_record(None, "1")
    polls = [
        air_poll(
            "2024-01-02 00:00",
            air_record("2024-01-02 00:00", "1", "2"),
            null_key_record,
        ),
        air_poll("2024-01-02 01:00", air_record("2024-01-01 24:00", "1", "-")),
    ]
    folder.add("air_responses", polls)
    with stopping_at(Table, "replace_partitions"):
        upkeep.air_upsert_corrections(spark, folder.path, output)
    corrected_df = upkeep.air_upsert_corrections(spark, folder.path, output)
    expected = {(ts("2024-01-01"), 1): 1, (ts("2024-01-02"), None): 1, (None, 1): 1}
    assert row_multiset(corrected_df, "datetime", "pm10") == expected
    assert row_multiset(warehouse.table(upkeep.NULL_KEY_AIR).read(), "pm10") == {
        (10,): 1
    }

    mtimes_before = get_file_mtimes(output)
    upkeep.air_upsert_corrections(spark, folder.path, output)
    assert get_file_mtimes(output) == mtimes_before

    backfill = air_poll(
        "2024-01-02 00:00", air_record("2024-01-02 00:00", "1", "5"), null_key_record
    )
    folder.add("air_responses", [backfill])
    corrected_df = upkeep.air_upsert_corrections(spark, folder.path, output)
    assert row_multiset(corrected_df, "datetime", "pm10") == expected
    assert row_multiset(warehouse.table(upkeep.NULL_KEY_AIR).read(), "pm10") == {
        (10,): 2
    }


@pytest.mark.parametrize("loaded_before", [False, True])
def test_summary_refresh_rewrites_only_partitions_with_new_rows(
    spark, folder, output, warehouse, loaded_before
):
    def refresh(*records):
        folder.add("air_responses", [air_poll("2024-01-09 00:00", *records)])
        if loaded_before:
            air_hourly_load(spark, folder.path, output)
        files_before = set(
            warehouse.table(upkeep.STATION_DAILY_SUMMARY).snapshot().read().inputFiles()
        )
        summary_df = upkeep.air_daily_summary_refresh(spark, folder.path, output)
        rewritten_partitions = {
            file.split("/")[-2]
            for file in files_before.difference(summary_df.inputFiles())
        }
        daily_df = summary_df.orderBy("date").select(
            "readings", "added_readings", "avg_pm10"
        )
        return daily_df.collect(), rewritten_partitions

    folder.add("air_history", [make_reading("2024-01-01"), make_reading("2024-01-02")])
    duplicate_record = air_record("2024-01-01 00:00", "1", "9")
    late_record = air_record("2024-01-02 05:00", "1", "3")
    assert refresh(duplicate_record, late_record)[0] == [(1, 0, 1.0), (2, 1, 2.0)]
    assert refresh() == ([(1, 0, 1.0), (2, 1, 2.0)], set())
    second_late_record = air_record("2024-01-01 07:00", "1", "5")
    assert refresh(second_late_record) == (
        [(2, 1, 3.0), (2, 1, 2.0)],
        {"event_date=2024-01-01"},
    )


def test_incremental_summary_matches_full_rebuild_after_backfill(spark, folder, output):
    for hour, pm10 in (("2024-01-01 06:00", "10"), ("2024-01-01 05:00", "20")):
        records = (
            air_record("2024-01-01 05:00", station_code, pm10)
            for station_code in ("1", pm10)
        )
        folder.add("air_responses", [air_poll(hour, *records)])
        summary_df = upkeep.air_daily_summary_refresh(spark, folder.path, output)
    rebuilt_df = (
        air_hourly_load(spark, folder.path, output).groupBy("station_code").avg("pm10")
    )
    expected = {("1", 10): 1, ("10", 10): 1, ("20", 20): 1}
    assert (
        row_multiset(summary_df, "station_code", "avg_pm10")
        == row_multiset(rebuilt_df)
        == expected
    )
