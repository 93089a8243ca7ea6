"""Streaming results must match a single batch run across incremental input, restarts and stops."""

from concurrent.futures import ThreadPoolExecutor
from threading import Semaphore
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gaugeworks.sinks.table import Table
from gaugeworks.streaming.alerts import water_stream_turbidity_alerts
from gaugeworks.streaming.ingest import air_stream_ingest
from gaugeworks.streaming.views import STATION_BOARD, air_stream_latest_reading
from tests.building import HOUR, INF, NAN, air_poll, air_record, ts, row_multiset

NUM_BATCHES = 3


def split_into_batches(table: pa.Table) -> list[pa.Table]:
    """Split the table into chronological batches, keeping each poll or run in a single batch."""
    timestamps = table[
        "batch_hour" if "batch_hour" in table.column_names else "run_utc"
    ].to_numpy()
    chunks = np.array_split(np.unique(timestamps), NUM_BATCHES)
    return [table.filter(np.isin(timestamps, chunk)) for chunk in chunks]


def test_ingest_is_idempotent_for_redelivered_poll_with_null_keys(
    spark, folder, output
):
    records = [air_record("2024-02-29 01:00", "1"), *[air_record(None, "1")] * 2]
    for _ in range(2):
        folder.add("air_responses", [air_poll("2024-02-29 01:00", *records)])
        assert air_stream_ingest(spark, folder.path, output).count() == 3


def test_late_arriving_breach_merges_two_alerts(spark, folder, output):
    start = ts("2024-01-31 21:00")

    def process_readings(*readings):
        rows = [
            {"faculty_code": "W", "datetime": start + h * HOUR, "tb": tb}
            for h, tb in readings
        ]
        folder.add("water_history", rows)
        alerts = water_stream_turbidity_alerts(spark, folder.path, output).collect()
        return sorted(
            ((a[1] - start) / HOUR, (a[2] - start) / HOUR, *a[3:]) for a in alerts
        )

    initial_alerts = process_readings(
        (0, 0.6), (0, 0.6), (2, 0.5), (3, INF), (3, NAN), (6, 0.9), (9.5, 0.7)
    )
    assert initial_alerts == [(0, 0, 2, 0.6), (6, 6, 1, 0.9), (9.5, 9.5, 1, 0.7)]
    assert process_readings((3, 0.8)) == [(0, 6, 4, 0.9), (9.5, 9.5, 1, 0.7)]


def test_new_breaches_at_many_facilities_do_not_rewrite_old_alert_files(
    spark, folder, output
):
    def process_breaches(time: str):
        rows = [
            {"faculty_code": f"W{n}", "datetime": ts(time), "tb": 0.9}
            for n in range(50)
        ]
        folder.add("water_history", rows)
        return water_stream_turbidity_alerts(spark, folder.path, output)

    old_files = set(process_breaches("2024-01-01 12:00").inputFiles())
    process_breaches("2024-01-02 23:00")
    alerts_df = process_breaches("2024-01-03 01:00")
    assert row_multiset(alerts_df, "breaches") == {(1,): 50, (2,): 50}
    assert old_files and old_files < set(alerts_df.inputFiles())


def test_running_stream_processes_new_files_until_stopped(
    spark, folder, output, warehouse
):
    board_table = warehouse.table(STATION_BOARD)
    upsert_done = Semaphore(0)
    original_upsert = Table.upsert

    def upsert_and_notify(table, df):
        original_upsert(table, df)
        upsert_done.release()

    def add_reading(time: str, pm25: float):
        row = {"station_code": "1", "datetime": ts(time), "pm25": pm25}
        folder.add("air_history", [row | {"batch_hour": ts("2024-01-02")}])

    add_reading("2024-01-01 05:00", 5.0)
    with patch.object(Table, "upsert", upsert_and_notify), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(
            air_stream_latest_reading, spark, folder.path, output, every="1 second"
        )
        try:
            assert upsert_done.acquire(timeout=120)
            add_reading("2024-01-01 04:00", 4.0)
            assert upsert_done.acquire(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert row_multiset(future.result()) == row_multiset(board_table.read())
    assert row_multiset(board_table.read(), "pm25", "readings") == {(5.0, 2): 1}
