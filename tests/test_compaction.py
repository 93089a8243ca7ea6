"""Tests for how compaction partitions rows across tasks. All readings are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gaugeworks.quality import upkeep
from gaugeworks.sinks.history import to_seed_rows
from gaugeworks.sources.inputs import Inputs
from tests.building import NAN, ts, row_multiset, get_file_mtimes
from tests.comparing import get_physical_plan


def make_reading(
    day: int, station_code: int, pm10: float = 1.0, arrival: str = "2024-01-09"
) -> dict:
    return {
        "datetime": ts(f"2024-01-0{day}"),
        "station_code": str(station_code),
        "pm10": pm10,
        "batch_hour": ts(arrival),
    }


@pytest.fixture
def history(folder, monkeypatch):
    monkeypatch.setattr(upkeep, "ROWS_PER_TASK", 200, raising=False)
    folder.add(
        "air_history",
        [make_reading(day, code) for day in (1, 2) for code in range(500)],
    )
    return folder


def test_splits_large_date_partitions_across_tasks(spark, history, output):
    history.add(
        "air_history", [make_reading(1, 7, NAN)] * 300 + [make_reading(2, 7, 0.0)]
    )
    history.add(
        "air_history", [make_reading(1, 7, NAN, "2024-01-03"), make_reading(2, 7, -0.0)]
    )
    compacted_df = upkeep.air_history_compaction(spark, history.path, output)
    assert row_multiset(compacted_df, "batch_hour", "copies") == {
        (ts("2024-01-09"), 1): 1000,
        (ts("2024-01-09"), 2): 1,
        (ts("2024-01-03"), 301): 1,
    }
    files = get_file_mtimes(output)
    assert max(pq.read_metadata(file).num_rows for file in files) <= 250
    assert max(Counter(file.parent for file in files).values()) <= 5


def test_deduplication_aggregates_only_after_single_shuffle(spark, history):
    history_df = Inputs(spark, history.path).table("air_history")
    plan = get_physical_plan(
        upkeep.deduplicate_readings(to_seed_rows(history_df), history_df.columns[:-1])
    )
    operators = re.findall(r"^\(\d+\) (Exchange|HashAggregate)", plan, re.MULTILINE)
    assert operators == ["Exchange", "HashAggregate", "HashAggregate"]
