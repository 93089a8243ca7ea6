"""Tests comparing approximate aggregates with exact results."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from gaugeworks.analytics.air_statistics import (
    estimate_active_stations,
    air_approx_active_stations,
    air_approx_quantiles,
    build_station_sketches,
)
from gaugeworks.sources.inputs import Inputs
from tests.building import HOUR, INF, NAN, InputFolder, ts, row_multiset


@pytest.fixture(scope="module")
def readings() -> list[dict]:
    rng = random.Random(11)
    common_codes = ["hot"] * 10 + ["", None]
    return [
        {
            "datetime": rng.choice(
                [None] + [ts("2024-01-27") + rng.randrange(240) * HOUR] * 30
            ),
            "metro": rng.choice(["A"] * 20 + ["B", None]),
            "station_code": rng.choice(common_codes + [str(rng.randrange(20000))] * 20),
            "pm25": rng.choice(
                [None, NAN, INF, -1.0] + [rng.lognormvariate(3, 1)] * 30
            ),
            "o3": rng.choice([0.0] + [None] * 999),
        }
        for _ in range(80000)
    ]


@pytest.fixture(scope="module")
def source(readings, tmp_path_factory) -> str:
    folder = InputFolder(tmp_path_factory.mktemp("estimates"))
    for part in range(4):
        folder.add("air_history", readings[part::4])
    return folder.path


def test_approx_quantiles_are_within_rank_error_bound(spark, source, readings):
    groups = defaultdict(list)
    for row in readings:
        for name in ("pm25", "o3"):
            if (
                row["metro"]
                and row["datetime"]
                and row[name] is not None
                and 0 <= row[name] < INF
            ):
                groups[
                    row["metro"], row["datetime"].date().replace(day=1), name
                ].append(row[name])
    result = {row[:3]: row for row in air_approx_quantiles(spark, source).collect()}
    assert result.keys() == groups.keys()
    for key, row in result.items():
        values, n = sorted(groups[key]), len(groups[key])
        assert row.readings == n
        assert row.p50 <= row.p95 <= row.p99
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_station_counts_are_within_five_percent(spark, source, readings):
    groups = defaultdict(list)
    for row in readings:
        if None not in (row["metro"], row["datetime"], row["station_code"]):
            day = row["datetime"].date()
            week_start = day - timedelta(day.weekday())
            period_starts = {
                "day": day,
                "week": week_start,
                "month": day.replace(day=1),
            }
            for period in period_starts.items():
                for metro in (row["metro"], "all"):
                    groups[*period, metro].append(row["station_code"])
    result = {
        row[:3]: row for row in air_approx_active_stations(spark, source).collect()
    }
    assert result.keys() == groups.keys()
    for key, codes in groups.items():
        assert result[key].readings == len(codes)
        assert result[key].stations == pytest.approx(len(set(codes)), rel=0.05, abs=1)


def test_station_counts_are_unaffected_by_duplicates_and_row_order(spark, source):
    def estimate_counts(df):
        return row_multiset(
            estimate_active_stations(build_station_sketches(df)).drop("readings")
        )

    history_df = Inputs(spark, source).table("air_history")
    assert estimate_counts(history_df) == estimate_counts(
        history_df.union(history_df).repartition(3, "pm25")
    )
