"""Boundary-condition tests for each report, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from gaugeworks import tables
from gaugeworks.analytics import (
    air_grades,
    air_series,
    air_statistics,
    energy,
    stations,
    water,
)
from gaugeworks.analytics.summaries import summarize_air
from gaugeworks.provinces import KOREA
from gaugeworks.quality import sensors
from gaugeworks.schemas import AIR_POLLED_SCHEMA, DUST, WATER_POLLED_SCHEMA
from tests.building import HOUR, NAN, ts, make_df

MONDAY = ts("2024-01-01")


def make_reading(hour: float, **columns) -> dict:
    time = MONDAY + hour * HOUR
    site = {"metro": "강원특별자치도", "station_code": "1", "faculty_code": "W"}
    return {"datetime": time, "batch_hour": time} | site | columns


def make_series(measure: str, values_by_hour: dict) -> list[dict]:
    return [
        make_reading(hour, **{measure: value}) for hour, value in values_by_hour.items()
    ]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, converting timestamps to hours since MONDAY."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple((v - MONDAY) / HOUR if type(v) is type(MONDAY) else v for v in r)
        for r in rows
    ]


@pytest.fixture
def air(spark):
    return lambda rows: make_df(spark, AIR_POLLED_SCHEMA, rows)


def test_weekly_mean_is_weighted_by_readings_and_merges_province_aliases(air):
    rows = make_series("pm10", {0: 10, 1: 10, 2: 10, 3: -1}) + [
        make_reading(24, pm10=50, metro="강원도")
    ]
    summary_df = summarize_air(air(rows), KOREA, ["week"])
    assert collect_sorted_rows(summary_df, "iso_code", "readings", "avg_pm10") == [
        ("KR-42", 5, 20)
    ]


def test_rolling_mean_uses_time_window_and_requires_eighteen_hours(air):
    rows = make_series("pm25", dict.fromkeys(range(18), 9) | {0.5: 45, 24: 9, 26: 9})
    means_df = air_series.compute_rolling_pm_means(air(rows))
    last_rows = collect_sorted_rows(means_df, "hour_start", "pm25_hours", "pm25_24h")[
        -4:
    ]
    assert last_rows == [(16, 17, None), (17, 18, 10), (24, 18, 9), (26, 17, None)]


def test_ozone_windows_can_end_in_missing_hours_and_cross_midnight(air):
    peaks_df = air_series.compute_daily_ozone_peaks(
        air(make_series("o3", dict.fromkeys(range(18, 24), 0.5)))
    )
    assert collect_sorted_rows(peaks_df, "date", "windows") == [
        (date(2024, 1, 1), 1),
        (date(2024, 1, 2), 2),
    ]


def test_episode_ends_at_threshold_or_missing_hour(air):
    pm25_by_hour = {22: 40, 23: 50, 24: 60, 25: 35, 26: 40, 27: 40, 29: 40}
    episodes_df = air_series.find_pm_episodes(air(make_series("pm25", pm25_by_hour)))
    assert collect_sorted_rows(episodes_df, "first_hour", "last_hour", "mean_pm25") == [
        (22, 24, 50)
    ]


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(air):
    filled_df = air_series.interpolate_pm_gaps(
        air(make_series("pm25", {0: 0, 3: NAN, 7: 14, 15: 1}))
    )
    interpolated_rows = [(hour, 2 * hour, 0 < hour < 7) for hour in range(8)]
    assert collect_sorted_rows(filled_df, "hour_start", "pm25", "filled") == [
        *interpolated_rows,
        (15, 1, False),
    ]


def test_reporting_gap_includes_hour_with_only_invalid_readings(air):
    gaps_df = sensors.find_reporting_gaps(
        air(make_series("pm10", {0: 1, 2: -1, 4.5: 1})), "station_code", DUST
    )
    assert collect_sorted_rows(
        gaps_df, "first_missing", "last_missing", "missing_hours"
    ) == [(1, 3, 3)]


def test_stuck_run_ends_at_hour_with_two_distinct_values(air):
    pm10_by_hour = dict.fromkeys(range(12), 7) | {2.5: 7, 3.5: -1, 6.5: 8}
    runs_df = sensors.find_stuck_runs(
        air(make_series("pm10", pm10_by_hour)), "station_code", DUST
    )
    assert collect_sorted_rows(
        runs_df, "pollutant", "first_hour", "hours", "stuck_value"
    ) == [("pm10", 0, 6, 7)]


def test_peer_outlier_exceeds_six_mads_and_requires_nonzero_mad(air):
    pm25_by_hour = {0: [4, 9, 10, 10, 10, 11, 17], 1: [5, 5, 5, 500]}
    rows = [
        make_reading(hour, pm25=value)
        for hour, values in pm25_by_hour.items()
        for value in values
    ]
    outliers_df = sensors.find_peer_outliers(air(rows))
    assert collect_sorted_rows(
        outliers_df, "pm25", "peers", "peer_median", "peer_mad"
    ) == [(17, 7, 10, 1)]


def test_ranking_breaks_ties_by_code_and_excludes_stations_below_min_readings(air):
    rows = [make_reading(0, station_code=code, pm25=5) for code in "ccbbaa"]
    ranked_df = air_statistics.rank_most_polluted_stations(
        air([*rows, make_reading(0, pm25=99)]), top=2, min_readings=2
    )
    assert collect_sorted_rows(ranked_df, "position", "station_code") == [
        (1, "a"),
        (2, "b"),
    ]


def test_daily_grade_uses_worst_pollutant(air):
    rows = [
        make_reading(0, pm25=15),
        make_reading(24, pm25=1, o3=0.001),
        make_reading(25, o3=0.1),
        make_reading(48),
    ]
    assert collect_sorted_rows(air_grades.compute_daily_grades(air(rows)), "grade") == [
        (0,),
        (2,),
    ]


def test_reverting_to_previous_station_name_creates_new_version(air):
    rows = make_series("station_name", {0: "a", 5: "a", 6: "b", 7: "a"})
    rows += [
        make_reading(6, station_name="c"),
        make_reading(2, station_name="late", batch_hour=MONDAY),
    ]
    versions_df = stations.build_station_versions(air(rows))
    assert collect_sorted_rows(
        versions_df, "version", "station_name", "valid_from", "valid_to", "hours_seen"
    ) == [
        (1, "a", 0, 6, 2),
        (2, "b", 6, 7, 1),
        (3, "a", 7, None, 1),
    ]


def test_lineage_links_stations_by_shared_name_only_within_province(air):
    code_name_pairs = [
        ("3", "a"),
        ("2", "a"),
        ("2", "b"),
        ("4", "b"),
        ("1", None),
        ("4", None),
    ]
    rows = [
        make_reading(0, station_code=code, station_name=name)
        for code, name in code_name_pairs
    ]
    lineage_df = stations.build_station_lineage(
        air([*rows, make_reading(0, station_name="a", metro="경기도")])
    )
    assert collect_sorted_rows(
        lineage_df, "station_code", "lineage_code", "lineage_size", "lineage_readings"
    ) == [
        ("1", "1", 1, 2),
        *((code, "2", 3, 5) for code in "234"),
    ]


def test_water_limits_are_inclusive_and_breaches_count_distinct_hours(spark):
    rows = [
        make_reading(0, cl=0.1, ph=8.5, tb=0.5),
        make_reading(23, cl=5, tb=0.6),
        make_reading(23.5, tb=0.7),
    ]
    daily_df = water.count_limit_breaches(
        make_df(spark, WATER_POLLED_SCHEMA, [*rows, make_reading(5, cl=-1)])
    )
    counts = collect_sorted_rows(
        daily_df, "measured_hours", "cl_hours", "ph_hours", "tb_hours", "breach_hours"
    )
    assert counts == [(2, 1, 0, 1, 1)]


def test_rollup_excludes_parent_town_only_in_months_with_ward_rows(spark):
    bills = [("A", "01", 100), ("A x", "01", 10), ("A y", "01", 20), ("A ", "02", 30)]
    rows = [("KR-41", None, *bill) for bill in [*bills, (None, "01", 60)]]
    rollup_df = energy.roll_up_leaf_districts(
        make_df(spark, tables.DISTRICT_BILLS.columns, rows)
    )
    assert collect_sorted_rows(
        rollup_df, "level", "town", "bills", "avg_electricity"
    ) == [
        ("city", None, 1, 60),
        ("city", "A", 3, 20),
        ("nation", None, 4, 30),
        ("province", None, 4, 30),
    ]


def test_year_over_year_uses_calendar_month_not_row_offset(spark):
    usage_by_month = {
        "2022-01": 10,
        "2022-03": 0,
        "2023-1": 20,
        "2023-02": 40,
        "2023-03": 60,
    }
    rows = [("A", "B", month, None, usage) for month, usage in usage_by_month.items()]
    yoy_df = energy.compute_year_over_year(
        make_df(spark, tables.ELECTRICITY_USAGE.columns, rows)
    )
    metrics = collect_sorted_rows(
        yoy_df, "power_use", "power_use_year_before", "year_ratio", "trailing_12m"
    )
    assert metrics[2:] == [(20, 10, 2, 10), (40, None, None, 20), (60, 0, None, 40)]


def test_midnight_is_last_solar_hour_and_rise_requires_consecutive_hours(spark):
    hourly_amounts = [("01", 0), ("12", 9), ("23", 5), ("00", 9), ("00", 2)]
    rows = [
        (f"{hour}:00:00", MONDAY.date(), "A", amount) for hour, amount in hourly_amounts
    ]
    peaks_df = energy.compute_daily_solar_peaks(
        make_df(spark, tables.SOLAR_HISTORY.columns, rows)
    )
    assert collect_sorted_rows(
        peaks_df, "peak_hour", "producing_hours", "steepest_rise"
    ) == [(12, 3, 4)]
