"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from gaugeworks import marts, tables
from gaugeworks.catalog import JOBS
from gaugeworks.feeds.air import parse_air_readings
from gaugeworks.models import station_bias
from gaugeworks.operators import merge
from gaugeworks.operators.joins import balanced_join
from gaugeworks.provinces import KOREA
from gaugeworks.quality import upkeep
from gaugeworks.sources.inputs import Inputs
from tests.building import ts, make_df
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return str(data_root / "sf0.001")


def test_response_parsing_uses_no_shuffle_join_or_python_udf(spark, source):
    plan = get_physical_plan(
        parse_air_readings(Inputs(spark, source).table("air_responses"), KOREA)
    )
    assert not re.search("Exchange|Join|Python", plan)
    assert "EqualTo(http_status,200)" in plan
    parse_steps = [line for line in plan.splitlines() if "StructField(dataTime" in line]
    assert len(parse_steps) == 1


def test_seven_day_table_prunes_old_partitions(spark, warehouse):
    history = warehouse.history(tables.AIR_HISTORY)
    rows = [(ts("2024-02-22"),), (ts("2024-02-23"),), (None,)]
    history.create_if_missing(make_df(spark, history.spec.columns, rows))
    recent_df = marts.air_recent(
        history.read(since=date(2024, 2, 23)), KOREA, date(2024, 2, 29)
    )
    assert [file.split("/")[-2] for file in recent_df.inputFiles()] == [
        "event_date=2024-02-23"
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(datetime,2024-02-23",
        get_physical_plan(recent_df),
    )


def test_merge_reads_only_key_columns_of_affected_hours(spark, warehouse):
    history = warehouse.history(tables.AIR_HISTORY)
    rows = [(ts("2024-01-01"),), (ts("2024-01-02 05:00"),)]
    history.create_if_missing(make_df(spark, history.spec.columns, rows))
    poll_df = make_df(
        spark,
        history.spec.columns,
        [{"datetime": ts("2024-01-02"), "station_code": "1"}],
    )
    with patch.object(merge, "balanced_join") as mock_join:
        merge.select_rows_to_insert(
            poll_df, history.spec.key, "batch_hour", history.read_near(poll_df)
        )
    conflicting_keys_df = mock_join.call_args.args[1]
    plan = get_physical_plan(conflicting_keys_df)
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-02", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(datetime,2024-01-02T00:00", plan)
    assert "ReadSchema: struct<datetime:timestamp_ntz,station_code:string>" in plan


def test_summary_refresh_scans_only_partitions_with_new_rows(spark, warehouse):
    history = warehouse.history(tables.AIR_HISTORY)
    summary = warehouse.table(upkeep.STATION_DAILY_SUMMARY)
    history.create_if_missing(
        make_df(spark, history.spec.columns, [(ts("2024-01-01"),)])
    )
    upkeep.refresh_station_daily_summary(summary, history)
    history.table.append(
        make_df(spark, history.table.spec.columns, [(ts("2024-01-02"),)])
    )
    with patch.object(summary, "replace_partitions") as mock_write:
        upkeep.refresh_station_daily_summary(summary, history)
    plan = get_physical_plan(mock_write.call_args.args[0])
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-02", plan)


def test_station_factor_iteration_uses_no_udfs_and_shuffles_only_aggregates(
    spark, source
):
    plans = []

    def capture_plan_and_join(cells_df, levels_df, keys):
        plans.append(get_physical_plan(levels_df).split("InMemoryRelation")[0])
        return balanced_join(cells_df, levels_df, keys)

    with patch.object(station_bias, "balanced_join", capture_plan_and_join):
        factors_df = station_bias.fit_station_factors(
            Inputs(spark, source).table("air_history"), passes=2
        )
    assert not re.search(
        "Python|Arrow|collect_list", plans[1] + get_physical_plan(factors_df)
    )
    assert len(re.findall(r"\bExchange", plans[1])) == 1


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("air_period_summary", 2),
        ("air_rolling_24h", 2),
        ("ozone_daily_max_8h", 2),
        ("air_gap_fill", 2),
        ("air_pollution_episodes", 2),
        ("air_reporting_gaps", 2),
        ("air_stuck_sensors", 2),
        ("air_worst_stations", 2),
        ("air_hour_of_week_profile", 1),
        ("air_pollutant_correlations", 1),
        ("air_approx_quantiles", 1),
        ("water_limit_breaches", 1),
    ],
)
def test_reports_scan_once_and_aggregate_before_shuffle(spark, source, name, shuffles):
    plan = get_physical_plan(JOBS[name](spark, source))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")
    assert not re.search(r"ReadSchema: .*(_name|batch_hour)", plan)
