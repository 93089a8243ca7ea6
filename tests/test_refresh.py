"""Tests for refreshing all feeds and running jobs and commands against the resulting warehouse."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from gaugeworks import tables
from gaugeworks.catalog import JOBS
from gaugeworks.cli import main
from gaugeworks.plans import solar
from gaugeworks.plans.refresh import refresh_all_feeds
from gaugeworks.quality.reconciliation import load_reconciliation
from tests.building import get_file_mtimes


@pytest.fixture(scope="module")
def source(data_root) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def half_done(spark, source, tmp_path_factory):
    """Run a refresh with a failing solar load; return the warehouse path, error and file mtimes."""
    output = tmp_path_factory.mktemp("refresh")
    with patch.object(solar, "solar_merge_load", side_effect=OSError("unreadable")):
        with pytest.raises(ExceptionGroup) as exc_info:
            refresh_all_feeds(spark, str(source), str(output))
    return output, exc_info.value, get_file_mtimes(output)


@pytest.fixture(scope="module")
def resumed(spark, source, half_done):
    output = half_done[0]
    return output, refresh_all_feeds(spark, str(source), str(output)).toArrow()


def test_failed_feed_blocks_only_its_own_table(half_done):
    output, error, files = half_done
    assert error.message == "failed feeds: solar"
    published_tables = {
        f.parents[1].name for f in files if f.parents[2] == output / "analytics"
    }
    assert len(published_tables) == 6
    assert "solar_energy_with_isocode" not in published_tables


def test_air_reports_include_merged_polls(spark, source, resumed):
    report_df = JOBS["air_rolling_24h"](spark, str(source), str(resumed[0]))
    assert all(tables.AIR_HISTORY.name in file for file in report_df.inputFiles())
    assert report_df.count() > JOBS["air_rolling_24h"](spark, str(source)).count()


def test_warehouse_tables_can_be_queried_with_sql(source, resumed, capsys):
    query = """
        SELECT count(*) = (SELECT count(*) FROM solar_energy_with_isocode) AS agree
        FROM solar_energy JOIN iso_3166_2_kr USING (metro)"""
    main(["sql", query, "--data", str(source), "--output", str(resumed[0])])
    assert "|true |" in capsys.readouterr().out


@pytest.mark.filterwarnings("error:.*differ from the tables")
def test_reconciliation_matches_table_row_counts(spark, source, resumed):
    reconciliation_df = load_reconciliation(spark, str(source), str(resumed[0]))
    row_counts = dict(zip(*resumed[1].to_pydict().values()))
    initial_counts = {
        feed: len(pq.read_table(source / f"{feed}_history.parquet"))
        for feed in ("air", "water")
    }
    assert dict(reconciliation_df.groupBy("feed").sum("stored_rows").collect()) == {
        "air": row_counts["air_hourly_load"] - initial_counts["air"],
        "water": row_counts["water_hourly_load"] - initial_counts["water"],
        "solar": row_counts["solar_merge_load"],
        "electricity": row_counts["electricity_usage_load"],
        "bill": row_counts["energy_bills_load"],
        "industrial_daily": row_counts["industrial_water_daily_load"],
        "industrial_weekly": row_counts["industrial_water_weekly_load"],
    }


def test_superseded_command_lists_only_replaced_directories(resumed, capsys):
    main(["superseded", "--output", str(resumed[0]), "--keep-versions", "1"])
    superseded_paths = capsys.readouterr().out.split()
    assert f"{resumed[0]}/{tables.AIR_CURRENT.name}/commit=0" in superseded_paths
    assert not any(f"{tables.AIR_HISTORY.name}/" in path for path in superseded_paths)
