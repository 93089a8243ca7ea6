"""Tests that warehouse updates avoid redundant work. All readings are synthetic."""

from unittest.mock import patch

from gaugeworks.plans import refresh, solar
from gaugeworks.sources.inputs import Inputs
from tests.building import row_multiset, solar_fetch, solar_record


def update_solar(spark, folder, output) -> tuple[int, dict]:
    """Update the solar tables; return the decode count and (rows_before, rows_added) per load."""
    with (
        patch.object(refresh, "_feeds", return_value={"solar": solar.solar_by_region}),
        patch.object(
            solar, "solar_generation", wraps=solar.solar_generation
        ) as decode_spy,
    ):
        report_df = refresh.update_warehouse(spark, folder.path, output)
    loads = report_df.filter(
        "job IN ('solar_merge_load', 'solar_append_load')"
    ).collect()
    return decode_spy.call_count, {
        r.job.split("_")[1]: (r.rows_before, r.rows_added) for r in loads
    }


def test_solar_merge_and_append_loads_share_one_decode(spark, folder, output):
    folder.add("solar_responses", [solar_fetch("2024-01-01", solar_record(1, 1))])
    assert update_solar(spark, folder, output) == (
        1,
        {"merge": (0, 1), "append": (0, 1)},
    )
    second_fetch = solar_fetch(
        "2024-01-02 03:04:05.5", solar_record(1, 1), solar_record(2, 3)
    )
    folder.add("solar_responses", [second_fetch])
    assert update_solar(spark, folder, output) == (
        1,
        {"merge": (1, 1), "append": (1, 2)},
    )


def test_lagging_solar_load_decodes_its_backlog_separately(spark, folder, output):
    folder.add("solar_responses", [solar_fetch("2024-01-01", solar_record(1, 1))])
    solar.solar_merge_load(spark, folder.path, output)
    folder.add("solar_responses", [solar_fetch("2024-01-02", solar_record(2, 3))])
    assert update_solar(spark, folder, output) == (
        2,
        {"merge": (1, 1), "append": (0, 2)},
    )


def test_linked_table_is_read_from_source_location(spark, folder, tmp_path):
    folder.add("air_history", [{"station_code": "1"}])
    inputs = Inputs(spark, str(tmp_path / "linking"))
    inputs.link("air_history", Inputs(spark, folder.path).location("air_history"))
    df = inputs.table_or_empty("air_history")
    assert row_multiset(df, "station_code") == {("1",): 1}
    assert all(folder.path in file for file in df.inputFiles())
