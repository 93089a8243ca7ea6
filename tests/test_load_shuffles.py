"""Tests for which rows a load shuffles. All readings are synthetic."""

from unittest.mock import patch

import pytest

from gaugeworks import tables
from gaugeworks.operators import joins
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.plans.hourly import AIR, HourlyJob
from gaugeworks.runtime import get_max_file_writers, with_max_file_writers
from tests.building import ts, row_multiset, make_df


@pytest.mark.parametrize("stations, shuffled", [(20_000, False), (20, True)])
def test_initial_history_load_shuffles_only_to_avoid_small_files(
    spark, folder, output, stations, shuffled
):
    days = ts("2024-01-01"), ts("2024-01-02")
    for day in days:
        rows = [{"datetime": day, "station_code": str(n)} for n in range(stations)]
        folder.add("air_history", [*rows, {"station_code": "0"}])
    job = HourlyJob(AIR, spark, folder.path, output)
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "hint", autospec=True, side_effect=df_class.hint
    ) as hint_spy:
        job.start_history()
    assert hint_spy.called == shuffled
    assert row_multiset(job.history.read(), "datetime") == {(None,): 2} | {
        (d,): stations for d in days
    }
    assert job.history.read(since=days[1].date()).count() == stations
    assert get_max_file_writers(spark) == 0


@pytest.mark.parametrize("files, arranged", [(2, False), (4, True)])
def test_write_requires_shuffle_when_task_would_have_to_sort(spark, files, arranged):
    datetime_expr = "make_timestamp_ntz(2024, 1, 1 + id % 3, 0, 0, 0) AS datetime"
    df = (
        with_max_file_writers(spark, files)
        .range(0, 60_000, 1, 1)
        .selectExpr(datetime_expr)
    )
    assert tables.AIR_HISTORY.is_arranged(df) == arranged


def test_merge_shuffles_only_rows_with_conflicting_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    first_batch = [(key, 1) for key in range(300)]
    df = make_df(spark, "k int, batch int", [*first_batch, (7, 2)])
    with patch.object(joins, "join_on", wraps=joins.join_on) as join_spy:
        inserted_df = select_rows_to_insert(df, ["k"], "batch")
    assert join_spy.call_args.args[0].count() == 2
    assert row_multiset(inserted_df) == dict.fromkeys(first_batch, 1)
