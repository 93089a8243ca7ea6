"""Tests for the broadcast and salted paths of balanced_join, with AQE off so it cannot mask skew."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gaugeworks.catalog import JOBS
from gaugeworks.operators import joins
from gaugeworks.operators.joins import balanced_join
from tests.building import ts, row_multiset
from tests.comparing import get_physical_plan

ROWS, TASKS = 6000, 16


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


@pytest.fixture(params=["broadcast", "salted"])
def path(request, monkeypatch) -> str:
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    return request.param


@pytest.fixture
def rows(session):
    """Return a skewed DataFrame: a third of the rows are identical and a third have a null key."""
    key_expr = "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END) AS k"
    return session.range(0, ROWS, 1, 2 * TASKS).selectExpr(key_expr)


@pytest.fixture
def evens(session):
    return session.range(0, ROWS, 2).selectExpr("id AS k", "id + 1 AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_plain_join_for_each_join_type(rows, evens, path, how):
    joined_df = balanced_join(rows, evens, ["k"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        path == "broadcast"
    )
    assert row_multiset(joined_df) == row_multiset(rows.join(evens, "k", how))


def test_join_is_null_safe_and_applies_extra_condition(session, rows, path):
    right_df = session.sql("VALUES (NULL, 1), (0, 2), (0, 3), (2, 4) AS t(k, v)")
    joined_df = balanced_join(rows, right_df, ["k"], only_if=col("v") != 3)
    assert row_multiset(joined_df) == Counter(
        {(None, 1): ROWS // 3, (0, 2): ROWS // 3, (2, 4): 1}
    )


def test_hot_key_is_spread_across_partitions(rows, evens, path):
    partition_sizes = row_multiset(
        balanced_join(rows, evens, ["k"], "left").select(spark_partition_id())
    )
    assert max(partition_sizes.values()) < ROWS / 6


def test_few_rows_with_large_values_are_not_broadcast(session, rows):
    large_values_df = session.range(3).selectExpr(
        "id AS k", "repeat('x', 6000000) AS v"
    )
    assert "Broadcast" not in get_physical_plan(
        balanced_join(rows, large_values_df, ["k"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(
    rows, evens, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 128)
    right_df = evens.union(evens.limit(1).selectExpr("NULL", "-1"))
    joined_df = balanced_join(rows, right_df, ["k"], how, sparse=True)
    assert row_multiset(joined_df) == row_multiset(
        joins.join_on(rows, right_df, ["k"], how)
    )


def test_validation_shuffles_only_duplicate_key_candidates(spark, folder, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    timestamps = {"datetime": ts("2024-01-01"), "batch_hour": ts("2024-01-01")}
    folder.add(
        "air_history", [timestamps | {"station_code": str(n)} for n in [7, *range(300)]]
    )
    folder.add("water_history", [])
    with patch.object(joins, "join_on", wraps=joins.join_on) as join_spy:
        report_df = JOBS["history_validation"](spark, folder.path)
    assert sum(call.args[0].count() for call in join_spy.call_args_list) == 2
    duplicate_check_df = report_df.filter("check_name = 'repeated_key'")
    assert row_multiset(duplicate_check_df, "failed_rows", "total_rows") == {
        (2, 301): 1,
        (0, 0): 1,
    }
