"""Tests comparing the reusable operators with brute-force implementations on small random data."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gaugeworks.operators.changes import diff_rows
from gaugeworks.operators.clipping import sigma_clip
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.histograms import Histograms
from gaugeworks.operators.joins import join_as_of
from gaugeworks.operators.merge import (
    select_rows_to_insert,
    select_latest_batch_per_key,
    upsert_rows,
)
from gaugeworks.operators.pruning import build_time_filter, build_pruning_filter
from gaugeworks.operators.series import sessionize_spans
from gaugeworks.operators.shapes import move_columns_first, union_with_label
from tests.building import HOUR, ts, row_multiset, make_df

ROW_SCHEMA = "a int, b int, batch int, value int"


def generate_random_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    key_values = [None, 0, 1, 2, 3]
    return [
        (
            rng.choice(key_values),
            rng.choice(key_values),
            rng.randrange(4),
            rng.randrange(3),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("null_safe", [False, True])
def test_multi_batch_merge_matches_sequential_merges(spark, null_safe):
    existing = generate_random_rows(1, 10)
    incoming = generate_random_rows(2, 120)
    expected = list(existing)
    for batch in range(4):
        existing_keys = {
            row[:2] for row in expected if null_safe or None not in row[:2]
        }
        expected += [
            row for row in incoming if row[2] == batch and row[:2] not in existing_keys
        ]
    inserted_df = select_rows_to_insert(
        make_df(spark, ROW_SCHEMA, incoming),
        ["a", "b"],
        "batch",
        make_df(spark, ROW_SCHEMA, existing),
        null_safe=null_safe,
    )
    assert row_multiset(inserted_df) == Counter(expected[len(existing) :])


def test_multi_batch_upsert_matches_sequential_upserts(spark):
    existing = generate_random_rows(3, 40)
    incoming = generate_random_rows(4, 30)
    expected = list(existing)
    for batch in range(4):
        batch_rows = [row for row in incoming if row[2] == batch]
        expected = [
            row for row in expected if row[:2] not in {new[:2] for new in batch_rows}
        ] + batch_rows
    latest_df = select_latest_batch_per_key(
        make_df(spark, ROW_SCHEMA, incoming), ["a", "b"], "batch"
    )
    assert row_multiset(
        upsert_rows(make_df(spark, ROW_SCHEMA, existing), latest_df, ["a", "b"])
    ) == Counter(expected)


def test_as_of_join_uses_latest_state_even_if_value_is_null(spark):
    events_df = make_df(
        spark, "k int, t int", [(1, 0), (1, 1), (1, 4), (1, 4), (1, 9), (2, 5)]
    )
    states_df = make_df(
        spark, "k int, since int, v int", [(1, 1, 10), (1, 5, None), (3, 0, 30)]
    )
    assert row_multiset(join_as_of(events_df, states_df, ["k"], "t", "since")) == {
        (1, 0, None, None): 1,
        (1, 1, 1, 10): 1,
        (1, 4, 1, 10): 2,
        (1, 9, 5, None): 1,
        (2, 5, None, None): 1,
    }


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(6)
    values_with_outliers = [rng.gauss(20, 3) for _ in range(400)] + [
        20.0 + 2**power for power in range(4, 12)
    ]
    return {
        "spiky": values_with_outliers,
        "coarse": [float(rng.randrange(30)) for _ in range(500)] + [999.0] * 3,
        "even": [1.0, 2.0, 4.0, 8.0],
        "constant": [0.1] * 7,
        None: [5.0],
    }


@pytest.fixture(scope="module", params=[1000, 10], ids=["compact", "wide"])
def histograms(request, spark, groups) -> Histograms:
    rows = [(name, value) for name, values in groups.items() for value in values]
    result = Histograms.of(
        make_df(spark, "g string, value double", rows), ["g"], request.param
    )
    assert (result.wide is None) == (request.param == 1000)
    return result


def collect_approx_by_group(df, *columns) -> dict:
    return {
        row[0]: pytest.approx(row[1:]) for row in df.select("g", *columns).collect()
    }


def test_percentiles_are_exact(histograms, groups):
    percentiles = {"low": 1, "mid": 50, "high": 98, "top": 100}
    expected = {
        name: (
            len(v),
            *(sorted(v)[-(-p * len(v) // 100) - 1] for p in percentiles.values()),
        )
        for name, v in groups.items()
    }
    assert (
        collect_approx_by_group(
            histograms.percentiles(percentiles), "readings", *percentiles
        )
        == expected
    )


def test_median_and_mad_are_exact(histograms, groups):
    def compute_stats(values):
        median = statistics.median(values)
        return len(values), median, statistics.median(abs(v - median) for v in values)

    expected = {name: compute_stats(values) for name, values in groups.items()}
    assert (
        collect_approx_by_group(
            histograms.median_and_mad(), "readings", "median", "mad"
        )
        == expected
    )


def test_sigma_clip_iterates_until_convergence(spark, groups):
    def clip(values):
        if len(values) == 1:
            return 1, values[0], None
        mean = statistics.mean(values)
        stddev = statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        return (len(inliers), mean, stddev) if inliers == values else clip(inliers)

    groups = groups | {"huge spike": [1.0, 2.0] * 20 + [1e15]}
    expected = {name: (len(values), *clip(values)) for name, values in groups.items()}
    groups["on the limit"], expected["on the limit"] = [7.3] * 17 + [6.3, 8.3], (
        19,
        19,
        7.3,
        1 / 3,
    )
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = sigma_clip(make_df(spark, "g string, value double", rows), ["g"], 3.0)
    assert (
        collect_approx_by_group(result_df, "readings", "kept", "baseline", "spread")
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:])) + [(399, leaf) for leaf in range(300, 399)]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)] + [
        (700, 700)
    ]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        row_multiset(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_long_chain_converges_to_single_component(spark):
    edges_df = spark.range(2**14).selectExpr("id", "id + 1")
    assert row_multiset(connected_components(edges_df), "root") == {(0,): 2**14}


def test_long_span_extends_session_past_nested_spans(spark):
    spans_df = make_df(
        spark, "k int, a int, z int", [(1, 0, 20), (1, 2, 3), (1, 23, 23), (1, 27, 28)]
    )
    sessions_df = sessionize_spans(spans_df, ["k"], "a", "z", lit(3))
    assert set(row_multiset(sessions_df, "a", "run")) == {
        (0, 1),
        (2, 1),
        (23, 1),
        (27, 2),
    }


def test_diff_distinguishes_revisions_from_additions(spark):
    old_df = make_df(
        spark, "k int, v int", [(1, 1), (1, 1), (2, 1), (None, 1), (4, None), (5, 1)]
    )
    new_df = make_df(
        spark, "k int, v int", [(1, 1), (1, 2), (3, 1), (None, 2), (4, None), (5, 1)]
    )
    assert sorted(
        row_multiset(diff_rows(old_df, new_df, ["k"])).elements(), key=str
    ) == [
        ("added", 3, 1),
        ("removed", 2, 1),
        ("revised_from", None, 1),
        ("revised_to", 1, 2),
        ("revised_to", None, 2),
    ]


def test_pruning_filter_never_drops_matching_rows(spark):
    df = make_df(spark, "x int", [(None,), *((n,) for n in range(12))])

    def apply_filter(values, limit):
        values_df = make_df(spark, "v int", [(value,) for value in values])
        return {
            row.x
            for row in df.filter(build_pruning_filter("x", values_df, limit)).collect()
        }

    assert apply_filter([2, 10, 10, None], 5) == {2, 10, None}
    assert apply_filter([], 5) == set()
    assert apply_filter([8, 10, None], 2) == {8, 9, 10, None}


def test_time_filter_matches_exact_timestamps_or_falls_back_to_whole_days(
    spark, monkeypatch
):
    start = ts("2024-03-09")
    df = make_df(spark, "t timestamp_ntz", [(start + n * HOUR,) for n in range(72)])
    batch_df = make_df(spark, "t timestamp_ntz", [(ts("2024-03-10 02:30"),), (None,)])
    assert row_multiset(df.filter(build_time_filter(df.limit(1), "t"))) == {(start,): 1}
    monkeypatch.setattr("gaugeworks.operators.pruning.MAX_LISTED_VALUES", 1)
    matched_times = {
        row.t for row in df.filter(build_time_filter(batch_df, "t")).collect()
    }
    assert matched_times == {start + n * HOUR for n in range(24, 48)}


def test_union_matches_columns_by_name(spark):
    df1 = make_df(spark, "a int, b int", [(1, 2)] * 2)
    df2 = make_df(spark, "c int, a int", [(3, 4)])
    union_df = move_columns_first(
        union_with_label({"one": df1, "two": df2}, "source"), "c"
    )
    assert union_df.columns == ["c", "source", "a", "b"]
    assert row_multiset(union_df) == {(None, "one", 1, 2): 2, (3, "two", 4, None): 1}
