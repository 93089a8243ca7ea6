"""Tests for reconciling sample record counts. All plants and samples are synthetic."""

import re

from gaugeworks.feeds.industrial import DAILY
from gaugeworks.operators.shapes import union_batches
from gaugeworks.quality import reconciliation
from gaugeworks.sources.inputs import Inputs
from tests.building import ts, row_multiset, paged_body, make_reply, sample_reply
from tests.comparing import get_physical_plan


def test_sample_counts_are_reconciled_with_single_merge_pass(spark, folder, warehouse):
    plant_list_body = paged_body([{"fltplt": "P1", "fltpltnm": "A"}])
    folder.add("plant_responses", [make_reply(ts("2024-01-01"), plant_list_body)])
    folder.add(
        "plant_addresses", [{"register_no": n, "plant_name": "A"} for n in (1, 2)]
    )
    first_sample = {"mesurede": "20240101"}
    second_sample = {"mesurede": "20240102"}
    responses = [
        sample_reply("2024-01-03", "P1", [first_sample, first_sample]),
        sample_reply("2024-01-04", "P1", [first_sample, second_sample]),
        sample_reply("2024-01-04", "P2", [first_sample]),
    ]
    folder.add("industrial_responses", responses)
    counts_df = union_batches(
        reconciliation._reconcile_samples(DAILY, Inputs(spark, folder.path), warehouse)
    )
    assert len(re.findall("Join type: LeftAnti", get_physical_plan(counts_df))) == 1
    count_columns = "received", "admitted", "stored", "expected_rows", "stored_rows"
    assert row_multiset(counts_df.groupBy("run_utc").sum(*count_columns)) == {
        (ts("2024-01-03"), 2, 2, 2, 4, 4): 1,
        (ts("2024-01-04"), 3, 2, 1, 2, 2): 1,
    }
