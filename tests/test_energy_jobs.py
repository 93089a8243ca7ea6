from collections import Counter
from datetime import date

import pytest

from gaugeworks import tables
from gaugeworks.plans import household, solar
from gaugeworks.plans.quarantine import failed_replies_spec
from gaugeworks.sinks.commits import CommitLog
from tests.building import (
    row_multiset,
    bill_reply,
    electricity_reply,
    get_file_mtimes,
    solar_fetch,
    solar_record,
)
from tests.failing import stopping_at


def item(heat_xml="<heat>2</heat>") -> str:
    return f"<item><elect>1</elect>{heat_xml}<waterCool>3</waterCool><waterHot>4</waterHot></item>"


def test_electricity_is_published_with_iso_codes_and_totals(spark, folder):
    usage_rows = [
        ("강원도", 1, 0.125),
        ("서울특별시", 1, 1.015),
        ("강원특별자치도", 1, 0.545),
        ("?", 200, 250.5),
    ]
    records = [
        dict(zip(("metro", "houseCnt", "powerUsage"), row)) for row in usage_rows
    ]
    folder.add("electricity_responses", [electricity_reply("2024-02-01", *records)])
    published_df = household.electricity_by_region(spark, folder.path)
    assert set(row_multiset(published_df, "iso_code", "metro", "total_usage")) == {
        ("KR-42", "강원특별자치도", 0.12),
        ("KR-11", "서울특별시", 1.01),
        ("KR-42", "강원특별자치도", 0.55),
        (None, None, 50100.0),
    }


def test_full_refresh_overwrites_table_unless_batch_is_empty_or_already_loaded(
    spark, folder, output
):
    def run_load(*responses):
        folder.add("electricity_responses", list(responses))
        usage_df = household.electricity_usage_load(spark, folder.path, output)
        return sorted(row.bill for row in usage_df.collect())

    assert run_load(electricity_reply("2024-01-01")) == []
    assert run_load(electricity_reply("2024-02-01", {"bill": 1}, {"bill": 2})) == [1, 2]
    mtimes_before = get_file_mtimes(output)
    assert run_load(electricity_reply("2024-03-01")) == [1, 2]
    assert get_file_mtimes(output) == mtimes_before
    assert run_load(electricity_reply("2024-03-01", {"bill": 3})) == [3]
    assert run_load(electricity_reply("2024-03-01", {"bill": 4})) == [3, 4]
    exported_df = spark.read.csv(
        f"{output}/csv/{tables.ELECTRICITY_USAGE.name}", header=True
    )
    assert row_multiset(exported_df, "bill") == {("3.0",): 1, ("4.0",): 1}


def test_complete_bills_below_province_level_are_published(
    spark, folder, output, warehouse
):
    district_names = {
        11000: "서울특별시",
        11110: "서울특별시 종로구",
        26110: "부산광역시 중구",
        36110: "세종특별자치시",
        41192: "경기도 부천시 원미구 ",
    }
    items = dict.fromkeys([*district_names, 99999], item())
    items |= {11110: item("<heat>0</heat>"), 26110: item("<heat/>")}
    responses = [bill_reply("2024-02-01", code, body) for code, body in items.items()]
    non_xml_response = bill_reply("2024-02-01", 11110, item(), content_type="text/html")
    folder.add("districts", list(district_names.items()))
    folder.add("bill_responses", [*responses, non_xml_response])
    published_df = household.bills_by_district(spark, folder.path, output)
    assert row_multiset(
        published_df, "iso_code", "metro", "city", "year_month", "heat"
    ) == {
        ("KR-11", "서울특별시", "종로구", "2023-01", 0): 1,
        ("KR-50", "세종특별자치시", None, "2023-01", 2): 1,
        ("KR-41", "경기도", "부천시 원미구 ", "2023-01", 2): 1,
        (None, None, None, "2023-01", 2): 1,
    }
    assert warehouse.table(tables.ENERGY_BILLS).read().count() == 6
    assert row_multiset(
        warehouse.table(failed_replies_spec("bill")).read(), "reason"
    ) == {("not_xml",): 1}
    export_files = get_file_mtimes(f"{output}/csv/{tables.DISTRICT_BILLS.name}")
    assert any(
        ",부천시 원미구 ," in file.read_text("utf-8").replace('"', "")
        for file in export_files
    )


def test_district_import_accepts_custom_csv_header(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("코드,이름,상태\n11110,가 나,\n", "utf-8")
    districts_df = household.import_districts(spark, str(tmp_path))
    assert districts_df.dtypes[0] == ("district_code", "bigint")
    assert districts_df.collect() == [(11110, "가 나", None)]


def test_unknown_region_rejects_all_pages_of_fetch(spark, folder, output, warehouse):
    responses = [
        solar_fetch("2024-01-29", solar_record(1, 1.5), solar_record(24, -2, "대전시")),
        solar_fetch("2024-01-29", solar_record(1, 7), network_id=2),
        solar_fetch(
            "2024-01-29", solar_record(2, 7, "서울시 "), network_id=2, page_no=2
        ),
    ]
    folder.add("solar_responses", responses)
    extracted_df = solar.solar_extract(spark, folder.path, output)
    assert row_multiset(
        extracted_df, "hour", "date", "metro", "amgo", "region_code"
    ) == {
        ("01:00:00", date(2023, 12, 31), "서울특별시", 1.5, 11000): 1,
        ("00:00:00", date(2023, 12, 31), "대전광역시", -2, 25000): 1,
    }
    rejected_df = warehouse.table(solar.REJECTED_FETCHES).read()
    assert row_multiset(rejected_df, "network_id", "region_name") == {(2, "서울시 "): 1}


def test_refetched_day_fills_gaps_on_merge_and_duplicates_on_append(
    spark, folder, output
):
    initial_records = [solar_record(1, 1), solar_record("?", 2)]
    folder.add("solar_responses", [solar_fetch("2024-01-29", *initial_records)])
    solar.solar_merge_load(spark, folder.path, output)
    refetched_records = [solar_record(1, 3), solar_record("?", 4), solar_record(2, 5)]
    folder.add("solar_responses", [solar_fetch("2024-01-30", *refetched_records)])
    with stopping_at(CommitLog, "commit"):
        solar.solar_merge_load(spark, folder.path, output)
    for job in (solar.solar_merge_load, solar.solar_by_region):
        assert row_multiset(job(spark, folder.path, output), "amgo") == Counter(
            [(1,), (2,), (4,), (5,)]
        )
    assert solar.solar_append_load(spark, folder.path, output).count() == 5


def test_rejects_entire_extract_with_reordered_columns(warehouse, tmp_path):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    row = "01:00:00,2023-12-31,A,,11000,1\n"
    (extracts_dir / "a.csv").write_text(
        "hour,date,metro,amgo,region_code,network_id\n" + row
    )
    assert solar.append_extracts(warehouse, str(extracts_dir)).first().amgo is None
    (extracts_dir / "b.csv").write_text(
        "hour,date,metro,amgo,network_id,region_code\n" + row
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        solar.append_extracts(warehouse, str(extracts_dir))
    assert warehouse.table(tables.SOLAR_FETCHES).read().count() == 1


def test_incremental_append_matches_single_load(spark, folder, output):
    responses = [
        solar_fetch("2024-01-29 00:10:05", solar_record(1, 1), solar_record(1, 1)),
        solar_fetch("2024-01-30", solar_record(1, 1), solar_record(2, 2, day="?")),
        solar_fetch(
            "2024-01-29 00:10:05", solar_record(1, 1), solar_record(3, 3), page_no=2
        ),
        solar_fetch("2024-01-31"),
    ]
    for response in responses:
        folder.add("solar_responses", [response])
        appended_df = solar.solar_append_load(spark, folder.path, output)
    assert row_multiset(appended_df, "amgo") == {(1,): 4, (2,): 1, (3,): 1}
    assert row_multiset(appended_df) == row_multiset(
        solar.solar_append_load(spark, folder.path)
    )


def test_fetch_rejected_by_late_page_leaves_no_csv_rows(spark, folder, output):
    folder.add("solar_responses", [solar_fetch("2024-01-29", solar_record(1, 1))])
    solar.solar_extract(spark, folder.path, output)
    folder.add(
        "solar_responses",
        [solar_fetch("2024-01-29", solar_record(2, 1, "?"), page_no=2)],
    )
    assert solar.solar_extract(spark, folder.path, output).isEmpty()
    assert spark.read.csv(f"{output}/csv/landing/solar", header=True).isEmpty()
    assert solar.solar_append_load(spark, folder.path, output).isEmpty()
