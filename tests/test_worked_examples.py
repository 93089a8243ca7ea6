"""End-to-end job tests on a single input folder small enough to verify every result by hand.

All API responses and readings are synthetic.
"""

from datetime import date

import pytest
from gaugeworks.plans.refresh import update_warehouse
from gaugeworks.quality.reconciliation import LOAD_DIFFERENCES, load_reconciliation
from tests.building import (
    InputFolder,
    air_poll,
    air_record,
    ts,
    row_multiset,
    bill_reply,
    electricity_reply,
    paged_body,
    make_reply,
    sample_reply,
    solar_fetch,
    solar_record,
    water_poll,
    water_record,
)

SEOUL = "서울특별시"
GANGWON = "강원특별자치도"
OLD_GANGWON = "강원도"
# The year 2023 ends on a Sunday.
SUN = date(2023, 12, 31)
MON = date(2024, 1, 1)
TUE = date(2024, 1, 2)
LAST_WEEK = date(2023, 12, 25)
DECEMBER = date(2023, 12, 1)
FIRST, SECOND = "2024-02-01", "2024-02-02"
BILL_XML_TEMPLATE = "<item><elect>{}</elect><heat>2</heat><waterCool>3</waterCool><waterHot>{}</waterHot></item>"
# The first record intentionally contains a duplicate JSON key.
PLANTS_JSON = '{"response":{"body":{"items":{"item":[{"fltplt":1,"fltplt":"P","fltpltnm":"p"},{}]}}}}'


def write_tables(folder: InputFolder) -> None:
    def air_row(time, code, pm10, pm25, batch_hour=None):
        site = {
            "metro": SEOUL,
            "station_code": code,
            "batch_hour": ts(batch_hour or time),
        }
        return site | {"datetime": ts(time), "pm10": pm10, "pm25": pm25}

    def water_row(time, address, code, tb):
        return (ts(time), address, None, code, 0.5, None, tb, ts("2024-01-01 00:00"))

    def daily_solar_records(*amounts):
        days = ("20231231", "20240101", "20240102")
        return [solar_record(12, amount, day=day) for day, amount in zip(days, amounts)]

    def usage_record(month, house_count, power_usage, bill):
        return {
            "metro": SEOUL,
            "month": month,
            "houseCnt": house_count,
            "powerUsage": power_usage,
            "bill": bill,
        }

    def daily_samples_reply(run_time, plant, samples, page_no=1, **pagination):
        items = [{"mesurede": day, "item3": ph} for day, ph in samples]
        return make_reply(
            ts(run_time),
            paged_body(items, **pagination),
            feed="daily",
            fltplt=plant,
            page_no=page_no,
        )

    rows_by_table = {
        "air_history": [
            air_row("2023-12-31 09:00", "1", 20.0, 10.0),
            air_row("2024-01-01 09:00", "1", 30.0, 15.0),
            air_row("2024-01-01 09:40", "2", 50.0, 25.0, batch_hour="2024-01-01 11:00"),
            air_row("2024-01-02 09:00", "1", -1.0, 30.0, batch_hour="2024-02-01"),
        ],
        "water_history": [
            water_row("2023-12-31 23:00", f"{OLD_GANGWON} A", "W1", 0.2),
            water_row("2023-12-31 23:30", f"{GANGWON} B", "W2", 0.4),
            water_row("2024-01-01 09:00", f"{SEOUL} C", "W3", -1.0),
            water_row("2024-01-01 00:00", "강원 D", None, 9.0),
        ],
        "air_responses": [
            air_poll("2024-01-02 09:00", http_status=503),
            air_poll(
                "2024-01-02 09:00",
                air_record("2024-01-01 09:00", "1", "30") | {"pm25Value": 15},
                air_record("2024-01-01 09:00", "1", "31"),
                air_record("2024-01-02 08:00", "3", None, "서울 "),
                attempt_no=2,
            ),
        ],
        "water_responses": [
            water_poll("2024-01-02 09:00", water_record(1, address=""))
        ],
        "solar_responses": [
            make_reply(
                ts(FIRST),
                paged_body(daily_solar_records(9, 7, 5), totalCount=3),
                trade_ymd="20231231",
            ),
            make_reply(
                ts(SECOND),
                paged_body(daily_solar_records(8), totalCount=2),
                trade_ymd="20231231",
            ),
            solar_fetch(
                SECOND, solar_record(1, 99), solar_record(2, 99, "?"), network_id=2
            ),
        ],
        "electricity_responses": [
            electricity_reply(FIRST, usage_record("12", 1, 1, 1), req_month=2),
            electricity_reply(
                SECOND,
                usage_record("12", 10, 100, 50),
                usage_record("12", 20, 100, None),
            ),
            electricity_reply(SECOND, req_month=3, http_status=500),
        ],
        "districts": [
            (11110, f"{SEOUL} A"),
            (42110, f"{OLD_GANGWON} B"),
            (51110, f"{GANGWON} C"),
        ],
        "bill_responses": [
            bill_reply(SECOND, 11110, "", search_month="202312", http_status=429),
            bill_reply(
                SECOND,
                11110,
                BILL_XML_TEMPLATE.format(200, 5),
                search_month="202312",
                attempt_no=2,
            ),
            bill_reply(SECOND, 42110, BILL_XML_TEMPLATE.format(10, 0)),
            bill_reply(
                SECOND,
                51110,
                BILL_XML_TEMPLATE.format(30, -4) + BILL_XML_TEMPLATE.format(7, ""),
            ),
            bill_reply(
                SECOND, 51110, "", search_month="202302", content_type="text/html"
            ),
        ],
        "plant_responses": [make_reply(ts(FIRST), PLANTS_JSON)],
        "plant_addresses": [
            {"register_no": 1, "plant_name": "p", "address": f"{OLD_GANGWON} 1"}
        ],
        "industrial_responses": [
            daily_samples_reply(
                FIRST, "P", [(20231231, 7), (20231231, 8)], totalCount=5, numOfRows=2
            ),
            daily_samples_reply(FIRST, "P", [(20240101, 6)], page_no=3),
            daily_samples_reply(SECOND, "P", [(20240101, 1)]),
            daily_samples_reply(SECOND, "unlisted", [(20240101, 1)]),
            sample_reply(FIRST, "P", None, feed="weekly", http_status=None),
        ],
    }
    for table_name, rows in rows_by_table.items():
        folder.add(table_name, rows)


def test_update_reports_row_changes_and_reconciliation_detects_backfill(
    spark, folder, output, warehouse
):
    write_tables(folder)
    update_warehouse(spark, folder.path, output)
    folder.add("solar_responses", [solar_fetch("2024-01-31", solar_record(12, 1))])
    folder.add(
        "bill_responses",
        [bill_reply("2024-03-01", 42110, BILL_XML_TEMPLATE.format(10, 0) * 2)],
    )
    report = update_warehouse(spark, folder.path, output).collect()
    assert len(report) == 16
    assert {tuple(row) for row in report if row.rows_added or row.rows_removed} == {
        ("solar_append_load", 4, 5, 1, 0),
        ("energy_bills_load", 4, 2, 1, 3),
        ("bills_by_district", 3, 2, 1, 2),
    }
    with pytest.warns(UserWarning, match="2 runs differ"):
        load_reconciliation(spark, folder.path, output)
    expected_differences = {
        ("solar", ts("2024-01-31"), 1, 0): 1,
        ("solar", ts(FIRST), 2, 3): 1,
    }
    assert row_multiset(warehouse.read(LOAD_DIFFERENCES)) == expected_differences
