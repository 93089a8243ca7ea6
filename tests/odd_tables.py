"""The smallest sample tables plus edge-case rows. All data is synthetic and some is malformed."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gaugeworks.schemas import INPUT_SCHEMAS, POLLUTANTS, WATER_MEASURES
from tests.building import (
    HOUR,
    INF,
    NAN,
    InputFolder,
    air_poll,
    air_record,
    ts,
    bill_reply,
    electricity_reply,
    sample_reply,
    solar_fetch,
    solar_record,
    water_poll,
    water_record,
)

EDGE_CASE_VALUES = [None, NAN, INF, -INF, -1.0, 0.0, -0.0, 999.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'a, "b"\nc',
    "back\\slash",
    "#hash",
    "\r\n",
    "😀",
    "￮",
]
# Timestamps around a daylight saving time transition and before the Unix epoch.
EDGE_CASE_TIMES = [ts("2024-03-09 22:00") + n * HOUR for n in range(9)] + [
    ts("2024-03-10 02:30:15.5"),
    ts("1969-12-31 23:59:59.5"),
    ts("1969-12-31 22:00"),
]


def write_edge_case_tables(source: Path, folder: InputFolder) -> None:
    """Copy the tables in ``source`` to ``folder`` and add an edge-case file to most of them."""
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in INPUT_SCHEMAS}
    for name, table in tables.items():
        folder.add(name, table.to_pylist())
    rng = random.Random(5)
    air_rows = tables["air_history"].to_pylist()
    water_rows = tables["water_history"].to_pylist()
    air_string_columns = ["metro", "station_name", "station_code"]
    water_string_columns = ["faculty_addr", "faculty_code"]
    folder.add(
        "air_history",
        _make_edge_case_readings(rng, air_rows, POLLUTANTS, air_string_columns),
    )
    folder.add(
        "water_history",
        _make_edge_case_readings(rng, water_rows, WATER_MEASURES, water_string_columns),
    )
    province = tables["provinces"].to_pylist()[0]
    plant = tables["industrial_responses"]["fltplt"][0].as_py()
    for name, rows in _make_edge_case_replies(province, plant).items():
        folder.add(name, rows)
    district_names = [
        f"{province['metro']} ",
        f" {province['metro']}",
        f'{province["metro"]} "a",\nb  c ',
    ]
    folder.add(
        "districts", [(900001 + n, name, "") for n, name in enumerate(district_names)]
    )
    address_row = tables["plant_addresses"].to_pylist()[0]
    overrides = [
        {"register_no": 901, "address": 'x "y"\r\nz'},
        {"register_no": 902, "plant_name": ""},
    ]
    folder.add("plant_addresses", [address_row | override for override in overrides])


def _make_edge_case_readings(
    rng: random.Random, rows: list[dict], measures, string_columns
) -> list[dict]:
    edge_rows = [
        rng.choice(rows) | {name: value}
        for name in measures
        for value in EDGE_CASE_VALUES * 3
    ]
    edge_rows += [
        rng.choice(rows) | dict.fromkeys(measures, value) for value in EDGE_CASE_VALUES
    ]
    edge_rows += [
        rng.choice(rows) | {name: text}
        for name in string_columns
        for text in EDGE_CASE_TEXTS * 2
    ]
    for base_row in rng.sample(rows, 2):
        high_reading = base_row | dict.fromkeys(measures, 80.0)
        edge_rows += [
            high_reading | {"datetime": t, "batch_hour": t.replace(minute=0)}
            for t in EDGE_CASE_TIMES
        ]
    edge_rows += [
        row | {"datetime": row["batch_hour"] + timedelta(minutes=61)}
        for row in rows[:3]
    ]
    edge_rows.append({"batch_hour": rows[0]["batch_hour"]})
    return edge_rows + edge_rows[::5] + [rows[50]] * 300


def _make_edge_case_replies(province: dict, plant: str) -> dict[str, list[dict]]:
    air_name = province["air_name"]
    solar_name = province["solar_name"]
    metro = province["metro"]
    numbers = [
        " 1e1 ",
        "+.5",
        "5.",
        "1d",
        "0x1p3",
        "Infinity",
        "１２",
        True,
        [1],
        {"a": 1},
        1e-7,
    ]
    times = [
        "2024-03-10 02:30",
        "2024-02-30 01:00",
        "2024-02-29 24:01",
        "2024-02-29 24:00",
        " ",
    ]
    air_records = [
        air_record("2024-02-29 23:00", "X1", value, air_name) for value in numbers
    ]
    air_records += [air_record(time, "X2", "1", air_name) for time in times]
    air_records += [
        air_record("2024-02-29 23:00", text, "2", air_name) for text in EDGE_CASE_TEXTS
    ]
    water_records = [
        water_record(t, address=metro)
        for t in (2024031002, "2024022925", 2024023001, 1)
    ]
    days = ["20240230", "2024011", 20240115]
    solar_records = [
        solar_record(hour, 1.5, solar_name, "20240131")
        for hour in (-1, 0, 48, "3.0", 2.5, "x")
    ]
    solar_records += [solar_record(1, 1.5, solar_name, day) for day in days]
    house_counts = ["1e3", 12.0, "12.5", 2**63, " 7 "]
    bill_fields = "<elect>1</elect><heat>0</heat><waterCool>-3</waterCool><waterHot>4.0</waterHot>"
    bodies = [
        "",
        " ",
        "[]",
        "3",
        '{"response":',
        '{"response":{"body":{"items":[{}]}}} and more',
    ]
    return {
        "air_responses": [
            air_poll(
                "2024-03-01 00:00", *air_records, {}, None, 7, "text", [air_records[0]]
            ),
            air_poll("2024-03-01 00:00", *air_records),
            *(air_poll("2024-03-01 00:00") | {"body": body} for body in bodies),
        ],
        "water_responses": [water_poll("2024-03-10 02:00", *water_records)],
        "solar_responses": [
            solar_fetch("2024-03-10 02:30", *solar_records),
            solar_fetch("2024-03-11", *solar_records),
            solar_fetch(
                "2024-03-12", solar_record(1, 9, solar_name), solar_record(2, 9, None)
            ),
        ],
        "electricity_responses": [
            electricity_reply(
                "2024-03-01",
                *(
                    {"metro": metro, "houseCnt": n, "powerUsage": 1.015}
                    for n in house_counts
                ),
                {"metro": metro, "month": "13", "powerUsage": 1},
                {"metro": metro, "year": 2022, "month": 1, "powerUsage": 0},
                {"year": None},
            ),
        ],
        "bill_responses": [
            *(
                bill_reply("2024-03-01", 900001 + n, f"<item>{bill_fields}</item>")
                for n in range(4)
            ),
            bill_reply(
                "2024-03-01", 900001, f"<a><b><item>{bill_fields}</item></b></a><item/>"
            ),
        ],
        "industrial_responses": [
            sample_reply(
                "2024-03-10 02:00", plant, [{"mesurede": d, "item1": "1"} for d in days]
            ),
            sample_reply(
                "2024-10-30 16:00", plant, {"mesurede": 20200101}, feed="weekly"
            ),
        ],
    }
