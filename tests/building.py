"""Builders for small input tables. All names, codes and readings are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = count(1)

NAN, INF = float("nan"), float("inf")
HOUR = timedelta(hours=1)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(columns: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a row are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, columns.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, columns: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), columns)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_file_mtimes(path) -> dict[Path, int]:
    """Return each data file's modification time, to detect which files a step wrote."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("part-*")}


class InputFolder:
    """An input directory that receives Parquet files one at a time."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)

    def add(self, table: str, rows: list | pa.Table) -> None:
        if not isinstance(rows, pa.Table):
            rows = make_arrow_table(INPUT_SCHEMAS[table], rows)
        table_dir = self.root / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename, so a running stream never reads a partial file.
        temp_path = table_dir / "_arriving"
        pq.write_table(rows, temp_path)
        temp_path.rename(table_dir / f"{next(_id_counter)}.parquet")


def make_reply(run_utc: datetime, body, **columns) -> dict:
    """Build a response row for a successful first attempt at page 1, with ``columns`` as overrides."""
    return {
        "response_id": 10**12 + next(_id_counter),
        "run_utc": run_utc,
        "network_id": 1,
        "page_no": 1,
        "attempt_no": 1,
        "http_status": 200,
        "content_type": "application/json",
        "body": (
            json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
        ),
    } | columns


def paged_body(items, **metadata) -> dict:
    return {
        "response": {"body": {"items": {"item": items} if items else "", **metadata}}
    }


def air_record(time, code, pm10="10", province="서울") -> dict:
    return {
        "dataTime": time,
        "sidoName": province,
        "stationCode": code,
        "pm10Value": pm10,
    }


def air_poll(batch_hour: str, *records, **columns) -> dict:
    run_utc = ts(batch_hour) - 9 * HOUR + timedelta(minutes=30)
    return make_reply(
        run_utc, {"response": {"body": {"items": list(records)}}}, **columns
    )


def water_record(time, code="W1", tb="0.1", address="경기도 A 1") -> dict:
    return {"occrrncDt": time, "fcltyAddr": address, "fcltyMngNo": code, "tbVal": tb}


def water_poll(batch_hour: str, *records, **columns) -> dict:
    return make_reply(
        ts(batch_hour) - 9 * HOUR + timedelta(minutes=20),
        paged_body(list(records)),
        **columns,
    )


def solar_record(hour, amount, region="서울시", day="20231231") -> dict:
    return {"tradeNo": hour, "tradeYmd": day, "regionNm": region, "amgo": amount}


def solar_fetch(run_utc: str, *records, **columns) -> dict:
    return make_reply(
        ts(run_utc), paged_body(list(records)), **{"trade_ymd": "20231231"} | columns
    )


def electricity_reply(run_utc: str, *records, **columns) -> dict:
    request = {"metro_cd": "11", "req_year": 2023, "req_month": 1}
    defaults = {"year": "2023", "month": "01", "city": "A"}
    return make_reply(
        ts(run_utc),
        {"data": [defaults | record for record in records]},
        **request | columns,
    )


def bill_reply(run_utc: str, district_code: int, items: str, **columns) -> dict:
    request = {"district_code": district_code, "search_month": "202301"}
    body = f"<response><body>{items}</body></response>"
    return (
        make_reply(ts(run_utc), body, content_type="application/xml")
        | request
        | columns
    )


def sample_reply(
    run_utc: str, plant: str, items, feed: str = "daily", **columns
) -> dict:
    return make_reply(
        ts(run_utc), paged_body(items), feed=feed, fltplt=plant, **columns
    )
