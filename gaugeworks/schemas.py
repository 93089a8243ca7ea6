"""Schemas of the input tables and of the readings shared across feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

POLLUTANTS = ("so2", "co", "o3", "no2", "pm10", "pm25")
DUST = ("pm10", "pm25")
WATER_MEASURES = ("cl", "ph", "tb")
DAILY_MEASURES = ("temperature", "ph", "ntu", "electrical_conductivity", "alkalinity")
WEEKLY_MEASURES = ("cod", "tds", "water_hardness")
CHARGES = ("electricity", "heat", "water_cool", "water_hot")


def columns_ddl(names: tuple[str, ...], data_type: str, prefix: str = "") -> str:
    """Build a DDL string for several columns of the same type."""
    return ", ".join(f"{prefix}{name} {data_type}" for name in names)


AIR_READING_SCHEMA = (
    "datetime timestamp_ntz, metro string, station_name string, station_code string, "
    + columns_ddl(POLLUTANTS, "double")
)
WATER_READING_SCHEMA = (
    "datetime timestamp_ntz, faculty_addr string, faculty_name string, faculty_code string, "
    + columns_ddl(WATER_MEASURES, "double")
)
AIR_POLLED_SCHEMA = f"{AIR_READING_SCHEMA}, batch_hour timestamp_ntz"
WATER_POLLED_SCHEMA = f"{WATER_READING_SCHEMA}, batch_hour timestamp_ntz"

RESPONSE_SCHEMA = "http_status int, content_type string, body string, error_text string"
RESPONSE_COLUMNS = ("http_status", "content_type", "body", "error_text")


def _reply_log_schema(request_ddl: str) -> str:
    return (
        f"response_id bigint, run_utc timestamp_ntz, {request_ddl}, "
        f"page_no int, attempt_no int, {RESPONSE_SCHEMA}"
    )


INPUT_SCHEMAS = {
    "air_responses": _reply_log_schema("network_id bigint"),
    "water_responses": _reply_log_schema("network_id bigint"),
    "electricity_responses": _reply_log_schema(
        "network_id bigint, metro_cd string, req_year int, req_month int"
    ),
    "bill_responses": _reply_log_schema("district_code bigint, search_month string"),
    "solar_responses": _reply_log_schema("network_id bigint, trade_ymd string"),
    "industrial_responses": _reply_log_schema("feed string, fltplt string"),
    "plant_responses": _reply_log_schema("network_id bigint"),
    "air_history": AIR_POLLED_SCHEMA,
    "water_history": WATER_POLLED_SCHEMA,
    "districts": "district_code bigint, district_name string, abolished string",
    "plant_addresses": (
        "register_no bigint, plant_name string, built_on string, capacity string, "
        "pretreatment string, address string, add_code string"
    ),
    "provinces": (
        "metro string, legacy_name string, iso_code string, air_name string, "
        "solar_name string, metro_cd string, solar_code bigint"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema_ddl: str, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema_ddl`` and select its columns by name, in schema order.

    Raises :class:`SchemaMismatch` listing every missing or mistyped column.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema_ddl)
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return df.selectExpr(*(f"`{name}`" for name in expected_types))
