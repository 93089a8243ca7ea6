"""Specs for the ingested tables (``raw_data``) and the derived dashboard tables (``analytics``)."""

from gaugeworks.schemas import (
    AIR_POLLED_SCHEMA,
    AIR_READING_SCHEMA,
    CHARGES,
    DAILY_MEASURES,
    INPUT_SCHEMAS,
    POLLUTANTS,
    WATER_MEASURES,
    WATER_POLLED_SCHEMA,
    WEEKLY_MEASURES,
    columns_ddl,
)
from gaugeworks.sinks.spec import TableSpec, by_day, by_month

_PLANT_SCHEMA = "fltplt string, fltpltnm string, address string, add_code string"
_DAILY_SAMPLE_SCHEMA = (
    f"mesurede date, {columns_ddl(DAILY_MEASURES, 'double')}, {_PLANT_SCHEMA}"
)
_WEEKLY_SAMPLE_SCHEMA = (
    f"mesurede date, {columns_ddl(WEEKLY_MEASURES, 'double')}, {_PLANT_SCHEMA}"
)
_USAGE_SCHEMA = (
    "metro string, city string, year_month string, "
    "house_count bigint, power_use double, bill double"
)
_GENERATION_SCHEMA = "hour string, date date, metro string, amgo double, region_code bigint, network_id bigint"
_FACILITY_READING_SCHEMA = f"datetime timestamp_ntz, metro string, faculty_name string, {columns_ddl(WATER_MEASURES, 'double')}"

AIR_HISTORY = TableSpec(
    "raw_data/air_quality",
    AIR_POLLED_SCHEMA,
    ("datetime", "station_code"),
    by_day("datetime"),
)
AIR_STAGING = TableSpec("raw_data/air_quality_tmp", AIR_POLLED_SCHEMA)

WATER_HISTORY = TableSpec(
    "raw_data/hourly_water_pollutants",
    WATER_POLLED_SCHEMA,
    ("datetime", "faculty_code"),
    by_day("datetime"),
)
WATER_STAGING = TableSpec("raw_data/hourly_water_pollutants_tmp", WATER_POLLED_SCHEMA)

DISTRICTS = TableSpec("raw_data/districts", INPUT_SCHEMAS["districts"])
PLANT_ADDRESSES = TableSpec(
    "raw_data/plant_addresses", INPUT_SCHEMAS["plant_addresses"]
)
PLANTS = TableSpec("raw_data/water_plants", _PLANT_SCHEMA)
CURRENT_PLANTS = TableSpec(
    "raw_data/current_water_plants",
    f"network_id bigint, run_utc timestamp_ntz, {_PLANT_SCHEMA}",
)

DAILY_SAMPLES = TableSpec(
    "raw_data/daily_industrial_water",
    _DAILY_SAMPLE_SCHEMA,
    ("mesurede", "fltpltnm"),
    by_month("mesurede"),
)
DAILY_SAMPLES_STAGING = TableSpec(
    "raw_data/daily_industrial_water_tmp",
    f"{_DAILY_SAMPLE_SCHEMA}, run_utc timestamp_ntz",
)

WEEKLY_SAMPLES = TableSpec(
    "raw_data/weekly_industrial_water",
    _WEEKLY_SAMPLE_SCHEMA,
    ("mesurede", "fltpltnm"),
    by_month("mesurede"),
)
WEEKLY_SAMPLES_STAGING = TableSpec(
    "raw_data/weekly_industrial_water_tmp",
    f"{_WEEKLY_SAMPLE_SCHEMA}, run_utc timestamp_ntz",
)

ELECTRICITY_USAGE = TableSpec("raw_data/electricity_consumption", _USAGE_SCHEMA)

ENERGY_BILLS = TableSpec(
    "raw_data/energy_consumption_bill",
    f"year_month string, district_code bigint, {columns_ddl(CHARGES, 'bigint')}",
)

SOLAR_HISTORY = TableSpec(
    "raw_data/solar_energy",
    _GENERATION_SCHEMA,
    ("network_id", "date", "hour", "metro"),
    by_month("date"),
)
SOLAR_FETCHES = TableSpec(
    "raw_data/solar_energy_fetches", _GENERATION_SCHEMA, (), by_month("date")
)

AIR_CURRENT = TableSpec(
    "analytics/current_air_quality_by_metro",
    "iso_3166_2_code string, datetime timestamp_ntz, metro string, "
    + columns_ddl(POLLUTANTS, "double", prefix="avg_"),
)
AIR_RECENT = TableSpec(
    "analytics/total_air_quality_by_metro",
    f"{AIR_READING_SCHEMA}, iso_3166_2_code string",
)
WATER_CURRENT = TableSpec(
    "analytics/current_hourly_water_pollutants_by_metro",
    f"iso_3166_2_code string, {_FACILITY_READING_SCHEMA}",
)
WATER_RECENT = TableSpec(
    "analytics/total_hourly_water_pollutants_by_metro",
    f"{_FACILITY_READING_SCHEMA}, iso_3166_2_code string",
)
REGIONAL_ELECTRICITY = TableSpec(
    "analytics/electricity_consumption_elt",
    f"iso_code string, {_USAGE_SCHEMA}, total_usage double",
)
DISTRICT_BILLS = TableSpec(
    "analytics/energy_consumption_bill_elt",
    f"iso_code string, metro string, city string, year_month string, {columns_ddl(CHARGES, 'bigint')}",
)
REGIONAL_SOLAR = TableSpec(
    "analytics/solar_energy_with_isocode", f"{_GENERATION_SCHEMA}, isocode string"
)

HISTORY_TABLES = (
    AIR_HISTORY,
    WATER_HISTORY,
    DAILY_SAMPLES,
    WEEKLY_SAMPLES,
    SOLAR_HISTORY,
)
PLAIN_TABLES = (
    AIR_STAGING,
    WATER_STAGING,
    DAILY_SAMPLES_STAGING,
    WEEKLY_SAMPLES_STAGING,
    DISTRICTS,
    PLANT_ADDRESSES,
    PLANTS,
    ELECTRICITY_USAGE,
    ENERGY_BILLS,
    SOLAR_FETCHES,
    AIR_CURRENT,
    AIR_RECENT,
    WATER_CURRENT,
    WATER_RECENT,
    REGIONAL_ELECTRICITY,
    DISTRICT_BILLS,
    REGIONAL_SOLAR,
)
