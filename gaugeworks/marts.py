"""Build the seven dashboard marts from the loaded tables and the province lookup."""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import round_to_hundredths
from gaugeworks.functions.places import strip_first_word, first_word, is_province_level
from gaugeworks.functions.times import LOCAL_ZONE, hyphenate_year_month, start_of_day
from gaugeworks.operators.joins import balanced_join
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.schemas import CHARGES, POLLUTANTS

RECENT_DAYS = 7


def local_today() -> date:
    """Return today's date in Korea, regardless of the system time zone."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


def window_start_date(as_of: date, days: int = RECENT_DAYS) -> date:
    """Return the start date of a window of ``days`` days ending on ``as_of``, inclusive."""
    return as_of - timedelta(days=days - 1)


def filter_recent_days(
    readings: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Filter readings to the last ``days`` days.

    There is no upper bound, so future timestamps caused by clock skew are retained.
    """
    return readings.filter(
        col("datetime") >= start_of_day(lit(window_start_date(as_of, days)))
    )


def air_current(staging: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Return unweighted means of staged readings per province and timestamp, with the ISO code."""
    means = (
        staging.filter(all_not_null("datetime"))
        .groupBy("metro", "datetime")
        .agg(*(avg(name).alias(f"avg_{name}") for name in POLLUTANTS))
    )
    return provinces.tag(means, "iso_3166_2_code")


def air_recent(history: DataFrame, provinces: ProvinceLookup, as_of: date) -> DataFrame:
    """Return the last seven days of station readings in known provinces, with the ISO code."""
    return provinces.tag(filter_recent_days(history, as_of), "iso_3166_2_code")


def water_current(staging: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Return readings whose address starts with a known province, adding its name and ISO code."""
    return provinces.tag(
        staging.withColumn("metro", first_word("faculty_addr")), "iso_3166_2_code"
    )


def water_recent(
    history: DataFrame, provinces: ProvinceLookup, as_of: date
) -> DataFrame:
    """Return the last seven days of facility readings in known provinces, with the ISO code."""
    return water_current(filter_recent_days(history, as_of), provinces)


def build_regional_electricity(
    usage: DataFrame, provinces: ProvinceLookup
) -> DataFrame:
    """Add the ISO code, where known, and total usage across households to every usage row."""
    total_usage = round_to_hundredths(expr("house_count * power_use"))
    return provinces.tag(usage, "iso_code", keep_unknown=True).withColumn(
        "total_usage", total_usage
    )


def split_district_names(districts: DataFrame) -> DataFrame:
    """Split each district name into ``metro`` and ``city``, and flag province-level rows."""
    return districts.withColumns(
        {
            "metro": first_word("district_name"),
            "city": strip_first_word("district_name"),
            "province_level": is_province_level("district_code"),
        }
    )


def district_bills(
    bills: DataFrame, districts: DataFrame, provinces: ProvinceLookup
) -> DataFrame:
    """Return complete bills below province level, with province, city and ISO code where known.

    The result includes both cities and their wards, so naive aggregates double-count those areas.
    """
    district_lookup = split_district_names(districts).select(
        "district_code", "metro", "city"
    )
    district_lookup = provinces.tag(district_lookup, "iso_code", keep_unknown=True)
    complete_bills = bills.filter(
        all_not_null(*CHARGES) & ~is_province_level("district_code")
    )
    enriched = balanced_join(complete_bills, district_lookup, ["district_code"], "left")
    return enriched.withColumn("year_month", hyphenate_year_month("year_month"))


def build_regional_solar(history: DataFrame, provinces: ProvinceLookup) -> DataFrame:
    """Add ISO codes to the full solar history, matching on province name, not ``region_code``."""
    return provinces.tag(history, "isocode")
