"""Province reference data: official names, feed-specific spellings and ISO 3166-2 codes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, try_element_at

from gaugeworks.functions.columns import ColumnOrName, as_column

MAX_PROVINCES = 500


class Province(NamedTuple):
    """Official and legacy names, ISO code, and the air, solar and electricity feed identifiers."""

    metro: str
    legacy_name: str
    iso_code: str
    air_name: str
    solar_name: str
    metro_cd: str
    solar_code: int


@dataclass(frozen=True)
class ProvinceLookup:
    """Province lookups as column expressions. Matching is exact, and unmatched names return null.

    A country has few provinces and they are very uneven in size, so a shuffle on their names
    would be badly skewed. The lookup table is therefore inlined in the query plan as map literals.
    ``aliases`` maps alternative spellings, such as short names in addresses, to official names.
    """

    rows: tuple[Province, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> ProvinceLookup:
        """Build a lookup from ``df``, raising ``ValueError`` if it exceeds ``MAX_PROVINCES`` rows."""
        rows = df.select(*Province._fields).take(MAX_PROVINCES + 1)
        if len(rows) > MAX_PROVINCES:
            raise ValueError(f"a province register holds at most {MAX_PROVINCES} rows")
        return cls(tuple(Province(*row) for row in rows))

    def official_name(self, name: ColumnOrName) -> Column:
        """Map an official or legacy name to the current official name."""
        return _map_lookup(
            name, {key: row.metro for key, row in self._by_name().items()}
        )

    def iso_code(self, name: ColumnOrName) -> Column:
        """Map an official or legacy name to its ISO 3166-2 code."""
        return _map_lookup(
            name, {key: row.iso_code for key, row in self._by_name().items()}
        )

    def knows(self, name: ColumnOrName) -> Column:
        """Return a predicate matching official and legacy names that supports Parquet pushdown."""
        return as_column(name).isin(list(self._by_name()))

    def from_air_name(self, name: ColumnOrName) -> Column:
        """Map the air feed's spelling to the official name."""
        return _map_lookup(name, {row.air_name: row.metro for row in self.rows})

    def from_solar_name(self, name: ColumnOrName) -> Column:
        """Map the solar feed's spelling to the official name."""
        return _map_lookup(name, {row.solar_name: row.metro for row in self.rows})

    def solar_code(self, name: ColumnOrName) -> Column:
        """Map the solar feed's spelling to its region code, which is not a district join key."""
        return _map_lookup(
            name, {row.solar_name: row.solar_code for row in self.rows}, "bigint"
        )

    def request_codes(self) -> Column:
        """Return an array of the province codes used in electricity API requests."""
        return _json_literal(
            sorted({row.metro_cd for row in self.rows}), "array<string>"
        )

    def tag(
        self, df: DataFrame, code_column: str, *, keep_unknown: bool = False
    ) -> DataFrame:
        """Add the ISO code for ``metro``, dropping unmatched rows unless ``keep_unknown`` is set."""
        if not keep_unknown:
            df = df.filter(self.knows("metro"))
        return df.withColumn(code_column, self.iso_code("metro"))

    def iso_table(self, spark: SparkSession) -> DataFrame:
        """Return every known name with its ISO code, for joins in ad hoc SQL."""
        codes = [(name, row.iso_code) for name, row in self._by_name().items()]
        return spark.createDataFrame(codes, "metro string, iso_3166_2_code string")

    def _by_name(self) -> dict[str, Province]:
        by_name = {
            name: row for row in self.rows for name in (row.metro, row.legacy_name)
        }
        return {
            alias: by_name[metro] for alias, metro in self.aliases.items()
        } | by_name


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def _map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type="string"
) -> Column:
    return try_element_at(_json_literal(mapping, f"map<string,{value_type}>"), key)


# The 17 provinces and metropolitan cities of South Korea, as named by the public APIs.
KOREA = ProvinceLookup(
    (
        Province("서울특별시", "서울특별시", "KR-11", "서울", "서울시", "11", 11000),
        Province("부산광역시", "부산광역시", "KR-26", "부산", "부산시", "21", 26000),
        Province("대구광역시", "대구광역시", "KR-27", "대구", "대구시", "22", 27000),
        Province("인천광역시", "인천광역시", "KR-28", "인천", "인천시", "23", 28000),
        Province("광주광역시", "광주광역시", "KR-29", "광주", "광주시", "24", 29000),
        Province("대전광역시", "대전광역시", "KR-30", "대전", "대전시", "25", 25000),
        Province("울산광역시", "울산광역시", "KR-31", "울산", "울산시", "26", 31000),
        Province("경기도", "경기도", "KR-41", "경기", "경기도", "31", 41000),
        Province("강원특별자치도", "강원도", "KR-42", "강원", "강원도", "32", 42000),
        Province("충청북도", "충청북도", "KR-43", "충북", "충청북도", "33", 43000),
        Province("충청남도", "충청남도", "KR-44", "충남", "충청남도", "34", 44000),
        Province("전라북도", "전라북도", "KR-45", "전북", "전라북도", "35", 45000),
        Province("전라남도", "전라남도", "KR-46", "전남", "전라남도", "36", 46000),
        Province("경상북도", "경상북도", "KR-47", "경북", "경상북도", "37", 47000),
        Province("경상남도", "경상남도", "KR-48", "경남", "경상남도", "38", 48000),
        Province(
            "제주특별자치도", "제주특별자치도", "KR-49", "제주", "제주도", "39", 50000
        ),
        Province(
            "세종특별자치시", "세종특별자치시", "KR-50", "세종", "세종시", "41", 36110
        ),
    )
)
