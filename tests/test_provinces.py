from dataclasses import replace

import pytest

from gaugeworks.provinces import KOREA, MAX_PROVINCES, ProvinceLookup
from gaugeworks.schemas import INPUT_SCHEMAS
from tests.building import row_multiset, make_df


def test_korean_province_names_and_codes_are_unique():
    assert len(KOREA.rows) == 17
    assert all(len(set(values)) == 17 for values in zip(*KOREA.rows))


def test_tag_drops_unknown_names_unless_keep_unknown_is_set(spark):
    df = make_df(
        spark, "metro string", [("강원도",), ("강원특별자치도",), ("전북",), (None,)]
    )
    matched = {("강원도", "KR-42"), ("강원특별자치도", "KR-42")}
    assert set(row_multiset(KOREA.tag(df, "code"))) == matched
    unmatched = {("전북", None), (None, None)}
    assert (
        set(row_multiset(KOREA.tag(df, "code", keep_unknown=True)))
        == matched | unmatched
    )


def test_alias_resolves_short_name(spark):
    provinces = replace(KOREA, aliases={"전북": "전라북도"})
    tagged_df = provinces.tag(make_df(spark, "metro string", [("전북",)]), "code")
    assert tagged_df.select("code", provinces.official_name("metro")).collect() == [
        ("KR-45", "전라북도")
    ]


def test_iso_table_includes_both_names_of_renamed_province(spark):
    codes = dict(KOREA.iso_table(spark).collect())
    assert (len(codes), len(set(codes.values()))) == (18, 17)


def test_from_table_rejects_oversized_lookup_table(spark):
    provinces_df = make_df(
        spark, INPUT_SCHEMAS["provinces"], [KOREA.rows[0]] * (MAX_PROVINCES + 1)
    )
    with pytest.raises(ValueError, match="at most"):
        ProvinceLookup.from_table(provinces_df)
