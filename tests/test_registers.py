"""Tests for importing reference tables from CSV. All names and addresses are synthetic."""

import pytest

from gaugeworks.cli import main
from gaugeworks.feeds.industrial import get_latest_plant_lists
from gaugeworks.plans.registers import ReferenceTables, import_reference_tables
from gaugeworks.schemas import INPUT_SCHEMAS, SchemaMismatch
from gaugeworks.sources.inputs import Inputs
from tests.building import ts, row_multiset, make_df, paged_body, make_reply


def make_plant_list_reply(
    run_date: str, plant_codes: str, total_count: int | None, **columns
) -> dict:
    plants = [{"fltplt": code, "fltpltnm": code.lower()} for code in plant_codes]
    return make_reply(
        ts(run_date), paged_body(plants, totalCount=total_count), **columns
    )


def test_selects_latest_complete_plant_list_per_network(spark):
    responses = [
        make_plant_list_reply("2024-01-01", "AB", 2),
        make_plant_list_reply("2024-01-02", "A", 2),
        make_plant_list_reply("2024-01-02", "X", 2, page_no=2, http_status=500),
        make_plant_list_reply("2024-01-02", "C", None, page_no=2),
        make_plant_list_reply("2024-01-02", "Y", 2, page_no=2),
        make_plant_list_reply("2024-01-03", "D", 2),
        make_plant_list_reply("2024-01-04", "", 0),
        make_plant_list_reply("2024-01-01", "E", 1, network_id=2),
        make_plant_list_reply("2024-01-01", "F", None, network_id=3),
    ]
    plants_df = get_latest_plant_lists(
        make_df(spark, INPUT_SCHEMAS["plant_responses"], responses)
    )
    assert row_multiset(plants_df, "network_id", "fltplt") == {
        (1, "A"): 1,
        (1, "C"): 1,
        (2, "E"): 1,
    }


def test_imported_reference_tables_are_used_and_unchanged_by_failed_import(
    spark, folder, output, warehouse, tmp_path
):
    districts_csv = tmp_path / "districts.csv"
    addresses_csv = tmp_path / "addresses.csv"
    districts_csv.write_text(
        'district_name,district_code\r\n"가, ""나"" ",11110\r\n', "utf-8-sig"
    )
    addresses_csv.write_text(
        'add_code,plant_name,address,note\n11110007,a,"x\ny",\n007,b,"",\n'
    )
    folder.add("plant_responses", [make_plant_list_reply("2024-01-01", "AB", 2)])
    plants_df = import_reference_tables(
        spark, folder.path, output, str(districts_csv), str(addresses_csv)
    )
    assert row_multiset(
        plants_df, "fltplt", "address", "add_code", "district_name"
    ) == {
        ("A", "x\ny", "11110007", '가, "나" '): 1,
        ("B", None, "007", None): 1,
    }

    argv = ["registers", "--data", folder.path, "--output", output]
    argv += ["--districts", str(districts_csv), "--addresses", str(addresses_csv)]
    districts_csv.write_text("district_code,district_name\n1,new\n")
    addresses_csv.write_text("plant_name,address\na,b\n")
    with pytest.raises(SchemaMismatch, match="addresses.csv has no column add_code"):
        main(argv)
    addresses_csv.write_text("register_no,plant_name,address,add_code\nten,a,b,c\n")
    with pytest.raises(Exception, match="register_no cannot be ten"):
        main(argv)
    reference_tables = ReferenceTables(Inputs(spark, folder.path), warehouse)
    assert row_multiset(reference_tables.districts(), "district_code", "abolished") == {
        (11110, None): 1
    }
    assert (
        reference_tables.addresses().count() == reference_tables.plants().count() == 2
    )
