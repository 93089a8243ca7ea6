"""Reference tables used by the jobs: districts, plant addresses and the plant directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeworks import tables
from gaugeworks.feeds.industrial import (
    PLANT_LAYOUT,
    get_latest_plant_lists,
    join_addresses,
)
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import materialized
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.csv import read_by_name
from gaugeworks.sources.inputs import Inputs
from gaugeworks.sources.replies import read_records


class ReferenceTables:
    """Reads reference tables from the warehouse, falling back to the input directory."""

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self.inputs = inputs
        self.warehouse = warehouse

    def districts(self) -> DataFrame:
        return self.warehouse.read(tables.DISTRICTS) or self.inputs.table("districts")

    def addresses(self) -> DataFrame:
        return self.warehouse.read(tables.PLANT_ADDRESSES) or self.inputs.table(
            "plant_addresses"
        )

    def plants(self) -> DataFrame:
        """Return the plant directory, built from the entire plant log until its first refresh."""
        plants = self.warehouse.read(tables.CURRENT_PLANTS) or join_addresses(
            read_records(self.inputs.log("plant"), PLANT_LAYOUT), self.addresses()
        )
        return plants.select(tables.PLANTS.column_names)

    def refresh_plants(self) -> DataFrame:
        """Rebuild the plant directory from each operator's latest complete list."""
        latest_plants = join_addresses(
            get_latest_plant_lists(self.inputs.log("plant")), self.addresses()
        )
        current_plants = self.warehouse.publish(tables.CURRENT_PLANTS, latest_plants)
        self.warehouse.publish(tables.PLANTS, current_plants, export=True)
        return current_plants


def import_reference_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    districts_csv: str,
    addresses_csv: str,
    line_sep: str | None = None,
) -> DataFrame:
    """Overwrite the district and address tables from CSV files and rebuild the plant directory.

    Both files are read in full before either table changes. Returns the plant directory with
    the district name for each plant's area code.
    """
    warehouse = Warehouse(spark, output_dir)
    required_columns = ("district_code", "district_name")
    districts = read_by_name(
        spark, districts_csv, tables.DISTRICTS.columns, required_columns, line_sep
    )
    required_columns = ("plant_name", "address", "add_code")
    addresses = read_by_name(
        spark, addresses_csv, tables.PLANT_ADDRESSES.columns, required_columns, line_sep
    )
    with materialized(spark, addresses) as materialized_addresses:
        districts = warehouse.publish(tables.DISTRICTS, districts)
        warehouse.publish(tables.PLANT_ADDRESSES, materialized_addresses)
    plants = ReferenceTables(Inputs(spark, data_dir), warehouse).refresh_plants()
    plants_with_code = plants.withColumn(
        "code", expr("left(add_code, length(add_code) - 3)")
    )
    district_names = districts.selectExpr(
        "string(district_code) AS code", "district_name"
    )
    return balanced_join(
        plants_with_code, district_names.filter("code IS NOT NULL"), ["code"], "left"
    ).drop("code")
