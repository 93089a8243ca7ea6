"""Consistency checks between the plant list and the address reference table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gaugeworks.feeds.industrial import PLANT_LAYOUT
from gaugeworks.operators.shapes import union_with_label
from gaugeworks.sources.inputs import Inputs
from gaugeworks.sources.replies import read_records


def find_name_mismatches(plants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return plant names that do not appear exactly once in each input, with the mismatch type."""
    names_by_source = {
        "list": plants.selectExpr("fltpltnm AS plant_name"),
        "register": addresses.selectExpr("nullif(plant_name, '') AS plant_name"),
    }
    problem_expr = """
        CASE WHEN plant_name IS NULL THEN 'no_name'
             WHEN register_entries = 0 THEN 'no_address'
             WHEN listings = 0 THEN 'not_listed'
             WHEN listings > 1 OR register_entries > 1 THEN 'repeated' END"""
    return (
        union_with_label(names_by_source, "side")
        .groupBy("plant_name")
        .agg(
            expr("count_if(side = 'list') AS listings"),
            expr("count_if(side = 'register') AS register_entries"),
        )
        .withColumn("problem", expr(problem_expr))
        .filter("problem IS NOT NULL")
    )


def plant_register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plant names whose samples are dropped or duplicated by the plant directory join."""
    inputs = Inputs(spark, data_dir)
    plants = read_records(inputs.log("plant"), PLANT_LAYOUT)
    return find_name_mismatches(plants, inputs.table("plant_addresses"))
