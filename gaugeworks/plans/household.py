"""Monthly household jobs. Each run of these feeds is a full refresh of its table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gaugeworks import marts, tables
from gaugeworks.feeds.bills import energy_bills
from gaugeworks.feeds.electricity import electricity_usage
from gaugeworks.plans.newest import find_latest_run
from gaugeworks.plans.quarantine import load_with_quarantine
from gaugeworks.plans.registers import ReferenceTables
from gaugeworks.schemas import INPUT_SCHEMAS
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.csv import read_with_inferred_schema
from gaugeworks.sources.inputs import Inputs


def import_districts(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the district reference CSV, mapping columns by position to code, name and status."""
    schema = StructType.fromDDL(INPUT_SCHEMAS["districts"])
    df = read_with_inferred_schema(spark, path, line_sep).toDF(*schema.fieldNames())
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _load_latest_run(
    inputs: Inputs,
    warehouse: Warehouse,
    feed: str,
    parse: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
) -> DataFrame:
    """Overwrite a table and its export with the latest non-empty run, unless it is already loaded."""
    table = warehouse.table(spec)
    run = find_latest_run(inputs, feed)
    if run.time is None:
        table.create_if_missing()
        return table.read()
    source = f"{run.n_replies} replies of {run.time}"
    if table.snapshot().notes.get("source") != source:
        publish = partial(warehouse.publish, spec, export=True, source=source)
        load_with_quarantine(
            warehouse, feed, run.replies, lambda decoded: publish(parse(decoded))
        )
    return table.read()


def electricity_usage_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the household electricity table with the latest non-empty refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    parse = partial(electricity_usage, provinces=inputs.provinces)
    return _load_latest_run(
        inputs, warehouse, "electricity", parse, tables.ELECTRICITY_USAGE
    )


def electricity_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load household electricity usage and publish it with map codes and total usage."""
    warehouse = Warehouse(spark, output_dir)
    usage = electricity_usage_load(spark, data_dir, warehouse.root.path)
    regional_usage = marts.build_regional_electricity(
        usage, Inputs(spark, data_dir).provinces
    )
    return warehouse.publish(tables.REGIONAL_ELECTRICITY, regional_usage, export=True)


def energy_bills_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the energy bill table with the latest non-empty refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return _load_latest_run(
        inputs, warehouse, "bill", energy_bills, tables.ENERGY_BILLS
    )


def bills_by_district(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the energy bills and publish the complete ones with province, city and map code."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bills = energy_bills_load(spark, data_dir, warehouse.root.path)
    district_bills = marts.district_bills(
        bills, ReferenceTables(inputs, warehouse).districts(), inputs.provinces
    )
    return warehouse.publish(tables.DISTRICT_BILLS, district_bills, export=True)
