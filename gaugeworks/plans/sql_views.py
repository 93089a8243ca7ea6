"""SQL access to the loaded tables and the dashboard tables."""

from pyspark.sql import SparkSession

from gaugeworks import tables
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs


def create_views(spark: SparkSession, data_dir: str, output_dir: str) -> list[str]:
    """Register each stored table's current snapshot as a temp view and return the view names.

    The ``iso_3166_2_kr`` view maps every official and legacy province name to its ISO code.
    """
    warehouse = Warehouse(spark, output_dir)
    views = {
        spec.name.split("/")[-1]: df
        for spec in (*tables.HISTORY_TABLES, *tables.PLAIN_TABLES)
        if (df := warehouse.read(spec))
    }
    views["iso_3166_2_kr"] = Inputs(spark, data_dir).provinces.iso_table(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
