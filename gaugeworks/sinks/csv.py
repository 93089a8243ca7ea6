"""Write UTF-8 CSV as folders of part files, each with a header row.

Folders are replaced using Spark's dynamic partition overwrite, which leaves the old files in place
until all the new ones have been written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gaugeworks.sources.csv import CSV_OPTIONS


def export_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the export in ``<path>/export=latest``."""
    if rows.isEmpty():
        clear_csv(rows, f"{path}/export=latest")
    else:
        _overwrite_partitions(rows.withColumn("export", lit("latest")), path, "export")


def archive_csv(
    rows: DataFrame,
    path: str,
    partition_col: str,
    partition_value: Column,
    columns: list[str],
) -> None:
    """Write ``columns`` to ``<partition_col>=<partition_value>``, replacing only those partitions.

    Rebalancing writes a small batch as one file and spreads a large one across many tasks.
    """
    output_df = rows.select(*columns, partition_value.alias(partition_col))
    _overwrite_partitions(
        output_df.hint("rebalance", partition_col), path, partition_col
    )


def clear_csv(template_df: DataFrame, path: str) -> None:
    """Overwrite a folder with a header-only CSV that has the columns of ``template_df``."""
    template_df.limit(0).write.options(**CSV_OPTIONS).csv(path, mode="overwrite")


def _overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    writer = rows.write.options(**CSV_OPTIONS, partitionOverwriteMode="dynamic")
    writer.partitionBy(partition_col).csv(path, mode="overwrite")
