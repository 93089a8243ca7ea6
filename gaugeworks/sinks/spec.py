"""Table specifications: name, schema, merge key and partitioning."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    crc32,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from gaugeworks.files import Location
from gaugeworks.functions.columns import ColumnOrName
from gaugeworks.functions.times import date_of, truncate_to_period
from gaugeworks.runtime import get_max_file_writers
from gaugeworks.schemas import require_columns

# A partition value as a string. None represents the null partition or an unpartitioned table.
Partition = str | None

# Below this average number of rows per file, a shuffle to avoid small files is worth its cost.
MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class Partitioning:
    """A partition column ``name``, derived from the column ``source`` and hidden from readers."""

    name: str
    data_type: str
    source: str
    derive: Callable[[ColumnOrName], Column]

    def value_of(self, folder: str) -> Partition:
        name, _, value = folder.partition("=")
        if name != self.name:
            raise ValueError(
                f"the stored table is partitioned by {name}, not by {self.name}"
            )
        return None if value == "__HIVE_DEFAULT_PARTITION__" else value

    def is_among(self, partitions: Collection[Partition]) -> Column:
        """Build a filter on the partition column that matches the given ``partitions``."""
        literals = [
            f"CAST('{value}' AS {self.data_type})" for value in partitions if value
        ]
        in_filter = (
            expr(f"{self.name} IN ({', '.join(sorted(literals))})")
            if literals
            else lit(False)
        )
        return in_filter | isnull(self.name) if None in partitions else in_filter


def by_day(source: str) -> Partitioning:
    """Partition by date, for tables that grow hourly."""
    return Partitioning("event_date", "date", source, date_of)


def by_month(source: str) -> Partitioning:
    """Partition by month, for tables with few rows per day."""
    return Partitioning(
        "event_month",
        "date",
        source,
        lambda time_col: truncate_to_period(time_col, "month"),
    )


def by_hash(source: str, num_buckets: int) -> Partitioning:
    """Hash-partition keys with no time component. The bucket count is fixed at table creation."""
    name = f"bucket_of_{num_buckets}"
    return Partitioning(name, "int", source, lambda key: pmod(crc32(key), num_buckets))


@dataclass(frozen=True)
class TableSpec:
    """A table's path in the warehouse, DDL schema, merge key and partitioning."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @cached_property
    def column_names(self) -> list[str]:
        return StructType.fromDDL(self.columns).fieldNames()

    def scan(self, location: Location, folders: Iterable[str]) -> DataFrame:
        """Read ``folders`` with the declared schema. The result is empty if there are none."""
        schema_ddl = self.columns
        if self.partitioning:
            schema_ddl += f", {self.partitioning.name} {self.partitioning.data_type}"
        reader = location.spark.read.schema(schema_ddl)
        if paths := [(location / folder).path for folder in folders]:
            reader = reader.option("basePath", location.path)
        return reader.parquet(*paths)

    def writer(self, df: DataFrame, pre_partitioned: bool = False) -> DataFrameWriter:
        """Validate ``df`` against the schema by column name and return a configured writer.

        Rebalancing writes a small partition as one file and spreads a large one across many tasks.
        That shuffle is skipped if ``df`` is already ``pre_partitioned`` for writing.
        """
        df = require_columns(df, self.columns, self.name)
        partitioning = self.partitioning
        if partitioning is None:
            return df.write
        df = df.withColumn(partitioning.name, partitioning.derive(partitioning.source))
        if not pre_partitioned:
            df = df.hint("rebalance", partitioning.name)
        return df.write.partitionBy(partitioning.name).option(
            "partitionOverwriteMode", "static"
        )

    def is_arranged(self, df: DataFrame) -> bool:
        """Return whether ``df`` can be written as partitioned, with no sort and few small files."""
        partitioning = self.partitioning
        max_writers = get_max_file_writers(df.sparkSession)
        if partitioning is None or not max_writers:
            return False
        task_stats_df = (
            df.select(partitioning.derive(partitioning.source).alias("value"))
            .withColumn("task", spark_partition_id())
            .groupBy("task", "value")
            .count()
            .groupBy("task")
            .agg(count("*").alias("files"), F.sum("count").alias("held"))
        )
        within_limits = (
            f"max(files) < {max_writers} AND sum(held) >= {MIN_FILE_ROWS} * sum(files)"
        )
        return bool(task_stats_df.selectExpr(within_limits).first()[0])

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``df``, bounded by date range or bucket count."""
        partitioning = self.partitioning
        if partitioning is None:
            return {None}
        values_df = df.select(
            partitioning.derive(partitioning.source).alias("value")
        ).distinct()
        return {value for (value,) in values_df.selectExpr("string(value)").collect()}
