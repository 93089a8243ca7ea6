"""The output directory that holds all tables, exports and checkpoints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.files import Location
from gaugeworks.runtime import new_unique_folder
from gaugeworks.sinks.csv import export_csv
from gaugeworks.sinks.history import HistoryTable
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.table import Table


class Warehouse:
    """Provides access to the tables under ``root``.

    If ``root`` is omitted, a new directory under ``spark.checkpoint.dir`` is used. This suits
    trial runs: the job starts with no state and does not modify live tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_unique_folder(spark, "warehouse")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(spec, self.root / spec.name)

    def history(self, spec: TableSpec) -> HistoryTable:
        return HistoryTable(spec, self.root / spec.name, self.state(spec.name))

    def read(self, spec: TableSpec) -> DataFrame | None:
        """Read a table or history table, or return None if it has no committed version."""
        latest = self.table(spec).snapshot()
        return latest.read() if latest.version >= 0 else None

    def state(self, name: str) -> Location:
        """Return the directory holding the checkpoint state of a table or stream."""
        return self.root / "state" / name

    def export_path(self, name: str) -> str:
        """Return the directory of a CSV export or archive."""
        return (self.root / "csv" / name).path

    def publish(
        self, spec: TableSpec, df: DataFrame, *, export: bool = False, **notes
    ) -> DataFrame:
        """Atomically overwrite a table, optionally export it to CSV, and return the stored rows."""
        write_export = (
            partial(export_csv, path=self.export_path(spec.name)) if export else None
        )
        return self.table(spec).replace(df, write_export, **notes).read()
