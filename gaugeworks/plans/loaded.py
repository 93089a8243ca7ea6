"""Read access to the loaded tables for reports and models."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import marts, tables
from gaugeworks.feeds.bills import energy_bills
from gaugeworks.feeds.electricity import electricity_usage
from gaugeworks.feeds.industrial import SampleFeed, parse_industrial_samples
from gaugeworks.feeds.solar import filter_valid_fetches, solar_generation
from gaugeworks.operators.merge import select_rows_to_insert
from gaugeworks.plans.industrial import SAMPLE_HISTORIES
from gaugeworks.plans.newest import find_latest_run
from gaugeworks.plans.registers import ReferenceTables
from gaugeworks.provinces import ProvinceLookup
from gaugeworks.runtime import materialize
from gaugeworks.sinks.spec import TableSpec
from gaugeworks.sinks.warehouse import Warehouse
from gaugeworks.sources.inputs import Inputs


class TableProvider:
    """Reads each table from the warehouse at ``output_dir``, falling back to the input directory.

    Use the warehouse in production, since it avoids decoding replies again. For tables that have
    not been loaded there, the air and water histories are read as is from the input directory,
    and the other feeds are computed as if their entire reply log had been loaded.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self._output_dir = output_dir

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._output_dir)

    @property
    def registers(self) -> ReferenceTables:
        return ReferenceTables(self.inputs, self.warehouse)

    @property
    def provinces(self) -> ProvinceLookup:
        return self.inputs.provinces

    def air(self) -> DataFrame:
        """Return hourly air station readings."""
        return self._stored(tables.AIR_HISTORY) or self.inputs.table("air_history")

    def water(self) -> DataFrame:
        """Return hourly water facility readings."""
        return self._stored(tables.WATER_HISTORY) or self.inputs.table("water_history")

    def solar(self) -> DataFrame:
        """Return hourly solar generation, keeping the first fetch of each hour."""
        if stored := self._stored(tables.SOLAR_HISTORY):
            return stored
        generation = solar_generation(self.inputs.log("solar"), self.provinces)
        valid_df = filter_valid_fetches(
            materialize(generation.drop("response_id", "region_name"))
        )
        return _merge_runs(valid_df, tables.SOLAR_HISTORY)

    def samples(self, feed: SampleFeed) -> DataFrame:
        """Return daily or weekly industrial water samples, keeping the first fetch of each."""
        if stored := self._stored(SAMPLE_HISTORIES[feed]):
            return stored
        replies = self.inputs.log("industrial")
        plants = self.registers.plants()
        samples_df = materialize(parse_industrial_samples(replies, plants, feed))
        return _merge_runs(samples_df, SAMPLE_HISTORIES[feed])

    def usage(self) -> DataFrame:
        """Return household electricity usage from the latest refresh."""
        if stored := self._stored(tables.ELECTRICITY_USAGE):
            return stored
        return electricity_usage(self._newest_run("electricity"), self.provinces)

    def bills(self) -> DataFrame:
        """Return energy bills from the latest refresh."""
        return self._stored(tables.ENERGY_BILLS) or energy_bills(
            self._newest_run("bill")
        )

    def regional_usage(self) -> DataFrame:
        """Build the regional electricity dashboard mart from :meth:`usage`."""
        return marts.build_regional_electricity(self.usage(), self.provinces)

    def district_bills(self) -> DataFrame:
        """Build the district bills dashboard mart from :meth:`bills`."""
        return marts.district_bills(
            self.bills(), self.registers.districts(), self.provinces
        )

    def _newest_run(self, feed: str) -> DataFrame:
        return find_latest_run(self.inputs, feed).replies

    def _stored(self, spec: TableSpec) -> DataFrame | None:
        return self.warehouse.read(spec) if self._output_dir else None


def _merge_runs(runs: DataFrame, spec: TableSpec) -> DataFrame:
    return select_rows_to_insert(runs, spec.key, "run_utc").select(spec.column_names)
