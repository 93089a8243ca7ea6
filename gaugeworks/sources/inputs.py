"""The input directory: one Parquet file or directory, ``<name>.parquet``, per table.

For an external table, a text file ``<name>.link`` holds its path instead.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from gaugeworks.files import Location
from gaugeworks.operators.pruning import (
    filter_with_file_skipping,
    file_modification_time,
)
from gaugeworks.provinces import KOREA, ProvinceLookup
from gaugeworks.schemas import INPUT_SCHEMAS, require_columns


class Bookmark(NamedTuple):
    """Incremental read position in a log: latest modification time, file count, path checksum."""

    written_until: int
    files: int
    checksum: int


class Inputs:
    """Reads response logs, history tables and reference tables with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.root = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        default_path = self.root / f"{name}.parquet"
        link = self.root / f"{name}.link"
        return (
            Location(self.spark, link.read_note().strip())
            if link.exists()
            else default_path
        )

    def link(self, name: str, location: Location) -> None:
        """Register an external table in the input directory without copying it."""
        (self.root / f"{name}.link").write_note(location.path)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, skipping schema inference."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def table_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing, as on a new installation."""
        if self.location(name).exists():
            return self.table(name)
        return self.spark.createDataFrame([], INPUT_SCHEMAS[name])

    def checked_table(self, name: str) -> DataFrame:
        """Read a table, validating its file schema against the declared schema."""
        df = self.spark.read.parquet(self.location(name).path)
        return require_columns(df, INPUT_SCHEMAS[name], name)

    def log(self, feed: str, only: Column | None = None) -> DataFrame:
        """Read a feed's response log. ``only`` filters runs without reading the others' bodies."""
        log = self.table(f"{feed}_responses")
        return log if only is None else filter_with_file_skipping(log, only)

    def arrivals(
        self, feed: str, since: Bookmark | None
    ) -> tuple[DataFrame | None, Bookmark]:
        """Return the responses in files added after ``since`` (or None), and the next bookmark.

        New files are detected from the file listing alone. If the older files no longer match the
        bookmark, because one arrived late or was rewritten, the entire log is treated as new.
        """
        last_mtime, *expected_stats = since or (-1, 0, 0)
        listing = self.spark.read.format("binaryFile").load(
            self.location(f"{feed}_responses").path
        )
        files = listing.select(
            file_modification_time().alias("written"), xxhash64("path").alias("name")
        )
        stats = files.selectExpr(
            "coalesce(max(written), -1)",
            "count(*)",
            "zeroifnull(bit_xor(name))",
            f"count_if(written <= {last_mtime})",
            f"zeroifnull(bit_xor(name) FILTER (WHERE written <= {last_mtime}))",
        ).first()
        bookmark = Bookmark(*stats[:3])
        log = self.log(feed)
        if since is None or list(stats[3:]) != expected_stats:
            return log, bookmark
        if bookmark.written_until == last_mtime:
            return None, bookmark
        return log.filter(file_modification_time() > last_mtime), bookmark

    def stream(self, name: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # By default, the file source ignores files over a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        # A plain path must be a directory, whereas a glob can also match a single file.
        parent, slash, basename = self.location(name).path.rpartition("/")
        stem, dot, suffix = basename.partition(".")
        return reader.parquet(f"{parent}{slash}{{{stem}}}{dot}{suffix}")

    @cached_property
    def provinces(self) -> ProvinceLookup:
        """The province lookup from the input directory, defaulting to Korea's."""
        if self.location("provinces").exists():
            return ProvinceLookup.from_table(self.table("provinces"))
        return KOREA
