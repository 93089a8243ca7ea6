"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self.file_system.listStatus(self.hadoop_path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_note(self) -> str:
        """Read a small metadata file as text."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, text: str) -> None:
        """Atomically create a small metadata file, failing if it already exists."""
        temp_path = Location(self.spark, f"{self.path}.draft-{uuid4().hex}")
        with closing(self.file_system.create(temp_path.hadoop_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self.file_system.rename(
            temp_path.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(f"another writer has made {self.path}")
