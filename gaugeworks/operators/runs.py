"""Detect changed runs in a reply log without shuffling or decoding its replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

RUN_CHECKSUM_SCHEMA = "run_utc timestamp_ntz, replies bigint, checksum bigint"


def compute_run_checksums(replies: DataFrame) -> DataFrame:
    """Return one row per run with its reply count and a checksum of its response IDs."""
    checksum = bit_xor(xxhash64("response_id")).alias("checksum")
    return replies.groupBy("run_utc").agg(count("*").alias("replies"), checksum)


def find_changed_runs(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the new or changed runs between two :func:`compute_run_checksums` results."""
    return current.join(previous, ["run_utc", "replies", "checksum"], "left_anti")
