"""Count tokens per document in flat, unindexed token files.

A token file contains only little-endian token ids, with an end-of-document id after each document.
Files are read in blocks by independent tasks. A prefix scan over one summary row per block then
determines where the first document of each block starts.

Spark cannot read a byte range of a binary file, so tasks use Arrow file systems instead: local,
HDFS, S3 or GCS.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from gaugeworks.llm.batches import Columns, iter_rows, map_batches
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import materialize

_BLOCKS_PER_TASK = 4


def count_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    *,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
    scan_width: int = 4096,
) -> DataFrame:
    """Return one row per document at ``path``, which may be a file, directory or glob pattern.

    The columns are ``file``, ``doc_index`` (zero-based), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``. A document may span any number of blocks. Two
    consecutive separators delimit an empty document, and documents are not deduplicated. Tokens
    after a file's last separator form a document with ``terminated`` set to false. An empty file
    or directory produces no rows, and trailing bytes that do not form a full token are ignored.
    """
    if token_bytes not in (1, 2, 4) or not 0 <= end_of_document < 256**token_bytes:
        raise ValueError(
            "tokens must have 1, 2 or 4 bytes, and the separator must fit in one"
        )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file, file_tokens, block in iter_rows(batches):
            offset = block * block_tokens
            tokens = _read_tokens(
                file, offset, min(block_tokens, file_tokens - offset), token_bytes
            )
            ends = np.flatnonzero(tokens == end_of_document) + offset
            if offset + len(tokens) == file_tokens and tokens[-1] != end_of_document:
                ends = np.append(ends, file_tokens)
            if len(ends):
                yield {
                    "file": [file],
                    "size": [file_tokens],
                    "block": [block],
                    "ends": [ends],
                }

    blocks = _plan_blocks(spark, path, token_bytes, block_tokens)
    schema = "file string, size long, block long, ends array<long>"
    doc_ends = materialize(map_batches(blocks, find_separators, schema))
    summaries = doc_ends.selectExpr(
        "file", "block", "size(ends) AS docs", "array_max(ends) AS reach"
    )
    return (
        balanced_join(doc_ends, _prefix_scan(summaries, scan_width), ["file", "block"])
        .select("*", posexplode("ends").alias("number", "end"))
        .withColumn(
            "start", expr("coalesce(get(ends, number - 1), reach_before, -1) + 1")
        )
        .selectExpr(
            "file",
            "docs_before + number AS doc_index",
            "start",
            "end - start AS n_tokens",
            "end < size AS terminated",
        )
    )


def _plan_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per file block, repartitioned across tasks. Reads only file metadata."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "_metadata.file_path AS file", f"length div {token_bytes} AS file_tokens"
        )
        .filter("file_tokens > 0")
    )
    last_block = expr(f"(file_tokens - 1) div {block_tokens}")
    blocks = files.withColumn("block", explode(sequence(lit(0), last_block)))
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks.repartition(num_partitions)


def _read_tokens(file: str, offset: int, count: int, token_bytes: int) -> np.ndarray:
    file_system, file_path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    with file_system.open_input_file(file_path) as source:
        data = source.read_at(count * token_bytes, offset * token_bytes)
    return np.frombuffer(data, f"<u{token_bytes}", count)


def _prefix_scan(summaries: DataFrame, scan_width: int) -> DataFrame:
    """For each block, count the documents ending in earlier blocks and find the last end offset.

    The scan runs within groups of blocks and then across groups, so no single task has to process
    all blocks of a file.
    """
    grouped = summaries.withColumn("group", expr(f"block div {scan_width}"))
    group_totals = grouped.groupBy("file", "group").agg(
        F.sum("docs").alias("docs"), F.max("reach").alias("reach")
    )
    inner = _compute_running_totals(grouped, ["file", "group"], "block").alias("inner")
    outer = _compute_running_totals(group_totals, ["file"], "group").alias("outer")
    return inner.join(outer, ["file", "group"]).select(
        "file",
        "block",
        (col("inner.docs_before") + col("outer.docs_before")).alias("docs_before"),
        coalesce("inner.reach_before", "outer.reach_before").alias("reach_before"),
    )


def _compute_running_totals(
    df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        *partition_cols,
        order_col,
        zeroifnull(F.sum("docs").over(preceding_window)).alias("docs_before"),
        F.max("reach").over(preceding_window).alias("reach_before"),
    )
