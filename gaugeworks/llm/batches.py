"""Running numpy and plain Python over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.llm.columns import with_struct_fields

# The operators hold several machine words per byte of text, so Spark's default is too large.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch of results: for each column's name a list, a numpy array or an Arrow array.
Columns = Mapping[str, Any]


def with_batch_columns(
    rows: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``compute`` derives from batches of ``inputs``.

    Only the inputs travel to Python. The other columns stay in the JVM and can be pruned.
    """
    _limit_batch_size(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def computed(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(compute(*arrays), fields).to_struct_array()

    # The flag only keeps the optimizer from repeating the call for each use of its result.
    return with_struct_fields(
        rows, arrow_udf(computed, schema).asNondeterministic()(*inputs)
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Replace the batches of each partition by those that ``transform`` makes of them."""
    _limit_batch_size(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, fields) for columns in transform(batches))

    mapped.__name__ = transform.__name__
    return rows.mapInArrow(mapped, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer key anew, so that no key is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def cache_per_worker(
    spark: SparkSession, build: Callable, data: object
) -> Callable[[], Any]:
    """A getter for ``build(data)``, which each Python worker calls once for all its tasks."""
    shared = spark.sparkContext.broadcast({"data": data})

    def built() -> Any:
        slot = shared.value
        if "built" not in slot:
            slot["built"] = build(slot["data"])
        return slot["built"]

    return built


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in fields], fields
    )
