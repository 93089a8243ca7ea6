"""DataFrame reshaping helpers: union, unpivot, column reordering and explode."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit

from gaugeworks.functions.numbers import is_valid


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like :func:`union_batches`, adding each table's name as a leading ``label_col``."""
    return union_batches(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_valid_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot to one row per valid value: ``keys``, the measure name in ``label_col``, and ``value``."""
    return df.unpivot(list(keys), list(measures), label_col, "value").filter(
        is_valid("value")
    )


def unpivot_measure_stats(
    summary: DataFrame, keys: Sequence[str], measures: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot one struct column of statistics per measure into one row per measure.

    Aggregating in wide format and unpivoting afterwards avoids multiplying the raw rows.
    """
    long_df = summary.unpivot(list(keys), list(measures), label_col, "figures")
    return long_df.select(*keys, label_col, "figures.*")


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the remaining columns."""
    return df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*columns, *df.columns]))
    )


def explode_keys(keys_df: DataFrame, output_col: str, values: Column) -> DataFrame:
    """Explode the distinct keys in ``keys_df`` into one row per element of the array ``values``.

    A few keys can expand into many rows. Spark would size the tasks by the input alone, so the
    keys are repartitioned across all cores first.
    """
    num_partitions = keys_df.sparkSession.sparkContext.defaultParallelism
    repartitioned = keys_df.repartition(num_partitions, *keys_df.columns).withColumn(
        output_col, values
    )
    return repartitioned.withColumn(output_col, explode(output_col))
