"""Per-site time series operators: hourly aggregation, run detection and sessionization.

A window sends all rows of a key to one task, so raw rows are first aggregated to one per key and
hour. Window partition size is then bounded by the time range, regardless of the reading count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.times import to_hour_index


def aggregate_hourly(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by key and numeric ``hour`` index, dropping rows with a null key or timestamp."""
    return (
        rows.filter(all_not_null(*keys, "datetime"))
        .groupBy(*keys, to_hour_index("datetime").alias("hour"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )


def hourly_window(*keys: str) -> WindowSpec:
    """Return a per-key window over :func:`aggregate_hourly` rows. ``rangeBetween`` counts hours."""
    return Window.partitionBy(*keys).orderBy("hour")


def assign_run_ids(
    rows: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a 1-based ``run`` ID. Each row starts a new run unless ``continues_run`` is true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = rows.withColumn("run", when(continues_run, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))


def is_consecutive_hour(window: WindowSpec) -> Column:
    """Check whether the previous row is exactly one hour earlier."""
    return lag("hour").over(window) == expr("hour - 1")


def equals_previous_row(window: WindowSpec, *columns: str) -> Column:
    """Check whether the previous row has the same values in ``columns``."""
    values = struct(*columns)
    return lag(values).over(window) == values


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: Column
) -> DataFrame:
    """Assign the same ``run`` ID to a key's spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return assign_run_ids(spans, window, col(start_col) <= max_previous_end + max_gap)
