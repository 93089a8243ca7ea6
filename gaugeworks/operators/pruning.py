"""Prune large table scans to the dates, runs or files relevant to a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, isnull, lit, unix_micros

from gaugeworks.functions.columns import ColumnOrName, as_column
from gaugeworks.functions.times import date_of

MAX_LISTED_VALUES = 1000


def build_pruning_filter(
    column: ColumnOrName, values_df: DataFrame, limit: int = MAX_LISTED_VALUES
) -> Column:
    """Build a filter that keeps at least the rows whose ``column`` is in ``values_df``, including null.

    ``values_df`` must have a single column. Up to ``limit`` distinct values become an IN list.
    Beyond that, the filter falls back to a min/max range and may keep extra rows, so use it only
    as an optimization and never rely on it for correctness.
    """
    values_df = values_df.toDF("value")
    in_list_filter = _build_in_list_filter(column, values_df, limit)
    if in_list_filter is not None:
        return in_list_filter
    bounds = values_df.selectExpr("string(min(value))", "string(max(value))").first()
    lower, upper = (lit(bound).cast(values_df.dtypes[0][1]) for bound in bounds)
    return as_column(column).between(lower, upper) | isnull(column)


def build_time_filter(df: DataFrame, time_col: str) -> Column:
    """Build a filter that keeps at least the rows whose ``time_col`` value appears in ``df``.

    Timestamps are listed as literals to allow predicate pushdown. If there are too many, it
    filters on their dates instead, since one bad timestamp would make a range filter useless.
    """
    in_list_filter = _build_in_list_filter(
        time_col, df.select(col(time_col).alias("value")), MAX_LISTED_VALUES
    )
    return (
        build_pruning_filter(date_of(time_col), df.select(date_of(time_col)))
        if in_list_filter is None
        else in_list_filter
    )


def file_modification_time() -> Column:
    """Return the modification time of each row's source file in epoch microseconds (file scans only)."""
    return unix_micros("_metadata.file_modification_time")


def filter_with_file_skipping(scan: DataFrame, condition: Column) -> DataFrame:
    """Filter a file ``scan`` by ``condition``, skipping files based on their modification time.

    Spark does not check TIMESTAMP_NTZ predicates against Parquet statistics, so such a filter
    still reads every column of every file. This first reads only the filter columns to find the
    modification time range of the matching files, then skips all files outside that range.
    """
    mtime = file_modification_time()
    matching = scan.filter(condition)
    min_mtime, max_mtime = matching.agg(F.min(mtime), F.max(mtime)).first()
    return matching.filter(mtime.between(min_mtime, max_mtime))


def _build_in_list_filter(
    column: ColumnOrName, values_df: DataFrame, limit: int
) -> Column | None:
    values = [
        value
        for (value,) in values_df.distinct().selectExpr("string(value)").take(limit + 1)
    ]
    if len(values) > limit:
        return None
    # A single SQL expression is much faster to build than one Column per value.
    data_type = values_df.dtypes[0][1]
    literals_sql = ", ".join(
        f"CAST({value!r} AS {data_type})" for value in values if value is not None
    )
    if not literals_sql:
        predicate = lit(False)
    elif isinstance(column, str):
        predicate = expr(f"`{column}` IN ({literals_sql})")
    else:
        predicate = array_contains(expr(f"array({literals_sql})"), column)
    return predicate | isnull(column) if None in values else predicate
