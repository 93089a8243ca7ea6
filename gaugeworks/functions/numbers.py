"""Numeric parsing, validation and aggregation for feed measurements."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    length,
    regexp_extract,
    regexp_replace,
    rint,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from gaugeworks.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def parse_double(col: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null for any other input.

    Rejected inputs include the feeds' missing-value markers, ``-`` and ``점검중`` (under
    inspection), and strings such as ``NaN`` or ``1d`` that a plain cast would accept.
    """
    col = as_column(col)
    return when(col.rlike(_DECIMAL_PATTERN), col.try_cast("double"))


def parse_integer(col: ColumnOrName) -> Column:
    """Parse a whole number as a bigint: ``12.0`` becomes 12, while ``12.5`` becomes null."""
    col = as_column(col)
    # A cast would round off a tiny fraction, so compare the digit count with the decimal point's
    # position after applying the exponent.
    digits = regexp_replace(regexp_extract(col, r"[\d.]+", 0), r"[0.]+\z|\.", "")
    exponent = zeroifnull(regexp_extract(col, r"[eE](\S+)", 1).try_cast("double"))
    integer_places = length(regexp_extract(col, r"\A[ +-]*(\d*)", 1)) + exponent
    is_integral = (digits == "") | (length(digits) <= integer_places)
    return when(col.rlike(_INTEGER_PATTERN), col.try_cast("bigint")).when(
        col.rlike(_DECIMAL_PATTERN) & is_integral,
        col.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def is_valid(measure: str) -> Column:
    """Check whether a measurement is finite and non-negative. Null input returns null.

    Sensors report faults as -1. NaN is also invalid, because Spark orders it above infinity.
    """
    return expr(f"`{measure}` >= 0 AND `{measure}` <= {sys.float_info.max}D")


def valid(measure: str) -> Column:
    """Replace invalid measurements with null so that aggregates ignore sensor faults."""
    return when(is_valid(measure), F.col(measure))


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a double is neither infinite nor NaN. Null input returns null."""
    return F.abs(col) <= sys.float_info.max


def round_to_hundredths(col: ColumnOrName) -> Column:
    """Round to two decimal places by scaling the double and rounding half to even.

    1.015 is stored just below the midpoint and rounds to 1.01; Spark's ``bround`` returns 1.02.
    """
    return rint(as_column(col) * 100) / 100


def is_non_constant(col: ColumnOrName) -> Column:
    """Aggregate: check whether a group has at least two distinct values.

    Uses min and max because floating-point error can give a constant group nonzero variance.
    """
    return F.min(col) < F.max(col)


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson correlation over complete pairs; null if either column is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
