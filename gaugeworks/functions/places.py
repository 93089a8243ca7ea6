"""Parsing helpers for addresses, district names and district codes. Whitespace is not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, substring_index

from gaugeworks.functions.columns import ColumnOrName, as_column


def first_word(name: ColumnOrName) -> Column:
    """Return the text before the first ASCII space, or the whole string if there is none.

    For an address, this is the province.
    """
    return substring_index(name, " ", 1)


def strip_first_word(name: ColumnOrName) -> Column:
    """Return the text after the first ASCII space, or null if there is none."""
    return get(split(name, " ", 2), 1)


def is_province_level(district_code: ColumnOrName) -> Column:
    """Check whether a district code ends in ``000``, which denotes an entire province."""
    return as_column(district_code).cast("string").endswith("000")
