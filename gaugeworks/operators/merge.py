"""Merge multiple batches into a table at once, with the same result as merging them sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeworks.functions.columns import all_not_null
from gaugeworks.operators.joins import balanced_join


def select_rows_to_insert(
    rows: DataFrame,
    key: Sequence[str],
    batch: str,
    stored: DataFrame | None = None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return the ``rows`` that an insert-only merge in ascending ``batch`` order adds to ``stored``.

    For each new key, all rows from the earliest batch containing it are kept. Rows with a null
    key column never match and are always inserted, unless ``null_safe`` is set. Only the key
    columns of ``stored`` are read. ``rows`` is scanned more than once.
    """
    key_occurrences = rows.selectExpr(*key, batch, "false AS _taken")
    if stored is not None:
        existing_keys = stored.selectExpr(*key, "true AS _taken")
        key_occurrences = key_occurrences.unionByName(
            existing_keys, allowMissingColumns=True
        )
    if not null_safe:
        key_occurrences = key_occurrences.filter(all_not_null(*key))
    # Most keys have no conflict. Filtering them out keeps one side of the join small.
    conflicting_keys = (
        key_occurrences.groupBy(*key)
        .agg(
            F.min(batch).alias("_first"),
            F.max(batch).alias("_last"),
            F.max("_taken").alias("_taken"),
        )
        .filter("_first < _last OR (_taken AND _first IS NOT NULL)")
        .drop("_last")
    )
    is_duplicate = expr(f"_taken OR `{batch}` > _first")
    return balanced_join(
        rows, conflicting_keys, key, "left_anti", only_if=is_duplicate, sparse=True
    )


def select_latest_batch_per_key(
    rows: DataFrame, key: Sequence[str], batch: str
) -> DataFrame:
    """For each key, return all ``rows`` from the latest ``batch`` that contains it."""
    batch_ranges = rows.groupBy(*key).agg(
        F.min(batch).alias("_first"), F.max(batch).alias("_last")
    )
    conflicting_keys = batch_ranges.filter("_first < _last").drop("_first")
    return balanced_join(
        rows, conflicting_keys, key, "left_anti", only_if=expr(f"`{batch}` < _last")
    )


def upsert_rows(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``rows`` plus the ``stored`` rows whose key does not appear in ``rows``."""
    unchanged = balanced_join(stored, rows.select(*key).distinct(), key, "left_anti")
    return unchanged.unionByName(rows.select(stored.columns))
