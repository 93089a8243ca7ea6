"""Exact order statistics for groups of any size.

Rows are pre-aggregated into counts per group and value. Sensor values have low cardinality, so
nearly every group then fits in one task, even a skewed group with a third of all rows. Groups that
are still too large are detected by their distinct value count and ranked with a distributed
prefix sum, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from gaugeworks.operators.joins import balanced_join, join_on
from gaugeworks.runtime import checkpoint, materialize

MAX_VALUES_PER_TASK = 200_000

Ranker = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Histograms:
    """Per-group value counts, split into low- (``compact``) and high-cardinality (``wide``) groups."""

    keys: Sequence[str]
    compact: DataFrame
    wide: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_values: int = MAX_VALUES_PER_TASK
    ) -> Histograms:
        """Count the occurrences ``n`` of each ``value`` per group. Values must be finite.

        Groups with more than ``max_values`` distinct values are stored in ``wide``.
        """
        counts = materialize(df.groupBy(*keys, "value").agg(count("*").alias("n")))
        wide_keys = counts.groupBy(*keys).count().filter(col("count") > max_values)
        if wide_keys.isEmpty():
            return cls(keys, counts, None)
        compact = balanced_join(counts, wide_keys, keys, "left_anti")
        wide = materialize(balanced_join(counts, wide_keys, keys, "left_semi"))
        return cls(keys, compact, wide)

    def percentiles(self, percents: Mapping[str, int]) -> DataFrame:
        """Return the ``readings`` count and each named nearest-rank percentile per group."""
        agg_exprs = [
            _min_value_where(f"upto * 100 >= total * {p}").alias(n)
            for n, p in percents.items()
        ]
        return self._either_way(
            lambda counts, rank: rank(counts, self.keys)
            .groupBy(*self.keys)
            .agg(F.sum("n").alias("readings"), *agg_exprs)
        )

    def median_and_mad(self) -> DataFrame:
        """Return the ``readings`` count, ``median`` and median absolute deviation ``mad`` per group."""
        keys = self.keys
        median_expr = (
            _min_value_where("upto * 2 >= total") + _min_value_where("upto * 2 > total")
        ) / 2

        def compute_stats(counts: DataFrame, rank: Ranker) -> DataFrame:
            medians = rank(counts, keys).groupBy(*keys).agg(median_expr.alias("median"))
            # Compact groups are small by construction, so the join needs no skew handling.
            join = join_on if counts is self.compact else balanced_join
            with_medians = join(counts, medians, keys)
            abs_deviations = with_medians.withColumn(
                "value", expr("abs(value - median)")
            )
            return (
                rank(abs_deviations, keys)
                .groupBy(*keys, "median")
                .agg(F.sum("n").alias("readings"), median_expr.alias("mad"))
            )

        return self._either_way(compute_stats)

    def _either_way(
        self, compute_stats: Callable[[DataFrame, Ranker], DataFrame]
    ) -> DataFrame:
        result = compute_stats(self.compact, _rank_with_window)
        if self.wide is not None:
            result = result.unionByName(compute_stats(self.wide, _rank_with_prefix_sum))
        return result


def _min_value_where(condition: str) -> Column:
    return expr(f"min(value) FILTER (WHERE {condition})")


def _rank_with_window(
    counts: DataFrame, keys: Sequence[str], order: str = "value"
) -> DataFrame:
    """Add the cumulative count ``upto`` and the group's ``total``."""
    window = Window.partitionBy(*keys).orderBy(order)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return counts.withColumns(
        {
            "upto": F.sum("n").over(window.rowsBetween(start, 0)),
            "total": F.sum("n").over(window.rowsBetween(start, end)),
        }
    )


def _rank_with_prefix_sum(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`_rank_with_window`, but using a prefix sum over evenly sized range partitions."""
    # Range bounds are sampled, so checkpoint to keep partition IDs stable across both reads.
    repartitioned = counts.repartitionByRange(*keys, "value")
    sliced = checkpoint(repartitioned.withColumn("slice", spark_partition_id()))
    slice_keys = [*keys, "slice"]
    slice_sizes = sliced.groupBy(slice_keys).agg(F.sum("n").alias("n"))
    offsets = _rank_with_window(slice_sizes, keys, "slice").selectExpr(
        *slice_keys, "upto - n AS skip", "total"
    )
    ranked = balanced_join(
        _rank_with_window(sliced, slice_keys).drop("total"), offsets, slice_keys
    )
    return ranked.withColumn("upto", expr("skip + upto")).drop("slice", "skip")
