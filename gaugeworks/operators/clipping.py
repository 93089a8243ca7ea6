"""Iterative sigma clipping to remove outliers from groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, nullifzero, when

from gaugeworks.operators.joins import balanced_join
from gaugeworks.operators.shapes import union_batches
from gaugeworks.runtime import materialize

# Bounds are inclusive. This tolerance stops floating-point error from clipping a boundary value.
_ROUNDING_TOLERANCE = 1e-10

# Sum offsets from the previous mean to avoid catastrophic cancellation.
_VARIANCE_SQL = "try_divide(sum(n * offset * offset) - pow(sum(n * offset), 2) / sum(n), sum(n) - 1)"


def sigma_clip(df: DataFrame, keys: Sequence[str], n_sigma: float) -> DataFrame:
    """Clip each group until every ``value`` is within ``n_sigma`` standard deviations of the mean.

    Values must be finite. Outliers are removed iteratively and never reinstated. Returns the
    input count ``readings``, the retained count ``kept``, and the mean ``baseline`` and sample
    standard deviation ``spread`` of the retained values.

    Rows are pre-aggregated into counts per value. Retained values always form a contiguous range,
    so each iteration is one aggregation over those counts that tightens each group's bounds.
    Converged groups are excluded from later iterations.
    """
    counts = materialize(df.groupBy(*keys, "value").agg(count("*").alias("n")))
    active_groups = counts.groupBy(*keys).agg(
        F.sum("n").alias("readings"),
        expr("sum(value * n) / sum(n) AS baseline"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    # After an extreme outlier is removed, the previous mean is too distant for a stable variance.
    needs_recentring = expr("bottom < top AND abs(shift) > 1000 * (top - bottom)")
    max_deviation = when(
        ~needs_recentring, nullifzero("spread") * n_sigma * (1 + _ROUNDING_TOLERANCE)
    )
    is_active = expr("low > bottom OR high < top") | needs_recentring
    converged_dfs = []
    while True:
        group_stats = materialize(
            balanced_join(
                counts, active_groups, keys, only_if=expr("value BETWEEN low AND high")
            )
            .withColumn("offset", expr("value - baseline"))
            .groupBy(*keys, "readings")
            .agg(
                F.sum("n").alias("kept"),
                expr(
                    "if(count(*) = 1, min(value), sum(n * value) / sum(n)) AS baseline"
                ),
                expr("sum(n * offset) / sum(n) AS shift"),
                expr(f"sqrt(abs({_VARIANCE_SQL})) * int(count(*) > 1) AS spread"),
                F.min("value").alias("bottom"),
                F.max("value").alias("top"),
            )
            .withColumn("low", greatest("bottom", col("baseline") - max_deviation))
            .withColumn("high", least("top", col("baseline") + max_deviation))
        )
        converged_dfs.append(group_stats.filter(~is_active))
        active_groups = group_stats.filter(is_active).select(
            *keys, "readings", "baseline", "low", "high"
        )
        if active_groups.isEmpty():
            return union_batches(converged_dfs).select(
                *keys, "readings", "kept", "baseline", "spread"
            )
