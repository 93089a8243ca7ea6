"""Daily, weekly and monthly aggregates computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
)

from gaugeworks.functions.times import truncate_to_period

GRAINS = ("day", "week", "month")


def explode_periods(daily_df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Explode each row into one row per ``grain``, adding the ``period_start`` for its ``date``."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            truncate_to_period("date", grain).alias("period_start"),
        )
        for grain in grains
    )
    return daily_df.select(inline(array(*periods)), "*")


def summarize_by_period(
    df: DataFrame,
    keys: Sequence[str],
    *,
    means: Sequence[str] = (),
    totals: Sequence[str] = (),
    site: str | None = None,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate rows with a non-null ``date`` by grain, period and key.

    The result has a ``readings`` count, a distinct ``sites`` count if a ``site`` column is given,
    ``avg_<name>`` for ``means`` and ``total_<name>`` for ``totals``. Longer periods are rolled up
    from daily sums and counts, so rows are weighted equally and the raw data is never exploded.
    """
    site_cols = [site] if site else []
    daily_df = (
        df.filter("date IS NOT NULL")
        .groupBy(*keys, "date", *site_cols)
        .agg(
            count("*").alias("readings"),
            *(
                F.sum(name).alias(f"sum_{name}")
                for name in dict.fromkeys([*means, *totals])
            ),
            *(count(name).alias(f"count_{name}") for name in means),
        )
    )
    return (
        explode_periods(daily_df, grains)
        .groupBy("grain", "period_start", *keys)
        .agg(
            F.sum("readings").alias("readings"),
            *(count_distinct(name).alias("sites") for name in site_cols),
            *(
                try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                    f"avg_{name}"
                )
                for name in means
            ),
            *(F.sum(f"sum_{name}").alias(f"total_{name}") for name in totals),
        )
    )
