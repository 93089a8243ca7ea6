"""Air quality statistics: rankings, profiles, correlations, quantiles and distinct counts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    stddev_samp,
    struct,
    weekday,
    when,
    xxhash64,
)

from gaugeworks.functions.columns import all_not_null
from gaugeworks.functions.numbers import safe_corr, is_valid, valid, is_non_constant
from gaugeworks.functions.times import date_of, truncate_to_period
from gaugeworks.operators.clipping import sigma_clip
from gaugeworks.operators.histograms import Histograms
from gaugeworks.operators.periods import explode_periods
from gaugeworks.operators.shapes import (
    unpivot_measure_stats,
    move_columns_first,
    unpivot_valid_values,
)
from gaugeworks.plans.loaded import TableProvider
from gaugeworks.schemas import DUST, POLLUTANTS
from gaugeworks.sinks.spec import TableSpec

STATION_SKETCHES = TableSpec(
    "analytics/daily_station_sketches",
    "date date, metro string, readings bigint, sketch binary",
)

# 2^14 registers: about 16 kB per sketch and a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size uses under 200 kB and has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def rank_most_polluted_stations(
    readings: DataFrame, top: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return the ``top`` stations by mean PM2.5 per province and week; ties go to the lower code.

    Spark applies the limit in each task before the shuffle, so no task ranks a whole province.
    """
    rank_window = Window.partitionBy("metro", "week_start").orderBy(
        desc("avg_pm25"), "station_code"
    )
    ranked = (
        readings.filter(
            all_not_null("metro", "station_code", "datetime") & is_valid("pm25")
        )
        .groupBy(
            "metro",
            truncate_to_period("datetime", "week").alias("week_start"),
            "station_code",
        )
        .agg(count("*").alias("readings"), avg("pm25").alias("avg_pm25"))
        .filter(col("readings") >= min_readings)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
    )
    return move_columns_first(ranked, "metro", "week_start", "position")


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each pollutant's mean and stddev per province, weekday (1 is Monday) and hour."""

    def aggregate_stats(name: str) -> Column:
        stddev = when(is_non_constant(name), stddev_samp(name)).when(
            count(name) > 1, 0.0
        )
        return struct(
            count(name).alias("readings"),
            avg(name).alias("mean_value"),
            stddev.alias("sd_value"),
        ).alias(name)

    keys = ["metro", "weekday", "hour_of_day"]
    hourly_stats = (
        _clean_province_readings(readings)
        .withColumns(
            {"weekday": weekday("datetime") + 1, "hour_of_day": hour("datetime")}
        )
        .groupBy(keys)
        .agg(*map(aggregate_stats, POLLUTANTS))
    )
    profile = unpivot_measure_stats(hourly_stats, keys, POLLUTANTS, "pollutant").filter(
        "readings > 0"
    )
    return move_columns_first(profile, "metro", "pollutant")


def compute_pollutant_correlations(readings: DataFrame) -> DataFrame:
    """Correlate each pair of pollutants per province, using the rows where both are valid."""
    pairs = list(combinations(POLLUTANTS, 2))
    stack_args = (
        f"{i}, nvl2({b}, {a}, NULL), nvl2({a}, {b}, NULL)"
        for i, (a, b) in enumerate(pairs)
    )
    names_a, names_b = (lit(list(names)) for names in zip(*pairs))
    return (
        readings.filter(all_not_null("metro"))
        .withColumns({name: valid(name) for name in POLLUTANTS})
        .selectExpr(
            "metro", f"stack({len(pairs)}, {', '.join(stack_args)}) AS (pair, x, y)"
        )
        .groupBy("metro", "pair")
        .agg(count("x").alias("pairs"), safe_corr("x", "y").alias("correlation"))
        .withColumns(
            {"pollutant_a": get(names_a, "pair"), "pollutant_b": get(names_b, "pair")}
        )
        .select("metro", "pollutant_a", "pollutant_b", "pairs", "correlation")
    )


def compute_station_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per station, month and pollutant."""
    keys = ["station_code", "month_start"]
    with_month = readings.filter(all_not_null("station_code", "datetime")).withColumn(
        "month_start", truncate_to_period("datetime", "month")
    )
    values = unpivot_valid_values(with_month, keys, POLLUTANTS, "pollutant")
    percentiles = {"p50": 50, "p90": 90, "p98": 98, "max_value": 100}
    return Histograms.of(values, [*keys, "pollutant"]).percentiles(percentiles)


def compute_sigma_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of PM10 and PM2.5 per station."""
    station_readings = readings.filter(all_not_null("station_code"))
    values = unpivot_valid_values(station_readings, ["station_code"], DUST, "pollutant")
    return sigma_clip(values, ["station_code", "pollutant"], num_stddevs)


def estimate_province_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per province, month and pollutant using KLL sketches."""

    def aggregate_sketch(name: str) -> Column:
        sketch = kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE)
        return struct(count(name).alias("readings"), sketch.alias("sketch")).alias(name)

    keys = ["metro", "month_start"]
    monthly_sketches = (
        _clean_province_readings(readings)
        .withColumn("month_start", truncate_to_period("datetime", "month"))
        .groupBy(keys)
        .agg(*map(aggregate_sketch, POLLUTANTS))
    )
    return (
        unpivot_measure_stats(monthly_sketches, keys, POLLUTANTS, "pollutant")
        .filter("readings > 0")
        .withColumn(
            "q", kll_sketch_get_quantile_double("sketch", lit([0.5, 0.95, 0.99]))
        )
        .selectExpr(
            *keys, "pollutant", "readings", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
        )
    )


def build_station_sketches(readings: DataFrame) -> DataFrame:
    """Build a reading count and a HyperLogLog sketch of station codes per province and date."""
    # Pre-aggregating by station uses codegen and greatly reduces the rows fed to the sketches.
    # Station codes are hashed because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("station_code"), _HLL_LG_CONFIG_K)
    return (
        readings.filter(all_not_null("metro", "station_code", "datetime"))
        .groupBy(date_of("datetime").alias("date"), "metro", "station_code")
        .count()
        .groupBy("date", "metro")
        .agg(F.sum("count").alias("readings"), sketch.alias("sketch"))
    )


def estimate_active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per period from the sketches, for each province and ``all``."""
    # The estimate of an unmerged sketch depends on its update order. Merging the sketch with
    # itself makes the estimate depend only on the set of stations.
    merged = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return (
        explode_periods(sketches)
        .withColumn("metro", explode(array("metro", lit("all"))))
        .groupBy("grain", "period_start", "metro")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(merged).alias("stations"),
        )
    )


def _clean_province_readings(readings: DataFrame) -> DataFrame:
    filtered = readings.filter(all_not_null("metro", "datetime"))
    return filtered.withColumns({name: valid(name) for name in POLLUTANTS})


def air_worst_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five stations with the highest mean PM2.5 in each province and week."""
    return rank_most_polluted_stations(TableProvider(spark, data_dir, output_dir).air())


def air_hour_of_week_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each pollutant's mean and standard deviation by weekday and hour, for heat maps."""
    return compute_weekly_profile(TableProvider(spark, data_dir, output_dir).air())


def air_pollutant_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise pollutant correlations per province."""
    return compute_pollutant_correlations(
        TableProvider(spark, data_dir, output_dir).air()
    )


def air_station_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact monthly median and upper percentiles per station and pollutant."""
    return compute_station_percentiles(TableProvider(spark, data_dir, output_dir).air())


def air_clipped_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each station's baseline PM mean and standard deviation by sigma clipping."""
    return compute_sigma_clipped_baselines(
        TableProvider(spark, data_dir, output_dir).air()
    )


def air_approx_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate monthly quantiles of each pollutant per province."""
    return estimate_province_quantiles(TableProvider(spark, data_dir, output_dir).air())


def air_approx_active_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily station sketches and use them to estimate the number of active stations."""
    tables = TableProvider(spark, data_dir, output_dir)
    sketches = tables.warehouse.publish(
        STATION_SKETCHES, build_station_sketches(tables.air())
    )
    return estimate_active_stations(sketches)
