"""Registry of jobs that can be run by name. Each takes a SparkSession and the input directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeworks.analytics import (
    air_grades,
    air_series,
    air_statistics,
    energy,
    regional,
    stations,
    summaries,
    water,
)
from gaugeworks.models import (
    dust,
    energy_forecasts,
    plant_anomalies,
    station_bias,
    station_types,
    turbidity,
)
from gaugeworks.plans import (
    fetching,
    hourly,
    household,
    industrial,
    refresh,
    requests,
    solar,
)
from gaugeworks.quality import (
    plants,
    reconciliation,
    replies,
    revisions,
    sensors,
    upkeep,
    validation,
)
from gaugeworks.streaming import alerts, ingest, views

Job = Callable[..., DataFrame]

SECTIONS: dict[str, tuple[Job, ...]] = {
    "Planning and fetching": (
        requests.electricity_request_grid,
        requests.bill_request_grid,
        requests.feed_request_windows,
        requests.water_backfill_requests,
        fetching.bill_fetch_with_retries,
        fetching.industrial_paged_fetch,
        fetching.live_feed_fetch,
    ),
    "Loads": (
        refresh.refresh_all_feeds,
        hourly.air_hourly_landing,
        hourly.air_hourly_load,
        hourly.water_hourly_landing,
        hourly.water_hourly_load,
        industrial.plant_directory,
        industrial.industrial_water_daily_load,
        industrial.industrial_water_weekly_load,
        household.electricity_usage_load,
        household.energy_bills_load,
        solar.solar_extract,
        solar.solar_append_load,
        solar.solar_merge_load,
    ),
    "Dashboard tables": (
        hourly.air_current_by_metro,
        hourly.air_last_7_days,
        hourly.water_current_by_metro,
        hourly.water_last_7_days,
        household.electricity_by_region,
        household.bills_by_district,
        solar.solar_by_region,
        regional.regional_daily_dashboard,
    ),
    "Reports": (
        summaries.air_period_summary,
        summaries.water_period_summary,
        summaries.industrial_water_period_summary,
        summaries.solar_period_summary,
        summaries.electricity_monthly_summary,
        summaries.bills_monthly_summary,
        regional.regional_energy_balance,
        regional.air_solar_correlation,
        air_series.air_rolling_24h,
        air_series.ozone_daily_max_8h,
        air_series.air_pollution_episodes,
        air_series.air_gap_fill,
        air_statistics.air_worst_stations,
        air_statistics.air_hour_of_week_profile,
        air_statistics.air_pollutant_correlations,
        air_statistics.air_station_percentiles,
        air_statistics.air_clipped_baselines,
        air_statistics.air_approx_quantiles,
        air_statistics.air_approx_active_stations,
        air_grades.air_grade_days,
        stations.air_station_versions,
        stations.air_station_lineage,
        water.water_limit_breaches,
        water.industrial_water_union,
        water.industrial_daily_with_weekly,
        energy.electricity_year_over_year,
        energy.city_usage_and_bills,
        energy.bills_leaf_rollup,
        energy.solar_daily_peaks,
    ),
    "Data quality and upkeep": (
        replies.rejected_replies,
        replies.unmatched_province_names,
        replies.incomplete_fetches,
        replies.service_reliability,
        replies.feed_field_drift,
        plants.plant_register_mismatches,
        solar.solar_refused_fetches,
        reconciliation.load_reconciliation,
        validation.history_validation,
        validation.arrival_delay_profile,
        sensors.air_reporting_gaps,
        sensors.water_reporting_gaps,
        sensors.air_stuck_sensors,
        sensors.air_peer_outliers,
        revisions.air_ignored_corrections,
        revisions.solar_ignored_revisions,
        revisions.electricity_refresh_changes,
        revisions.bill_refresh_changes,
        upkeep.air_history_compaction,
        upkeep.air_upsert_corrections,
        upkeep.air_daily_summary_refresh,
    ),
    "Streams": (
        ingest.air_stream_ingest,
        ingest.water_stream_ingest,
        ingest.solar_stream_daily_totals,
        views.air_stream_sliding_means,
        views.air_stream_latest_reading,
        views.regional_stream_conditions,
        alerts.water_stream_turbidity_alerts,
    ),
    "Models": (
        dust.air_pm25_forecast,
        dust.air_pm25_imputation,
        station_bias.air_station_bias,
        station_types.air_station_clusters,
        turbidity.water_turbidity_warning,
        plant_anomalies.industrial_water_anomalies,
        energy_forecasts.solar_day_ahead_forecast,
        energy_forecasts.electricity_usage_forecast,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SECTIONS.values() for job in jobs}
