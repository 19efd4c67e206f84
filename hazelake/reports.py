"""Registry of read-only reports. Each takes a lake or snapshot, and a scope."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hazelake.analytics import (
    activity,
    audits,
    dashboard,
    exposure,
    feed,
    humidity,
    locations,
    runs,
    sensors,
    thresholds,
    zones,
)
from hazelake.config import Scope
from hazelake.models import bias, profiles
from hazelake.operators.decoding import with_run_date
from hazelake.operators.normalize import normalize
from hazelake.sources.lake import Lake
from hazelake.sources.snapshot import Snapshot
from hazelake.star import Star

TableSource = Lake | Snapshot
Report = Callable[[TableSource, Scope], DataFrame]

_QUARANTINE_TABLE = "quarantined_measurements"


def _make_scoped_report(analysis: Callable[[Star, Scope], DataFrame]) -> Report:
    return lambda tables, scope: analysis(tables.star(), scope)


def _make_star_report(analysis: Callable[[Star], DataFrame]) -> Report:
    return lambda tables, _scope: analysis(tables.star())


def _make_table_report(analysis: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda tables, _scope: analysis(*map(tables.read, table_names))


REPORTS: dict[str, Report] = {
    "location_means": _make_scoped_report(dashboard.location_means),
    "grid_means": _make_scoped_report(dashboard.grid_means),
    "hour_day_pivot": _make_scoped_report(dashboard.hour_day_pivot),
    "dashboard_kpis": _make_scoped_report(dashboard.dashboard_kpis),
    "air_summary": _make_scoped_report(dashboard.air_summary),
    "hourly_profile": _make_scoped_report(dashboard.hourly_profile),
    "hour_slots": _make_scoped_report(dashboard.hour_slots),
    "kpi_history": _make_scoped_report(exposure.kpi_history),
    "weekly_zone_ranking": _make_scoped_report(zones.weekly_zone_ranking),
    "zone_hour_ranking": _make_scoped_report(zones.zone_hour_ranking),
    "coverage_grid": _make_scoped_report(zones.coverage_grid),
    "nearest_clean_point": _make_scoped_report(zones.nearest_clean_points),
    "pollution_hotspots": _make_scoped_report(zones.pollution_hotspots),
    "exceedance_share": _make_star_report(exposure.exceedance_share),
    "daily_limit_compliance": _make_star_report(exposure.daily_limit_compliance),
    "rolling_24h_means": _make_star_report(exposure.rolling_24h_means),
    "exceedance_episodes": _make_star_report(exposure.exceedance_episodes),
    "weekday_weekend_profile": _make_star_report(exposure.weekday_weekend_profile),
    "approx_value_percentiles": _make_star_report(exposure.value_percentiles),
    "sensor_outages": _make_scoped_report(
        lambda star, scope: sensors.find_outages(star, scope.clock)
    ),
    "stuck_sensors": _make_star_report(sensors.stuck_stretches),
    "neighbour_outliers": _make_star_report(sensors.neighbour_outliers),
    "station_lineage": _make_star_report(sensors.station_lineage),
    "approx_active_sensors": _make_star_report(
        lambda star: activity.active_sensors(activity.build_daily_sketches(star))
    ),
    "sensor_bias_fit": _make_star_report(
        lambda star: bias.fit_gains(bias.build_observations(star))
    ),
    "calibrated_location_means": _make_scoped_report(bias.calibrated_map),
    "daily_profile_clusters": _make_star_report(
        lambda star: profiles.cluster_daily_profiles(profiles.daily_profiles(star))
    ),
    "sensor_reliability": lambda tables, _scope: sensors.build_reliability_scorecard(
        tables.star(), tables.read(_QUARANTINE_TABLE)
    ),
    "location_drift": _make_table_report(
        locations.drift, "silver_measurements", "dim_location"
    ),
    "location_history": _make_table_report(locations.history, "silver_measurements"),
    "cross_run_repeats": _make_table_report(
        feed.cross_run_repeats, "silver_measurements"
    ),
    "feed_value_profile": _make_table_report(feed.value_profile, "feed_readings"),
    "humidity_effect_fit": _make_table_report(
        humidity.humidity_effect, "feed_readings"
    ),
    "threshold_sensitivity": _make_table_report(
        lambda readings, feed_runs: thresholds.analyze_sensitivity(
            normalize(readings), with_run_date(feed_runs)
        ),
        "feed_readings",
        "feed_runs",
    ),
    "quarantine_breakdown": _make_table_report(
        feed.quarantine_breakdown, _QUARANTINE_TABLE
    ),
    "fact_fingerprint": _make_table_report(audits.fact_fingerprint, "fact_measurement"),
    "duplicate_id_audit": _make_table_report(audits.duplicate_ids, "fact_measurement"),
    "duplicate_grain_audit": _make_table_report(
        audits.duplicate_grains, "fact_measurement"
    ),
    "constraint_audit": lambda tables, _scope: audits.count_constraint_violations(
        tables.read
    ),
    "recent_runs": _make_table_report(runs.recent_runs, "ingestion_log"),
    "latest_run_quality": _make_table_report(runs.latest_run_quality, "quality_log"),
    "missed_runs": _make_table_report(runs.missed_runs, "quality_log"),
    "quality_trend": _make_table_report(runs.quality_trend, "quality_log"),
    "log_reconciliation": _make_table_report(
        runs.reconcile, "ingestion_log", "fact_measurement", _QUARANTINE_TABLE
    ),
}
