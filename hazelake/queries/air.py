"""Air quality queries: dashboard metrics, exports and longer-term analyses."""

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import dashboard, exposure, routes, zones
from hazelake.config import Scope
from hazelake.plans import publish
from hazelake.queries.rehearsal import DASHBOARD_SCOPE
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot


def location_means(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return the mean concentration at each outdoor point over the last 24 hours."""
    return dashboard.location_means(Snapshot(spark, data_dir).star(), scope)


def grid_means(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Bin the map points into 0.1-degree grid cells."""
    return dashboard.grid_means(Snapshot(spark, data_dir).star(), scope)


def hour_day_pivot(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Pivot the concentration per local hour into columns for today and the previous six days."""
    return dashboard.hour_day_pivot(Snapshot(spark, data_dir).star(), scope)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return one row of 24-hour KPIs: share above the guideline, best hour and active sensors."""
    return dashboard.dashboard_kpis(Snapshot(spark, data_dir).star(), scope)


def air_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return the one-row summary shown in the banner of the runners' page."""
    return dashboard.air_summary(Snapshot(spark, data_dir).star(), scope)


def hourly_profile(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return the concentration per local hour over the last seven days."""
    return dashboard.hourly_profile(Snapshot(spark, data_dir).star(), scope)


def hour_slots(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return the 24 hourly training slots with their air quality band, flagging the best one."""
    return dashboard.hour_slots(Snapshot(spark, data_dir).star(), scope)


def map_layer_export(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Export the map points as JSON, with colour band and heatmap weight, and read them back."""
    export_dir = new_scratch_path(spark, "exports")
    publish.export_map_layer(Snapshot(spark, data_dir).star(), scope, export_dir)
    return publish.read_map_layer(spark, export_dir)


def star_extract(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Export the last seven calendar days of facts as a denormalized table and read it back."""
    export_dir = new_scratch_path(spark, "exports")
    publish.export_extract(Snapshot(spark, data_dir).star(), scope.today, export_dir)
    return publish.read_extract(spark, scope.today, export_dir)


def kpi_history(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return the dashboard's 24-hour KPIs as of each past hour."""
    return exposure.kpi_history(Snapshot(spark, data_dir).star(), scope)


def exceedance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of outdoor measurements above the guideline per pollutant and day."""
    return exposure.exceedance_share(Snapshot(spark, data_dir).star())


def daily_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily mean per outdoor location and pollutant with the guideline."""
    return exposure.daily_limit_compliance(Snapshot(spark, data_dir).star())


def rolling_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour PM2.5 mean per outdoor location and hour."""
    return exposure.rolling_24h_means(Snapshot(spark, data_dir).star())


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which PM2.5 stayed above the guideline for at least three hours."""
    return exposure.exceedance_episodes(Snapshot(spark, data_dir).star())


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median outdoor concentrations per local hour for weekdays and weekends."""
    return exposure.weekday_weekend_profile(Snapshot(spark, data_dir).star())


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and peak concentration percentiles per outdoor location and pollutant."""
    return exposure.value_percentiles(Snapshot(spark, data_dir).star())


def weekly_zone_ranking(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Rank zones by this week's concentration, with the previous week for comparison."""
    return zones.weekly_zone_ranking(Snapshot(spark, data_dir).star(), scope)


def zone_hour_ranking(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Rank each zone's hours from least to most polluted, flagging the slots to avoid."""
    return zones.zone_hour_ranking(Snapshot(spark, data_dir).star(), scope)


def coverage_grid(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return a grid showing where sensors are active, inactive or absent."""
    return zones.coverage_grid(Snapshot(spark, data_dir).star(), scope)


def nearest_clean_point(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Find the nearest point within the guideline for each point that exceeds it."""
    return zones.nearest_clean_points(Snapshot(spark, data_dir).star(), scope)


def pollution_hotspots(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Cluster this week's polluted grid cells into hotspots to avoid."""
    return zones.pollution_hotspots(Snapshot(spark, data_dir).star(), scope)


def clean_route_recommendation(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Recommend the start hour and measured route that minimize exposure for each request."""
    snapshot = Snapshot(spark, data_dir)
    segments = snapshot.read("path_segments")
    requests = snapshot.read("route_requests")
    return routes.recommend_routes(snapshot.star(), scope, segments, requests)
