"""Queries that fit models on the star schema."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazelake.config import Scope
from hazelake.models import bias, faults, forecast, profiles, risk
from hazelake.queries.rehearsal import DASHBOARD_SCOPE
from hazelake.sources.scratch import new_scratch_path
from hazelake.sources.snapshot import Snapshot

# The last days of the snapshot are held out to evaluate the predictions.
FORECAST_START = datetime(2026, 10, 23)
RISK_BACKTEST_START = date(2026, 10, 22)


def next_hour_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual PM2.5 per outdoor location for the holdout hours."""
    star = Snapshot(spark, data_dir).star()
    return forecast.backtest(star, train_until, new_scratch_path(spark, "model"))


def next_day_exceedance_risk(
    spark: SparkSession, data_dir: str, train_until: date = RISK_BACKTEST_START
) -> DataFrame:
    """Predict the probability of exceeding the guideline per outdoor location and holdout day."""
    star = Snapshot(spark, data_dir).star()
    return risk.backtest(star, train_until, new_scratch_path(spark, "model"))


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outdoor locations into four clusters by their daily PM2.5 profile."""
    return profiles.cluster_daily_profiles(
        profiles.daily_profiles(Snapshot(spark, data_dir).star())
    )


def sensor_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's gain (multiplicative bias) relative to its zone."""
    return bias.fit_gains(bias.build_observations(Snapshot(spark, data_dir).star()))


def calibrated_location_means(
    spark: SparkSession, data_dir: str, scope: Scope = DASHBOARD_SCOPE
) -> DataFrame:
    """Return 24-hour location means, both raw and corrected for each sensor's fitted gain."""
    return bias.calibrated_map(Snapshot(spark, data_dir).star(), scope)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sensor's three-day fault probability, using host fault reports as labels."""
    snapshot = Snapshot(spark, data_dir)
    quarantine = snapshot.read("quarantined_measurements")
    reports = snapshot.read("sensor_faults")
    return faults.score_sensors(
        snapshot.star(), quarantine, new_scratch_path(spark, "model"), reports
    )
