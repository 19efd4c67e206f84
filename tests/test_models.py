"""Model tests: holdout accuracy, data leakage and, where feasible, brute-force comparisons."""

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col

from hazelake import Scope, Snapshot, schemas
from hazelake.config import DAY, HOUR
from hazelake.functions.times import timestamp_literal
from hazelake.models import bias, faults, forecast, profiles, risk
from hazelake.queries import models
from hazelake.queries.sql import statement
from tests.builders import (
    AS_OF,
    make_fact,
    make_df,
    location,
    make_star,
    values,
    write_snapshot,
)
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture
def sample(spark, data_dir) -> Snapshot:
    return Snapshot(spark, str(data_dir / "sf0.1"))


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


def test_forecast_beats_persistence_baseline(sample):
    holdout_pdf = models.next_hour_forecast(sample.spark, sample.folder).toPandas()
    mae = (
        holdout_pdf[["predicted", "previous"]]
        .sub(holdout_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted <= 0.97 * mae.previous


def test_risk_model_beats_base_rate(sample):
    train_df = risk.daily_features(sample.star()).where(
        col("local_date") < models.RISK_BACKTEST_START
    )
    base_rate = train_df.agg(avg(col("exceeded").cast("int"))).first()[0]
    holdout_pdf = models.next_day_exceedance_risk(
        sample.spark, sample.folder
    ).toPandas()
    model_brier, baseline_brier = (
        ((p - holdout_pdf.exceeded) ** 2).mean() for p in (holdout_pdf.risk, base_rate)
    )
    assert model_brier <= 0.85 * baseline_brier


def test_predictions_stay_in_range_on_edge_case_data(spark, hostile_dir):
    predictions = values(models.next_hour_forecast(spark, hostile_dir), "predicted")
    probabilities = values(models.next_day_exceedance_risk(spark, hostile_dir), "risk")
    probabilities += values(
        models.sensor_fault_scores(spark, hostile_dir), "fault_score"
    )
    assert predictions and all(0 <= prediction < math.inf for prediction in predictions)
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


@pytest.mark.parametrize("model", ["forecast", "risk"])
def test_features_do_not_leak_future_data(spark, hostile_dir, model):
    midnight_in_paris = timestamp_literal(datetime(2026, 10, 23, 22))

    def build_features(star):
        if model == "risk":
            return (
                risk.daily_features(star)
                .where("local_date <= '2026-10-24'")
                .drop("exceeded")
            )
        hourly_df = forecast.build_hourly_features(star)
        return hourly_df.where(col("hour_start") <= midnight_in_paris).drop("actual")

    star = Snapshot(spark, hostile_dir).star()
    past_facts_df = star.fact_measurement.where(col("ts_utc") < midnight_in_paris)
    past_star = star.replacing(fact_measurement=past_facts_df)
    assert_same_rows(
        build_features(past_star).collect(), build_features(star).collect()
    )


def test_forecast_falls_back_to_persistence_without_training_data(spark, model_path):
    star = make_star(
        spark,
        [make_fact(level, AS_OF + i * HOUR) for i, level in enumerate([-3, 7, 9])],
    )
    assert values(forecast.backtest(star, AS_OF, model_path), "predicted") == [0, 7]


@pytest.mark.parametrize("training_days, expected", [(0, [0.5, 0.5]), (2, [1.0])])
def test_risk_falls_back_to_base_rate_without_both_classes(
    spark, model_path, training_days, expected
):
    star = make_star(
        spark,
        [make_fact(level, AS_OF + i * DAY) for i, level in enumerate([5, 20, 15])],
    )
    predictions_df = risk.backtest(star, AS_OF.date() + training_days * DAY, model_path)
    assert values(predictions_df, "risk") == expected


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in range(4)]
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def test_clusters_converge_with_inertia_comparable_to_quartiles(sample):
    clusters_pdf = models.daily_profile_clusters(sample.spark, sample.folder).toPandas()
    points = clusters_pdf[list(profiles.DAYPART_COLUMNS)].to_numpy()
    labels = clusters_pdf.cluster.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    quartiles = points.sum(axis=1).argsort().argsort() * 4 // len(points)
    assert (nearest_labels == labels).mean() >= 0.98
    assert spread(points, labels) <= 1.05 * spread(points, quartiles)
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize("n_kinds", [1, 4])
def test_rare_profiles_get_their_own_clusters(spark, n_kinds):
    levels = [0.0] * 200 + [float(kind) for kind in range(1, n_kinds)]
    schema = schemas.struct(**dict.fromkeys(profiles.DAYPART_COLUMNS, schemas.DOUBLE))
    clustered_df = profiles.cluster_daily_profiles(
        make_df(spark, schema, [(level,) * 6 for level in levels])
    )
    assert set(values(clustered_df, "b0", "cluster")) == {
        (kind, kind) for kind in range(n_kinds)
    }


@pytest.mark.parametrize(
    "max_levels", [1000, 0], ids=["levels broadcast", "levels joined"]
)
def test_sensor_gains_match_numpy_reference(
    spark, hostile_dir, monkeypatch, max_levels
):
    monkeypatch.setattr(bias, "_MAX_BROADCAST_LEVELS", max_levels)
    observations = (
        connect_duckdb(hostile_dir).sql(statement("log_observations")).fetchall()
    )
    sensor_ids, groups, log_values = zip(*observations)
    unique_ids, sensor_idx, sensor_counts = np.unique(
        sensor_ids, return_inverse=True, return_counts=True
    )
    _, group_idx, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    biases = np.zeros(len(unique_ids))
    for _ in range(10):
        levels = np.bincount(group_idx, log_values - biases[sensor_idx]) / group_sizes
        biases = np.bincount(sensor_idx, log_values - levels[group_idx]) / (
            sensor_counts + 1
        )
    expected = zip(unique_ids.tolist(), sensor_counts.tolist(), np.exp(biases).tolist())
    assert_same_rows(models.sensor_bias_fit(spark, hostile_dir).collect(), expected)


def test_calibrated_map_corrects_injected_gain(spark):
    gains = {1: 0.5, 2: 1, 3: 2}
    facts = [
        make_fact((1 + 9 + i % 5) * gain - 1, AS_OF - 2 * i * DAY, location_id)
        for location_id, gain in gains.items()
        for i in range(100)
    ]
    star = make_star(
        spark,
        facts,
        [location(location_id, f"48.8{location_id}") for location_id in gains],
    )
    map_pdf = bias.calibrated_map(star, Scope(AS_OF)).orderBy("latitude").toPandas()
    assert list(map_pdf.pm25) == [4, 9, 19]
    assert list(map_pdf.calibrated_pm25) == [8.9, 9, 9.1]


def test_stuck_drifting_and_failing_sensors_get_highest_fault_scores(spark, model_path):
    rng = Random(0)
    stuck = 1
    drifted = 2
    drifting = 3
    offline = 4
    failing = 5

    def simulate_value(sensor_id: int, day: float) -> float:
        # Sensor 2 exceeds twice the true value early on. Sensor 3 drifts but stays below that.
        growth_per_day = {drifted: 0.1, drifting: 0.04}.get(sensor_id, 0)
        value = rng.uniform(18, 22) * math.exp(growth_per_day * day)
        return 20 if sensor_id == stuck and day >= 7 else value

    def is_reporting(sensor_id: int, day: float) -> bool:
        # The reporting rate drops to zero over four days. Sensor 4 ends up fully offline,
        # while sensor 5 is still partway through its decline.
        return (
            rng.random()
            < ({offline: 8, failing: 15}.get(sensor_id, math.inf) - day) / 4
        )

    facts = [
        make_fact(simulate_value(sensor_id, hour / 24), AS_OF + hour * HOUR, sensor_id)
        for sensor_id in range(1, 15)
        for hour in range(14 * 24)
        if is_reporting(sensor_id, hour / 24)
    ]
    empty_quarantine_df = make_df(spark, schemas.QUARANTINED_MEASUREMENT, [])
    scores_df = faults.score_sensors(
        make_star(spark, facts), empty_quarantine_df, model_path
    )
    ranking = [
        sensor_id for _, sensor_id in values(scores_df, "fault_score", "sensor_id")
    ]
    assert set(ranking[-5:]) == {stuck, drifted, drifting, offline, failing}


def test_fault_scores_beat_rule_baseline_on_holdout(sample, model_path, scratch):
    symptoms_df = faults.compute_daily_symptoms(
        sample.star(), sample.read("quarantined_measurements")
    )
    features_df = faults.build_daily_features(symptoms_df, sample.read("sensor_faults"))
    rule_score = faults.is_faulty_by_rule().cast("double")
    split_date = date(2026, 10, 21)
    week_window = (
        Window.partitionBy("sensor_id").orderBy("local_date").rowsBetween(-6, 0)
    )
    features_df = scratch.stage(
        features_df.withColumn(
            "by_rule", rule_score + avg(rule_score).over(week_window)
        )
    )
    label_known_at_split = col("local_date") < split_date - faults.HORIZON_DAYS * DAY
    faults.train(features_df.where(label_known_at_split), model_path)
    holdout_df = features_df.where(col("local_date") >= split_date).dropna(
        subset=["fails_soon"]
    )
    scored_df = faults.predict(holdout_df, model_path).join(
        holdout_df, ["sensor_id", "local_date"]
    )

    def compute_roc_auc(column: str) -> float:
        scores, labels = np.array(values(scored_df, column, "fails_soon")).T
        return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2

    assert compute_roc_auc("fault_score") > max(0.75, compute_roc_auc("by_rule") + 0.03)


@pytest.mark.parametrize(
    "query",
    [
        models.next_hour_forecast,
        models.next_day_exceedance_risk,
        models.daily_profile_clusters,
        models.sensor_bias_fit,
        models.calibrated_location_means,
        models.sensor_fault_scores,
    ],
)
def test_empty_snapshot_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_snapshot(tmp_path)).collect() == []
