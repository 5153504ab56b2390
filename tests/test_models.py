"""Test iterative models against Python reference implementations and ML models on holdout data."""

import math
import random
from datetime import datetime, time, timedelta
from statistics import fmean, median, mode

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import (
    NAN,
    timestamp_at,
    make_fact_df,
    generate_realistic_tables,
    sample,
    write_tables,
)
from voltmere.models import anomalies, forecast, habits, queries, temperature
from voltmere.models.calibration import compute_calibration
from voltmere.schema import CHARGERS
from voltmere.sources.tables import read_devices, read_samples

CUTOFF = datetime.combine(queries.HOLDOUT_START, time())


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), **generate_realistic_tables())


def read_raw_rows(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/samples_raw.parquet").to_pylist()


def area_under_roc(scored_df) -> float:
    pdf = scored_df.toPandas()
    ranks = pdf["probability"].rank()
    n_pos = pdf["ran_low"].sum()
    return (ranks[pdf["ran_low"]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(pdf) - n_pos)
    )


def test_low_battery_risk(spark, odd, odd_dir):
    expected = brute_force.compute_low_battery_risks(odd["samples_raw"], odd["devices"])
    assert any(0 < risk < 1 for *_, risk in expected)
    assert_same_rows(
        queries.low_battery_risk_by_level(spark, odd_dir).collect(), expected
    )


def test_drain_effects(spark, odd, odd_dir):
    expected = brute_force.drain_effects(odd["samples_raw"], odd["devices"])
    assert len(expected) > 3
    assert_same_rows(
        queries.drain_effects_model_and_os(spark, odd_dir).collect(), expected
    )


def test_temperature_baselines(spark, odd, odd_dir):
    expected = brute_force.compute_sigma_clipped_baselines(
        odd["samples_raw"], odd["devices"]
    )
    assert any(hot and cold for *_, hot, cold in expected)
    assert_same_rows(
        queries.clipped_temperature_baseline(spark, odd_dir).collect(), expected
    )


def test_sigma_clipping_stops_at_max_iterations(spark, odd, odd_dir):
    samples = read_samples(spark, odd_dir)
    devices = read_devices(spark, odd_dir)
    baselines = temperature.compute_clipped_baselines(samples, devices, 1.5, 3)
    expected = brute_force.compute_sigma_clipped_baselines(
        odd["samples_raw"], odd["devices"], 1.5, 3
    )
    assert_same_rows(baselines.collect(), expected)


def test_predicts_drain_for_every_holdout_step_on_dirty_data(spark, odd, odd_dir):
    predictions = queries.learn_battery_drain(spark, odd_dir).collect()
    expected = [
        (a["id"], a["device_id"], hours, float(a["battery_level"] - b["battery_level"]))
        for a, b, hours in brute_force.drain_steps(odd["samples_raw"])
        if a["timestamp"] >= CUTOFF
    ]
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(math.isfinite(row.predicted_drop) for row in predictions)


@pytest.mark.parametrize(("folder", "bar"), [("fleet_dir", 0.2), ("medium_dir", 0.6)])
def test_drain_model_beats_mean_rate_baseline(spark, request, folder, bar):
    data_dir = request.getfixturevalue(folder)
    steps = brute_force.drain_steps(read_raw_rows(data_dir))
    train_steps = [(a, b, hours) for a, b, hours in steps if b["timestamp"] < CUTOFF]
    total_drop = sum(a["battery_level"] - b["battery_level"] for a, b, _ in train_steps)
    mean_rate = total_drop / sum(hours for *_, hours in train_steps)
    predictions = queries.learn_battery_drain(spark, data_dir).collect()
    error = sum((row.actual_drop - row.predicted_drop) ** 2 for row in predictions)
    assert error < bar * sum(
        (row.actual_drop - mean_rate * row.hours) ** 2 for row in predictions
    )


def test_scores_every_daytime_holdout_sample_on_dirty_data(spark, odd, odd_dir):
    predictions = queries.learn_low_battery_before_evening(spark, odd_dir).collect()
    expected = [
        (row["id"], row["device_id"], ran_low)
        for row, ran_low in brute_force.iter_evening_outcomes(odd["samples_raw"])
        if row["timestamp"] >= CUTOFF
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


@pytest.mark.parametrize(("folder", "bar"), [("fleet_dir", 0.85), ("medium_dir", 0.65)])
def test_low_battery_classifier_exceeds_auc_threshold(spark, request, folder, bar):
    scored_df = queries.learn_low_battery_before_evening(
        spark, request.getfixturevalue(folder)
    )
    assert area_under_roc(scored_df) > bar


def test_calibration_reports_rates_precision_and_recall_per_bin(spark):
    rows = [
        (0.0, False),
        (0.2, True),
        (0.1, None),
        (0.75, False),
        (1.0, True),
        (1.0, True),
    ]
    scored_df = spark.createDataFrame(rows, "probability double, ran_low boolean")
    expected = [
        (0.0, 3, 1, 0.1, 1 / 3, 0.5, 1.0),
        (0.75, 3, 2, 2.75 / 3, 2 / 3, 2 / 3, 2 / 3),
    ]
    assert_same_rows(
        compute_calibration(scored_df, "ran_low", bands=4).collect(), expected
    )


def test_low_battery_probabilities_are_calibrated(spark, fleet_dir):
    bins = queries.low_battery_calibration(spark, fleet_dir).collect()
    errors = [abs(row.predicted_rate - row.observed_rate) for row in bins]
    assert fmean(errors, weights=[row.cases for row in bins]) < 0.1


def test_predicts_time_to_full_for_every_holdout_charge_on_dirty_data(
    spark, odd, odd_dir
):
    predictions = queries.learn_time_to_full(spark, odd_dir).collect()
    expected = [
        (row["id"], row["device_id"], minutes)
        for row, minutes in brute_force.iter_minutes_to_full(odd["samples_raw"])
        if row["timestamp"] >= CUTOFF
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert predictions and all(0 <= row.predicted_minutes <= 360 for row in predictions)


@pytest.mark.parametrize(("folder", "bar"), [("fleet_dir", 0.25), ("medium_dir", 0.75)])
def test_time_to_full_model_beats_median_baseline(spark, request, folder, bar):
    data_dir = request.getfixturevalue(folder)
    charges = brute_force.iter_minutes_to_full(read_raw_rows(data_dir))
    median_minutes = median(
        minutes for row, minutes in charges if row["timestamp"] < CUTOFF
    )
    predictions = queries.learn_time_to_full(spark, data_dir).collect()
    error = sum(abs(row.actual_minutes - row.predicted_minutes) for row in predictions)
    assert error < bar * sum(
        abs(row.actual_minutes - median_minutes) for row in predictions
    )


def test_imputes_charger_for_unlabelled_and_holdout_samples_on_dirty_data(
    spark, odd, odd_dir
):
    imputed = queries.impute_missing_charger(spark, odd_dir).collect()
    expected = [
        (row["id"], row["charger"])
        for row in brute_force.distinct(odd["samples_raw"])
        if row["charger"] not in CHARGERS or row["timestamp"] >= CUTOFF
    ]
    assert_same_rows([row[:2] for row in imputed], expected)
    assert {row.predicted_charger for row in imputed} <= set(CHARGERS)


def test_voltage_distinguishes_charger_types(spark, fleet_dir):
    imputed_df = queries.impute_missing_charger(spark, fleet_dir).where(
        "charger != 'unplugged'"
    )
    assert (
        fmean(row.charger == row.predicted_charger for row in imputed_df.collect())
        > 0.9
    )


def test_charger_imputation_beats_per_state_mode_baseline(spark, medium_dir):
    labelled = (
        r
        for r in brute_force.distinct(read_raw_rows(medium_dir))
        if r["charger"] in CHARGERS
    )
    baseline_errors = 0
    for rows in brute_force.group_by(
        labelled, lambda row: row["battery_state"]
    ).values():
        baseline = mode(
            [row["charger"] for row in rows if row["timestamp"] < CUTOFF]
            or ["unplugged"]
        )
        baseline_errors += sum(
            row["charger"] != baseline for row in rows if row["timestamp"] >= CUTOFF
        )
    imputed = queries.impute_missing_charger(spark, medium_dir).collect()
    errors = sum(
        row.charger != row.predicted_charger
        for row in imputed
        if row.charger in CHARGERS
    )
    assert errors <= 0.9 * baseline_errors


def test_injected_faults_rank_highest_with_expected_symptoms(spark, fleet_dir):
    top_anomalies = (
        queries.score_battery_anomalies(spark, fleet_dir).where("rank <= 3").collect()
    )
    symptoms = {row.device_id: row.symptom for row in top_anomalies if row.suspect}
    assert symptoms == {0: "runs_hot", 1: "low_voltage", 2: "drains_fast"}


def test_detects_fault_from_few_plugged_in_readings(spark, fleet_dir):
    overheated = [
        sample(-n, device_id=99, charger="ac", temperature=48.0) for n in range(1, 4)
    ]
    samples = read_samples(spark, fleet_dir).unionByName(
        make_fact_df(spark, overheated)
    )
    scored_df = anomalies.score_batteries(samples, read_devices(spark, fleet_dir))
    result_df = scored_df.where("device_id = 99").select(
        "suspect", "symptom", "drain_readings"
    )
    assert result_df.collect() == [(True, "runs_hot", 0)]


def test_each_device_gets_one_finite_anomaly_score_on_dirty_data(spark, odd, odd_dir):
    scores = queries.score_battery_anomalies(spark, odd_dir).collect()
    expected_ids = {
        row["device_id"] for row in brute_force.drop_null_keys(odd["samples_raw"])
    }
    assert sorted(row.device_id for row in scores) == sorted(expected_ids)
    assert all(math.isfinite(row.anomaly_score) for row in scores)


def test_four_usage_patterns_form_four_clusters(spark):
    rng = random.Random(3)
    rows = [sample(-1, device_id=999), sample(-2, device_id=None)]
    for device_id in range(100):
        screen_prob = (0.1, 0.9)[device_id % 2]
        wifi_prob = (0.1, 0.9)[device_id // 2 % 2]
        for _ in range(40):
            usage = {
                "screen_on": rng.random() < screen_prob or None,
                "network_type": "WiFi" if rng.random() < wifi_prob else "wifi",
            }
            rows.append(
                sample(len(rows), device_id=device_id, battery_level=NAN, **usage)
            )
    assignments = habits.cluster_habits(make_fact_df(spark, rows)).collect()
    assert len(assignments) == 100
    pairs = {(row.device_id % 4, row.cluster_id) for row in assignments}
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_devices_are_assigned_to_nearest_centroid(spark, medium_dir):
    pdf = queries.cluster_device_habits(spark, medium_dir).drop("device_id").toPandas()
    centroids = pdf.groupby("cluster_id").mean().to_numpy()
    labels = pdf.pop("cluster_id").to_numpy()
    points = pdf.to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        np.choose(labels, distances.T).sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_forecast_follows_trend_without_data_leakage(spark):
    start = timestamp_at().date()
    history = [
        sample(n, timestamp=timestamp_at(days=-n), battery_level=60 - n / 2)
        for n in range(1, 41)
    ]
    ignored = [
        sample(50, timestamp=timestamp_at(days=-1), battery_level=NAN),
        sample(51, battery_state=""),
    ]

    def run_forecast(start_level: float) -> list:
        rows = [*history, *ignored, sample(0, battery_level=start_level)]
        return sorted(
            forecast.forecast_levels(make_fact_df(spark, rows), start).collect()
        )

    low, high = run_forecast(1.0), run_forecast(99.0)
    assert [row.date for row in low] == [start + timedelta(days) for days in range(7)]
    assert [row[2:4] for row in low] == [(1, 1.0)] + [(0, None)] * 6
    assert [row.forecast_level for row in low] == pytest.approx(
        [r.forecast_level for r in high]
    )
    levels = [row.forecast_level for row in low]
    assert levels == sorted(set(levels))
    assert levels == pytest.approx([60 + day / 2 for day in range(7)], abs=1)


def test_forecast_error_is_within_tolerance_of_mean_baseline(spark, medium_dir):
    train_df = read_samples(spark, medium_dir).where(
        F.col("date") < queries.FORECAST_START
    )
    valid_df = train_df.where("battery_level BETWEEN 0 AND 100")
    means = dict(valid_df.groupBy("battery_state").avg("battery_level").collect())
    forecasts = (
        queries.forecast_daily_level(spark, medium_dir).where("records > 0").collect()
    )
    excess_errors = [
        abs(row.forecast_level - row.actual_level)
        - abs(means[row.battery_state] - row.actual_level)
        for row in forecasts
    ]
    assert fmean(excess_errors, [row.records for row in forecasts]) <= 1


@pytest.mark.parametrize(
    "query",
    [
        queries.learn_battery_drain,
        queries.learn_low_battery_before_evening,
        queries.learn_time_to_full,
        queries.impute_missing_charger,
        queries.cluster_device_habits,
        queries.score_battery_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
