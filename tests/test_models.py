"""Tests for model accuracy on held-out trips and for the absence of data leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.rows import at, trip, make_trips_df
from tripmetrics.models import demand, duration, tariff, tips, unusual
from tripmetrics.operators.periods import filter_by_pickup_time
from tripmetrics.plans import predictions
from tripmetrics.plans.predictions import FORECAST_FROM, HELD_OUT_FROM
from tripmetrics.schemas import TRIPS
from tripmetrics.sources.dataset import read_table

OUT_OF_DISTRIBUTION_TRIPS = [
    trip(pickup_location_id=None, dropoff_location_id=None, trip_distance=None),
    trip(
        pickup_location_id=5_000_000_400,
        dropoff_location_id=-4,
        vendor_id=15,
        trip_distance=99_999_999,
    ),
    trip(fare_amount=99_999_999, trip_distance=0.01),
]


@pytest.fixture
def trips(spark, sample_dir) -> DataFrame:
    return read_table(spark, sample_dir, TRIPS)


def with_copies(trips_df: DataFrame, row: dict) -> DataFrame:
    """Skew the data by appending copies of one trip so that they make up a third of the result."""
    copies_df = make_trips_df(trips_df.sparkSession, [row])
    return trips_df.union(
        copies_df.withColumn(
            "trip_id", F.explode(F.sequence(F.lit(-trips_df.count() // 2), F.lit(-1)))
        )
    )


def assert_tips_are_predicted_well(scored_df: DataFrame) -> None:
    scores_pdf = pd.DataFrame(
        collect_sorted_rows(scored_df, "reached", "probability"),
        columns=["reached", "probability"],
    )
    positives = scores_pdf.reached.sum()
    negatives = (~scores_pdf.reached).sum()
    auc = (
        scores_pdf.probability.rank()[scores_pdf.reached].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.72
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.reached.mean(), abs=0.02
    )


def test_tariffs_match_least_squares_fit(spark, data_dir):
    monthly_samples = fetch_sql_rows(
        data_dir,
        """SELECT strftime(pickup_datetime, '%Y-%m'), list([1, trip_distance, trip_duration_minutes, fare_amount])
           FROM trips
           WHERE fare_amount > 0 AND trip_distance BETWEEN 0.01 AND 100 AND trip_duration_minutes BETWEEN 1 AND 300
           GROUP BY ALL ORDER BY 1""",
    )
    for fitted, (month, rows) in zip(
        collect_sorted_rows(predictions.fare_model(spark, data_dir)),
        monthly_samples,
        strict=True,
    ):
        features = np.array(rows, float)[:, :3]
        fares = np.array(rows, float)[:, 3]
        coefficients, _, rank, _ = np.linalg.lstsq(features, fares)
        expected = [
            *coefficients,
            np.sqrt(np.mean((features @ coefficients - fares) ** 2)),
        ]
        assert fitted[:2] == (month, len(rows))
        assert list(fitted[2:]) == (
            pytest.approx(expected, rel=1e-7, abs=1e-7) if rank == 3 else [None] * 4
        )


def test_tariff_is_null_when_features_are_rank_deficient(spark):
    trips_by_day = {
        "2024-01-10": [(1, 5), (2, 7), (4, 30)],
        "2024-02-10": [(0.1, 3), (0.2, 6), (0.7, 21)],
        "2024-03-10": [(1.1, 5), (1.1, 6), (1.1, 9)],
        "2024-04-10": [(1, 5)],
    }
    rows = [
        trip(
            day,
            minutes,
            trip_distance=miles,
            fare_amount=round(3 + 2 * miles + minutes / 2, 2),
        )
        for day in trips_by_day
        for miles, minutes in trips_by_day[day]
    ]
    january_fit, *other_fits = (
        row[2:]
        for row in collect_sorted_rows(
            tariff.fit_monthly_tariffs(make_trips_df(spark, rows))
        )
    )
    assert january_fit == pytest.approx((3, 2, 0.5, 0))
    assert other_fits == [(None,) * 4] * 3


def test_duration_model_halves_mae_of_median_baseline(spark, sample_dir, trips):
    median = (
        duration.filter_valid_duration_trips(
            filter_by_pickup_time(trips, end=HELD_OUT_FROM)
        )
        .agg(F.median("trip_duration_minutes"))
        .first()[0]
    )
    scored_df = predictions.duration_model(spark, sample_dir)
    actual, predicted = np.array(
        collect_sorted_rows(scored_df, "actual_minutes", "predicted_minutes")
    ).T
    assert (
        len(actual)
        == duration.filter_valid_duration_trips(
            filter_by_pickup_time(trips, HELD_OUT_FROM)
        ).count()
    )
    assert np.abs(actual - predicted).mean() <= np.abs(actual - median).mean() / 2


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    assert_tips_are_predicted_well(predictions.tip_model(spark, sample_dir))


def test_tip_model_is_robust_to_duplicate_training_rows(trips, tmp_path):
    model_path = str(tmp_path / "model")
    high_tip_trip = trip("2023-10-10 18:00", vendor_id=2, tip_amount=9)
    tips.train_tip_model(
        with_copies(filter_by_pickup_time(trips, end=HELD_OUT_FROM), high_tip_trip),
        model_path,
    )
    assert_tips_are_predicted_well(
        tips.predict_tips(
            tips.label_card_trips(filter_by_pickup_time(trips, HELD_OUT_FROM)),
            model_path,
        )
    )


def test_tip_model_weights_skewed_zone_hour_by_its_trip_share(trips, tmp_path):
    model_path = str(tmp_path / "model")
    train_df, test_df = (
        with_copies(
            tips.label_card_trips(split_df).drop("reached"),
            trip(pickup, vendor_id=2, tip_amount=9),
        )
        for split_df, pickup in (
            (filter_by_pickup_time(trips, end=HELD_OUT_FROM), "2023-10-10 03:00"),
            (filter_by_pickup_time(trips, HELD_OUT_FROM), "2024-01-10 03:00"),
        )
    )
    tips.train_tip_model(train_df, model_path)
    assert_tips_are_predicted_well(
        tips.predict_tips(tips.label_card_trips(test_df), model_path)
    )


@pytest.mark.parametrize("zones", [1, 2500])
def test_tip_model_learns_per_vendor_effects_regardless_of_zone_cardinality(
    spark, tmp_path, zones
):
    vendor_tips = [
        {"vendor_id": 1, "tip_amount": 0},
        {"vendor_id": 17, "tip_amount": 5},
    ]
    rows = [
        trip(pickup_location_id=n % zones, **overrides)
        for n in range(2500)
        for overrides in vendor_tips
    ]
    tips.train_tip_model(make_trips_df(spark, rows), str(tmp_path / "model"))
    scored_df = tips.predict_tips(
        make_trips_df(spark, rows[:2]), str(tmp_path / "model")
    )
    assert dict(
        collect_sorted_rows(scored_df, "vendor_id", "probability")
    ) == pytest.approx({1: 0, 17: 1}, abs=0.03)


@pytest.mark.parametrize(
    ("train", "predict", "limits"),
    [
        (duration.train_duration_model, duration.predict_durations, (1, 300)),
        (tips.train_tip_model, tips.predict_tips, (0, 1)),
    ],
)
def test_saved_model_scores_within_bounds_without_target_leakage(
    spark, tmp_path, train, predict, limits
):
    model_path = str(tmp_path / "model")
    train(
        make_trips_df(spark, [trip(), trip(), trip(minutes=30, trip_distance=9)]),
        model_path,
    )
    same_feature_trips = [trip(), trip(minutes=200, tip_amount=0, total_amount=10)]
    scores = [
        row[-1]
        for row in predict(
            make_trips_df(spark, same_feature_trips + OUT_OF_DISTRIBUTION_TRIPS),
            model_path,
        ).collect()
    ]
    assert scores[0] == scores[1]
    assert all(limits[0] <= score <= limits[1] for score in scores)


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir):
    hourly_counts = fetch_sql_rows(
        sample_dir,
        "SELECT pickup_location_id, date_trunc('hour', pickup_datetime), count(*) FROM trips GROUP BY ALL",
    )
    pickups = defaultdict(
        int, {(zone_id, hour): count for zone_id, hour, count in hourly_counts}
    )
    training_zone_ids = {
        zone_id for zone_id, hour in pickups if hour.date() < FORECAST_FROM
    } - {None}
    forecast = collect_sorted_rows(predictions.zone_demand_forecast(spark, sample_dir))

    assert (
        len({row[:2] for row in forecast})
        == len(forecast)
        == 168 * len(training_zone_ids)
    )
    assert all(
        actual == pickups[zone_id, hour] and predicted >= 0
        for zone_id, hour, actual, predicted in forecast
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    naive_squared_error = sum(
        (actual - pickups[zone_id, hour - timedelta(7)]) ** 2
        for zone_id, hour, actual, _ in forecast
    )
    assert squared_error <= 0.9 * naive_squared_error


def test_forecast_extends_constant_pattern_and_ignores_trips_after_cutoff(spark):
    history = [
        trip(at("2024-01-01 08:15") + timedelta(days=n))
        for n in range(21)
        for _ in range(3)
    ]
    future_trips = [
        trip("2024-01-22 00:00"),
        trip("2024-01-23 08:00", pickup_location_id=5),
    ]
    forecast_df = demand.forecast_demand(
        make_trips_df(spark, history + future_trips), date(2024, 1, 22)
    )
    hours = [at("2024-01-22") + timedelta(hours=n) for n in range(168)]
    assert_same_rows(
        collect_sorted_rows(forecast_df),
        [(1, hour, 3.0 if hour.hour == 8 else 0.0) for hour in hours],
    )


def test_forecast_preserves_weekly_peak_magnitude(spark):
    nights = [at("2024-01-01 23:00") + timedelta(days=n) for n in range(28)]
    history = [
        trip(night)
        for night in nights
        for _ in range(400 if night.weekday() == 5 else 2)
    ]
    forecast_df = demand.forecast_demand(
        make_trips_df(spark, history), date(2024, 1, 29)
    ).where("forecast_trips > 0")
    assert [
        predicted for *_, predicted in collect_sorted_rows(forecast_df)
    ] == pytest.approx([2, 2, 2, 2, 2, 400, 2])


def test_forecast_is_robust_to_single_hour_spike(trips):
    spike_trip = trip(
        "2024-01-04 18:00",
        pickup_location_id=trips.agg(F.mode("pickup_location_id")).first()[0],
    )
    baseline_forecast, spike_forecast = (
        np.array(
            [
                row[-1]
                for row in collect_sorted_rows(
                    demand.forecast_demand(history_df, FORECAST_FROM)
                )
            ]
        )
        for history_df in (trips, with_copies(trips, spike_trip))
    )
    assert np.abs(spike_forecast - baseline_forecast).max() < 2


def test_zone_clusters_are_compact_converged_and_deterministic(
    spark, sample_dir, trips
):
    zone_hours = fetch_sql_rows(
        sample_dir,
        """SELECT pickup_location_id AS id, list(hour(pickup_datetime)) FROM trips
           WHERE id NOTNULL GROUP BY id HAVING count(*) > 50 ORDER BY id""",
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zone_hours]
    )
    cluster_rows = collect_sorted_rows(
        predictions.zone_demand_clusters(spark, sample_dir)
    )
    zone_ids, _, peak_hours, cluster_ids, centroid_distances = map(
        np.array, zip(*cluster_rows, strict=True)
    )

    assert zone_ids.tolist() == [zone_id for zone_id, _ in zone_hours]
    assert peak_hours.tolist() == profiles.argmax(axis=1).tolist()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert centroid_distances == pytest.approx(
        np.linalg.norm(profiles - centroids[cluster_ids], axis=1)
    )
    assert centroid_distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )
    assert (centroid_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2
    assert_same_rows(
        collect_sorted_rows(demand.cluster_zones(trips.repartition(7))), cluster_rows
    )


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_one_cluster_per_demand_profile_despite_imbalance(spark, rhythms):
    hours = [0] * 30 + list(range(rhythms))
    rows = [
        trip(f"2024-01-10 0{hour}:00", pickup_location_id=zone_id)
        for zone_id, hour in enumerate(hours)
    ]
    clusters_df = demand.cluster_zones(make_trips_df(spark, rows), more_than=0)
    assert set(collect_sorted_rows(clusters_df, "peak_hour", "cluster_id")) == {
        (hour, hour) for hour in range(rhythms)
    }


def test_anomaly_score_changes_smoothly_with_peer_count(spark):
    rare_route_trips = [
        trip(pickup_location_id=peer_count, trip_distance=30)
        for peer_count in (19, 20)
        for _ in range(peer_count)
    ]
    history_df = make_trips_df(spark, [trip() for _ in range(500)] + rare_route_trips)
    scored_df = unusual.score_trips(history_df, unusual.fit_peer_baselines(history_df))
    z_scores = dict(collect_sorted_rows(scored_df, "pickup_location_id", "distance_z"))
    assert z_scores[19] > z_scores[20] > 0.9 * z_scores[19]


def test_zero_distance_trips_are_flagged_despite_being_common(spark, sample_dir):
    zero_distance_df = predictions.unusual_trip_scores(spark, sample_dir).where(
        "trip_distance = 0"
    )
    assert zero_distance_df.selectExpr("avg(int(is_unusual))").first()[0] >= 0.9
