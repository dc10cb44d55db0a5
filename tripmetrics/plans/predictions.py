"""Queries that train models on a dataset's earlier trips and evaluate them on its later trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.models import demand, duration, tariff, tips, unusual
from tripmetrics.operators.periods import filter_by_pickup_time
from tripmetrics.plans.inputs import read_trips_or_totals
from tripmetrics.schemas import TRIPS
from tripmetrics.session import new_temp_path
from tripmetrics.sources.dataset import read_table

# Start of the holdout period. Trips on or after this date are excluded from training.
HELD_OUT_FROM = date(2024, 1, 1)
FORECAST_FROM = date(2024, 1, 25)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective tariff: base fare, per-mile rate and per-minute rate."""
    return tariff.fit_monthly_tariffs(read_table(spark, data_dir, TRIPS))


def duration_model(
    spark: SparkSession, data_dir: str, first_day: date = HELD_OUT_FROM
) -> DataFrame:
    """Return actual and predicted durations in minutes for trips on or after ``first_day``."""
    trips = read_table(spark, data_dir, TRIPS)
    model_path = new_temp_path(spark, "duration-model")
    duration.train_duration_model(
        filter_by_pickup_time(trips, end=first_day), model_path
    )
    holdout_trips = duration.filter_valid_duration_trips(
        filter_by_pickup_time(trips, first_day)
    )
    return duration.predict_durations(holdout_trips, model_path).select(
        "trip_id",
        F.col("trip_duration_minutes").alias("actual_minutes"),
        "predicted_minutes",
    )


def tip_model(
    spark: SparkSession, data_dir: str, first_day: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the tip-target label and predicted probability for card trips on or after ``first_day``."""
    trips = read_table(spark, data_dir, TRIPS)
    model_path = new_temp_path(spark, "tip-model")
    tips.train_tip_model(filter_by_pickup_time(trips, end=first_day), model_path)
    holdout_trips = tips.label_card_trips(filter_by_pickup_time(trips, first_day))
    return tips.predict_tips(holdout_trips, model_path).select(
        "trip_id", "reached", "probability"
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_FROM,
    from_totals: bool = False,
) -> DataFrame:
    """Return actual and forecast pickups by zone and hour for the week starting on ``first_day``."""
    return demand.backtest_demand(
        read_trips_or_totals(spark, data_dir, from_totals), first_day
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Group pickup zones into four clusters by their intraday demand profile."""
    return demand.cluster_zones(read_trips_or_totals(spark, data_dir, from_totals))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score against its peer baseline and report which metrics deviate."""
    trips = read_table(spark, data_dir, TRIPS)
    trip_columns = (
        "trip_id",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "total_amount",
    )
    scored = unusual.score_trips(trips, unusual.fit_peer_baselines(trips))
    return scored.select(
        *trip_columns, *(name for name in scored.columns if name not in trips.columns)
    )
