"""Queries for the six summary tables. Each builds its table in a scratch store and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics import schemas
from tripmetrics.jobs.refresh import rebuild_summary
from tripmetrics.operators.summaries import SUMMARIES
from tripmetrics.plans.sql_parts import (
    DAY,
    DAY_NAME,
    HOUR,
    TRIPS_WITH_PAYMENT_NAME,
    REVENUE,
    TRIPS_WITH_ROUTE_NAMES,
    YEAR_MONTH,
    count_where,
    mean,
    ratio,
    ratio_of_means,
    tip_percentage,
)
from tripmetrics.sources.dataset import read_tables
from tripmetrics.sources.store import Store

_TYPICAL_TRIP = f"""
    {mean("trip_distance")} AS avg_distance, {mean("trip_duration_minutes")} AS avg_duration_minutes,
    {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip"""
_DAYS = f"count(DISTINCT {DAY})::INT"


def daily_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup date and pickup location ID."""
    return _build_summary(spark, data_dir, schemas.DAILY_ZONE_METRICS)


DAILY_ZONE_METRICS_SQL = f"""
    SELECT {DAY} AS trip_date, pickup_location_id, zone AS zone_name, borough, count(*) AS total_trips,
           {_DAYS} AS days_active, {_TYPICAL_TRIP}, {REVENUE} AS total_revenue,
           {mean("total_amount")} AS revenue_per_trip, {mean("passenger_count")} AS avg_passengers,
           max(fare_amount) AS max_fare, min(fare_amount) AS min_fare,
           {count_where("payment_type = 1")} AS credit_card_trips, {count_where("payment_type = 2")} AS cash_trips
    FROM trips LEFT JOIN zones ON location_id = pickup_location_id GROUP BY ALL
"""


def hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup date and hour."""
    return _build_summary(spark, data_dir, schemas.HOURLY_TRENDS)


HOURLY_TRENDS_SQL = f"""
    SELECT {DAY} AS trip_date, {HOUR} AS trip_hour, {DAY_NAME} AS day_name,
           dayofweek(pickup_datetime)::INT + 1 AS day_of_week, count(*) AS trip_volume, {_TYPICAL_TRIP},
           {REVENUE} AS total_revenue, {mean("passenger_count")} AS avg_passengers,
           count(DISTINCT pickup_location_id)::INT AS unique_zones, {tip_percentage(10)} AS avg_tip_percentage
    FROM trips GROUP BY ALL
"""


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup date and payment type name."""
    return _build_summary(spark, data_dir, schemas.PAYMENT_ANALYSIS)


PAYMENT_ANALYSIS_SQL = f"""
    SELECT {DAY} AS trip_date, payment_type_name, count(*) AS transaction_count,
           {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip,
           {tip_percentage(10)} AS tip_percentage, {REVENUE} AS total_revenue,
           {mean("total_amount")} AS avg_total_amount, max(tip_amount) AS max_tip, min(tip_amount) AS min_tip
    FROM {TRIPS_WITH_PAYMENT_NAME} GROUP BY ALL
"""


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup and dropoff zone name."""
    return _build_summary(spark, data_dir, schemas.ROUTE_EFFICIENCY)


ROUTE_EFFICIENCY_SQL = f"""
    SELECT pickup_zone, dropoff_zone, min(pickup_borough) AS pickup_borough,
           min(dropoff_borough) AS dropoff_borough, count(*) AS route_frequency, {_TYPICAL_TRIP},
           {ratio_of_means("fare_amount", "trip_duration_minutes", scale=4)} AS revenue_per_minute,
           {REVENUE} AS total_route_revenue, {_DAYS} AS days_active
    FROM {TRIPS_WITH_ROUTE_NAMES} GROUP BY ALL
"""


def zone_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips across all dates by pickup location ID."""
    return _build_summary(spark, data_dir, schemas.ZONE_HEATMAP)


ZONE_HEATMAP_SQL = f"""
    SELECT pickup_location_id AS location_id, zone, borough, count(*) AS total_trips,
           {mean("fare_amount")} AS avg_fare, {REVENUE} AS total_revenue, {mean("tip_amount")} AS avg_tip,
           {_DAYS} AS days_active, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
    FROM trips LEFT JOIN zones ON zones.location_id = pickup_location_id GROUP BY ALL
"""


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup month."""
    return _build_summary(spark, data_dir, schemas.MONTHLY_METRICS)


MONTHLY_METRICS_SQL = f"""
    SELECT year(pickup_datetime)::INT AS year, month(pickup_datetime)::INT AS month, {YEAR_MONTH} AS year_month,
           count(*) AS trip_volume, {_DAYS} AS days_in_month, {mean("trip_distance")} AS avg_distance,
           {mean("trip_duration_minutes")} AS avg_duration, {REVENUE} AS total_revenue,
           {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip,
           {mean("passenger_count")} AS avg_passengers,
           {ratio("100 * " + count_where("payment_type = 1"), "count(*)", scale=0)}::BIGINT AS credit_card_pct,
           {ratio("100 * " + count_where("payment_type = 2"), "count(*)", scale=0)}::BIGINT AS cash_pct
    FROM trips GROUP BY ALL
"""


def _build_summary(
    spark: SparkSession, data_dir: str, table: schemas.Table
) -> DataFrame:
    store = Store.scratch(spark, table.name)
    rebuild_summary(
        store,
        table,
        *read_tables(spark, data_dir, schemas.TRIPS, *SUMMARIES[table].lookups),
    )
    return store.read(table).drop("last_updated", *table.partitioned_by)
