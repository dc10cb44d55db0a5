"""Business reporting queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import accounts, reports
from tripmetrics.plans import AS_OF
from tripmetrics.plans.inputs import read_trips_or_totals
from tripmetrics.plans.sql_parts import (
    DAY,
    DAY_NAME,
    HOUR,
    TRIPS_WITH_PAYMENT_NAME,
    REVENUE,
    TRIPS_WITH_ROUTE_NAMES,
    YEAR_MONTH,
    TRIPS_WITH_ZONE,
    count_where,
    mean,
    ratio,
    ratio_of_means,
    tip_percentage,
)
from tripmetrics.schemas import (
    EXTRA_CHARGE_COLUMNS,
    PAYMENT_TYPES,
    RIDE_KEY,
    TRIPS,
    ZONES,
)
from tripmetrics.sources.dataset import read_table, read_tables


def revenue_by_zone_time(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    from_totals: bool = False,
) -> DataFrame:
    """Aggregate the last seven days of revenue by pickup zone name, date and hour."""
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    return reports.revenue_by_zone_time(
        trips, read_table(spark, data_dir, ZONES), as_of
    )


REVENUE_BY_ZONE_TIME_SQL = f"""
    SELECT zone, {DAY} AS trip_date, {HOUR} AS trip_hour, count(*) AS trips,
           {mean("fare_amount")} AS avg_fare, {REVENUE} AS total_revenue
    FROM {TRIPS_WITH_ZONE} WHERE pickup_datetime >= '2024-01-24' GROUP BY ALL
"""


def revenue_by_zone_time_exact(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    from_totals: bool = False,
) -> DataFrame:
    """Aggregate the last seven days of revenue by zone name, date and hour, leaving the mean fare unrounded."""
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    report = reports.revenue_by_zone_time(
        trips, read_table(spark, data_dir, ZONES), as_of, rounded=False
    )
    return report.withColumnsRenamed({"trip_date": "date", "trip_hour": "hour"})


REVENUE_BY_ZONE_TIME_EXACT_SQL = f"""
    SELECT zone, {DAY} AS date, {HOUR} AS hour, count(*) AS trips, mean(fare_amount) AS avg_fare,
           {REVENUE} AS total_revenue
    FROM {TRIPS_WITH_ZONE} WHERE pickup_datetime >= '2024-01-24' GROUP BY ALL
"""


def tips_by_payment(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Compute tip statistics by payment type name."""
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    return reports.tips_by_payment(trips, read_table(spark, data_dir, PAYMENT_TYPES))


TIPS_BY_PAYMENT_SQL = f"""
    SELECT payment_type_name, count(*) AS transactions, {mean("tip_amount")} AS avg_tip,
           {tip_percentage()} AS tip_percentage, max(tip_amount) AS max_tip, min(tip_amount) AS min_tip
    FROM {TRIPS_WITH_PAYMENT_NAME} GROUP BY ALL
"""


def tips_by_payment_code(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Compute tip statistics by payment type code."""
    return reports.tips_by_payment_code(
        read_trips_or_totals(spark, data_dir, from_totals)
    )


TIPS_BY_PAYMENT_CODE_SQL = f"""
    SELECT payment_type, count(*) AS transactions, mean(tip_amount) AS avg_tip,
           {tip_percentage()} AS tip_percentage, max(tip_amount) AS max_tip
    FROM trips GROUP BY ALL
"""


def peak_hours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    from_totals: bool = False,
) -> DataFrame:
    """Report peak demand by day of week and hour over the last 30 days."""
    return reports.peak_hours(read_trips_or_totals(spark, data_dir, from_totals), as_of)


PEAK_HOURS_SQL = f"""
    SELECT {HOUR} AS hour, {DAY_NAME} AS day_name, count(*) AS trip_volume,
           {mean("trip_duration_minutes", 15)} AS avg_duration, {mean("fare_amount")} AS avg_fare,
           {mean("tip_amount")} AS avg_tip, {REVENUE} AS total_revenue
    FROM trips WHERE pickup_datetime >= '2023-12-31 12:00:00' GROUP BY ALL
"""


def hourly_profile(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Compute trip volume and mean duration, fare and tip by hour of day."""
    return reports.hourly_profile(read_trips_or_totals(spark, data_dir, from_totals))


HOURLY_PROFILE_SQL = f"""
    SELECT {HOUR} AS hour, count(*) AS trip_volume, mean(trip_duration_minutes) AS avg_duration,
           mean(fare_amount) AS avg_fare, mean(tip_amount) AS avg_tip
    FROM trips GROUP BY ALL
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by revenue per minute among those with over 50 trips of 5-120 minutes."""
    return reports.top_routes(*read_tables(spark, data_dir, TRIPS, ZONES))


_BEST_TWENTY = (
    "QUALIFY row_number() OVER ("
    "ORDER BY fare_per_minute DESC, pickup_zone NULLS FIRST, dropoff_zone NULLS FIRST) <= 20"
)
_ROUTE_FIGURES = f"""(
    SELECT pickup_zone, dropoff_zone, count(*) AS route_frequency, {REVENUE} AS total_route_revenue,
           {mean("trip_duration_minutes")} AS rounded_minutes, mean(trip_duration_minutes) AS minutes,
           {mean("fare_amount")} AS rounded_fare, mean(fare_amount) AS fare,
           {ratio_of_means("fare_amount", "trip_duration_minutes")} AS fare_per_minute
    FROM {TRIPS_WITH_ROUTE_NAMES} WHERE trip_duration_minutes BETWEEN 5 AND 120 GROUP BY ALL)"""

TOP_ROUTES_SQL = f"""
    SELECT pickup_zone, dropoff_zone, route_frequency, rounded_minutes AS avg_duration_minutes,
           rounded_fare AS avg_fare, fare_per_minute AS revenue_per_minute, total_route_revenue
    FROM {_ROUTE_FIGURES} WHERE route_frequency > 50 {_BEST_TWENTY}
"""


def top_routes_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 routes by revenue per minute among those with over 100 trips of 5-120 minutes."""
    report = reports.top_routes(
        *read_tables(spark, data_dir, TRIPS, ZONES), more_than=100, rounded=False
    )
    return report.withColumnRenamed("avg_duration_minutes", "avg_duration").drop(
        "total_route_revenue"
    )


TOP_ROUTES_FREQUENT_SQL = f"""
    SELECT pickup_zone, dropoff_zone, route_frequency, minutes AS avg_duration, fare AS avg_fare,
           fare_per_minute AS revenue_per_minute
    FROM {_ROUTE_FIGURES} WHERE route_frequency > 100 {_BEST_TWENTY}
"""


def borough_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    from_totals: bool = False,
) -> DataFrame:
    """Compute daily trip metrics by pickup borough over the last 30 days."""
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    return reports.borough_comparison(trips, read_table(spark, data_dir, ZONES), as_of)


BOROUGH_COMPARISON_SQL = f"""
    SELECT borough, {DAY} AS trip_date, count(*) AS trip_count, {mean("fare_amount")} AS avg_fare,
           {mean("tip_amount")} AS avg_tip, {REVENUE} AS total_revenue,
           {mean("trip_duration_minutes", 15)} AS avg_duration, {mean("passenger_count", 15)} AS avg_passengers
    FROM {TRIPS_WITH_ZONE} WHERE pickup_datetime >= '2024-01-01' GROUP BY ALL
"""


def distance_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, tips and revenue by 0.1-mile distance bucket."""
    return reports.distance_revenue(read_table(spark, data_dir, TRIPS))


DISTANCE_REVENUE_SQL = f"""
    SELECT trip_distance::DECIMAL(10,1) AS distance_bucket, count(*) AS trip_count,
           {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip,
           {mean("trip_duration_minutes", 15)} AS avg_duration, {REVENUE} AS total_revenue,
           {mean("passenger_count", 15)} AS avg_passengers
    FROM trips WHERE trip_distance > 0 GROUP BY ALL
"""


def monthly_trend(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Compute trip volume, revenue and per-trip averages by month."""
    return reports.monthly_trend(read_trips_or_totals(spark, data_dir, from_totals))


MONTHLY_TREND_SQL = f"""
    SELECT {YEAR_MONTH} AS year_month, count(*) AS trip_volume, {REVENUE} AS monthly_revenue,
           {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip,
           {mean("passenger_count", 15)} AS avg_passengers, {mean("trip_distance")} AS avg_distance
    FROM trips GROUP BY ALL
"""


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, surcharges, tax, tips, tolls and an unitemised remainder."""
    return accounts.revenue_components(read_table(spark, data_dir, TRIPS))


_ITEMS = ", ".join(("fare_amount", *EXTRA_CHARGE_COLUMNS))
REVENUE_COMPONENTS_SQL = f"""
    SELECT year_month, component, coalesce(sum(part), 0)::DECIMAL(15,2) AS amount,
           {ratio("10000 * coalesce(sum(part), 0)", "100 * sum(total_amount)", 15)} AS share_pct
    FROM (SELECT {YEAR_MONTH} AS year_month, total_amount, {_ITEMS},
                 total_amount - list_sum([{_ITEMS}]) AS unitemised
          FROM trips)
    UNPIVOT INCLUDE NULLS (part FOR component IN ({_ITEMS}, unitemised))
    GROUP BY ALL
"""


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original charge and flag over-refunds."""
    return accounts.match_refunds(read_table(spark, data_dir, TRIPS))


REFUND_MATCHES_SQL = f"""
    SELECT trip_id, pickup_datetime, total_amount, min(trip_id) FILTER (total_amount > 0) OVER alike AS charge_trip_id,
           {count_where("total_amount > 0")} OVER alike AS charges,
           {count_where("total_amount < 0")} OVER alike AS refunds,
           if(charges >= refunds, 'matched', if(charges > 0, 'over_refunded', 'no_charge')) AS status
    FROM trips WINDOW alike AS (PARTITION BY {", ".join(RIDE_KEY)}, abs(total_amount))
    QUALIFY total_amount < 0
"""
