"""Business reports on revenue, tipping, peak hours, routes, boroughs, distances and monthly trends.

Reports do not exclude duplicates or refunds from their input. Means ignore nulls and use exact half-up
rounding (ties away from zero), unless a report documents them as unrounded.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import from_hundredths, to_hundredths
from tripmetrics.functions.times import month_label, weekday_name
from tripmetrics.operators.lookups import (
    with_canonical_zone,
    with_payment_name,
    with_route_names,
)
from tripmetrics.operators.periods import filter_by_pickup_time, filter_recent_days
from tripmetrics.operators.routes import of_regular_length
from tripmetrics.operators.totals import (
    merge_totals,
    fare_per_minute,
    mean,
    revenue,
    aggregate_trips,
    tip_percentage,
    unrounded_mean,
)


def revenue_by_zone_time(
    trips: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    days: int = 7,
    rounded: bool = True,
) -> DataFrame:
    """Report recent revenue by pickup zone name, date and hour, highest first."""
    by_location = aggregate_trips(
        filter_recent_days(trips, as_of, days),
        "pickup_location_id",
        "trip_date",
        "trip_hour",
    )
    return (
        merge_totals(
            with_canonical_zone(by_location, zones), "zone", "trip_date", "trip_hour"
        )
        .select(
            "zone",
            "trip_date",
            "trip_hour",
            "trips",
            (mean("fare") if rounded else unrounded_mean("fare")).alias("avg_fare"),
            revenue().alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def tips_by_payment(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Report tips by payment type name, highest mean tip first. Codes without a name form one group."""
    named_totals = with_payment_name(
        aggregate_trips(trips, "payment_type"), payment_types
    )
    return (
        merge_totals(named_totals, "payment_type_name")
        .select(
            "payment_type_name",
            F.col("trips").alias("transactions"),
            mean("tip").alias("avg_tip"),
            tip_percentage().alias("tip_percentage"),
            "max_tip",
            "min_tip",
        )
        .orderBy(F.desc("avg_tip"))
    )


def tips_by_payment_code(trips: DataFrame) -> DataFrame:
    """Report tips by payment type code, keeping unnamed codes separate. The mean tip is unrounded."""
    return (
        aggregate_trips(trips, "payment_type")
        .select(
            "payment_type",
            F.col("trips").alias("transactions"),
            unrounded_mean("tip").alias("avg_tip"),
            tip_percentage().alias("tip_percentage"),
            "max_tip",
        )
        .orderBy(F.desc("avg_tip"))
    )


def peak_hours(trips: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Report trips by weekday and hour, busiest first, starting exactly ``days`` days before ``as_of``."""
    return (
        aggregate_trips(
            filter_by_pickup_time(trips, as_of - timedelta(days=days)),
            "trip_hour",
            "weekday",
        )
        .select(
            F.col("trip_hour").alias("hour"),
            weekday_name("weekday").alias("day_name"),
            F.col("trips").alias("trip_volume"),
            mean("duration", 15).alias("avg_duration"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
            revenue().alias("total_revenue"),
        )
        .orderBy(F.desc("trip_volume"))
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Report trip volume and unrounded means by hour of day."""
    return (
        aggregate_trips(trips, "trip_hour")
        .select(
            F.col("trip_hour").alias("hour"),
            F.col("trips").alias("trip_volume"),
            unrounded_mean("duration").alias("avg_duration"),
            unrounded_mean("fare").alias("avg_fare"),
            unrounded_mean("tip").alias("avg_tip"),
        )
        .orderBy("hour")
    )


def top_routes(
    trips: DataFrame,
    zones: DataFrame,
    more_than: int = 50,
    limit: int = 20,
    rounded: bool = True,
) -> DataFrame:
    """Return the top zone name pairs by revenue per minute, among those with over ``more_than`` regular-length trips.

    Routes are ranked by the rounded value. Ties are broken by name so the top ``limit`` rows are deterministic.
    """
    mean_fn = mean if rounded else unrounded_mean
    by_route = aggregate_trips(
        of_regular_length(trips), "pickup_location_id", "dropoff_location_id"
    )
    return (
        merge_totals(with_route_names(by_route, zones), "pickup_zone", "dropoff_zone")
        .filter(F.col("trips") > more_than)
        .select(
            "pickup_zone",
            "dropoff_zone",
            F.col("trips").alias("route_frequency"),
            mean_fn("duration").alias("avg_duration_minutes"),
            mean_fn("fare").alias("avg_fare"),
            fare_per_minute().alias("revenue_per_minute"),
            revenue().alias("total_route_revenue"),
        )
        .orderBy(F.desc("revenue_per_minute"), "pickup_zone", "dropoff_zone")
        .limit(limit)
    )


def borough_comparison(
    trips: DataFrame, zones: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Report recent daily metrics by pickup borough, highest revenue first."""
    by_location = aggregate_trips(
        filter_recent_days(trips, as_of, days), "pickup_location_id", "trip_date"
    )
    return (
        merge_totals(with_canonical_zone(by_location, zones), "borough", "trip_date")
        .select(
            "borough",
            "trip_date",
            F.col("trips").alias("trip_count"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
            revenue().alias("total_revenue"),
            mean("duration", 15).alias("avg_duration"),
            mean("passengers", 15).alias("avg_passengers"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def distance_revenue(trips: DataFrame) -> DataFrame:
    """Report fares, tips and revenue for trips with a positive distance, bucketed to the nearest 0.1 mile."""
    distance_tenths = F.floor((to_hundredths("trip_distance") + 5) / 10).alias("tenths")
    return (
        aggregate_trips(trips.filter(F.col("trip_distance") > 0), distance_tenths)
        .select(
            from_hundredths(F.col("tenths") * 10)
            .cast("decimal(10,1)")
            .alias("distance_bucket"),
            F.col("trips").alias("trip_count"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
            mean("duration", 15).alias("avg_duration"),
            revenue().alias("total_revenue"),
            mean("passengers", 15).alias("avg_passengers"),
        )
        .orderBy("distance_bucket")
    )


def monthly_trend(trips: DataFrame) -> DataFrame:
    """Report trip volume, revenue and per-trip means by pickup month, newest first."""
    return (
        aggregate_trips(trips, "month_start")
        .select(
            month_label("month_start").alias("year_month"),
            F.col("trips").alias("trip_volume"),
            revenue().alias("monthly_revenue"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
            mean("passengers", 15).alias("avg_passengers"),
            mean("distance").alias("avg_distance"),
        )
        .orderBy(F.desc("year_month"))
    )
