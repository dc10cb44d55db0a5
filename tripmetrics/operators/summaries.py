"""Builders for the six summary tables that dashboards query instead of the trips table.

Each summary is built from exact totals, never from another summary's rounded means. Builders accept totals at
their own ``grain`` or any finer one, so two passes over the trips are enough for all six.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics import schemas
from tripmetrics.functions.amounts import percentage
from tripmetrics.functions.times import month_label, weekday_name
from tripmetrics.operators.lookups import with_payment_name, with_route_names, with_zone
from tripmetrics.operators.totals import (
    merge_totals,
    fare_per_minute,
    mean,
    revenue,
    aggregate_trips,
    tip_percentage,
)
from tripmetrics.schemas import ALL_TIME, MONTH_COLUMN, PERIOD, Table

# The finest grain needed by the four date-based summaries and the two all-time summaries, respectively.
HOURLY_GRAIN = ("trip_date", "trip_hour", "pickup_location_id", "payment_type")
ROUTE_GRAIN = ("month_start", "pickup_location_id", "dropoff_location_id")


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary table: its builder function, input grain and required lookup tables."""

    table: Table
    build: Callable[..., DataFrame]
    grain: tuple[str, ...]
    lookups: tuple[Table, ...]
    trips_column: str
    revenue_column: str = "total_revenue"


def summary_totals(trips: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate trips by ``grain``, adding ``day_bits``, a bitmask of the days of the month with trips.

    Unlike a distinct count of days, the bitmask can be re-aggregated.
    """
    return aggregate_trips(
        trips, *grain, day_bits=F.expr("bit_or(shiftleft(1L, day(pickup_datetime)))")
    )


def daily_zone_metrics(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the operations dashboard summary, with one row per pickup date and location."""
    return with_zone(
        merge_totals(totals, "trip_date", "pickup_location_id"), zones
    ).select(
        "trip_date",
        "pickup_location_id",
        F.col("zone").alias("zone_name"),
        "borough",
        F.col("trips").alias("total_trips"),
        F.lit(1).alias("days_active"),
        mean("distance").alias("avg_distance"),
        mean("duration").alias("avg_duration_minutes"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        revenue().alias("total_revenue"),
        mean("total").alias("revenue_per_trip"),
        mean("passengers").alias("avg_passengers"),
        "max_fare",
        "min_fare",
        "credit_card_trips",
        "cash_trips",
        month_label("trip_date").alias(MONTH_COLUMN),
    )


def hourly_trends(totals: DataFrame) -> DataFrame:
    """Build the time series summary, with one row per pickup date and hour."""
    by_zone = merge_totals(totals, "trip_date", "trip_hour", "pickup_location_id")
    return hourly_trend_rows(
        merge_totals(
            by_zone,
            "trip_date",
            "trip_hour",
            unique_zones=F.count("pickup_location_id"),
        )
    )


def hourly_trend_rows(hourly_totals: DataFrame) -> DataFrame:
    """Build the hourly summary from totals per date and hour that already include ``unique_zones``."""
    return hourly_totals.select(
        "trip_date",
        "trip_hour",
        weekday_name(F.weekday("trip_date")).alias("day_name"),
        F.dayofweek("trip_date").alias("day_of_week"),
        F.col("trips").alias("trip_volume"),
        mean("distance").alias("avg_distance"),
        mean("duration").alias("avg_duration_minutes"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        revenue().alias("total_revenue"),
        mean("passengers").alias("avg_passengers"),
        F.col("unique_zones").cast("int"),
        tip_percentage(10).alias("avg_tip_percentage"),
        month_label("trip_date").alias(MONTH_COLUMN),
    )


def payment_analysis(totals: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Build the payment summary, with one row per pickup date and payment type name."""
    by_code = merge_totals(totals, "trip_date", "payment_type")
    return merge_totals(
        with_payment_name(by_code, payment_types), "trip_date", "payment_type_name"
    ).select(
        "trip_date",
        "payment_type_name",
        F.col("trips").alias("transaction_count"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        tip_percentage(10).alias("tip_percentage"),
        revenue().alias("total_revenue"),
        mean("total").alias("avg_total_amount"),
        "max_tip",
        "min_tip",
        month_label("trip_date").alias(MONTH_COLUMN),
    )


def monthly_metrics(totals: DataFrame) -> DataFrame:
    """Build the monthly summary, with one row per pickup month. ``days_in_month`` counts only days with trips."""
    month_start = F.trunc("trip_date", "month").alias("month_start")
    return merge_totals(
        merge_totals(totals, "trip_date"), month_start, days=F.count("*")
    ).select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        month_label("month_start").alias("year_month"),
        F.col("trips").alias("trip_volume"),
        F.col("days").cast("int").alias("days_in_month"),
        mean("distance").alias("avg_distance"),
        mean("duration").alias("avg_duration"),
        revenue().alias("total_revenue"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        mean("passengers").alias("avg_passengers"),
        percentage(F.col("credit_card_trips"), F.col("trips"), scale=0)
        .cast("long")
        .alias("credit_card_pct"),
        percentage(F.col("cash_trips"), F.col("trips"), scale=0)
        .cast("long")
        .alias("cash_pct"),
        month_label("month_start").alias(MONTH_COLUMN),
    )


def route_efficiency(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the all-time route summary, with one row per pair of pickup and dropoff zone names.

    A zone name that appears in several boroughs uses the alphabetically first borough.
    """
    routes = _aggregate_across_months(
        with_route_names(totals, zones),
        keys=("pickup_zone", "dropoff_zone"),
        least_of=("pickup_borough", "dropoff_borough"),
    )
    return routes.select(
        "pickup_zone",
        "dropoff_zone",
        "pickup_borough",
        "dropoff_borough",
        F.col("trips").alias("route_frequency"),
        mean("distance").alias("avg_distance"),
        mean("duration").alias("avg_duration_minutes"),
        mean("fare").alias("avg_fare"),
        mean("tip").alias("avg_tip"),
        fare_per_minute(scale=4).alias("revenue_per_minute"),
        revenue().alias("total_route_revenue"),
        "days_active",
        F.lit(ALL_TIME).alias(PERIOD),
    )


def zone_heatmap(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the all-time heatmap summary, with one row per pickup location that has trips."""
    return with_zone(
        _aggregate_across_months(totals, keys=("pickup_location_id",)), zones
    ).select(
        F.col("pickup_location_id").alias("location_id"),
        "zone",
        "borough",
        F.col("trips").alias("total_trips"),
        mean("fare").alias("avg_fare"),
        revenue().alias("total_revenue"),
        mean("tip").alias("avg_tip"),
        "days_active",
        "max_fare",
        "min_fare",
        F.lit(ALL_TIME).alias(PERIOD),
    )


def _aggregate_across_months(
    totals: DataFrame, keys: Sequence[str], least_of: Sequence[str] = ()
) -> DataFrame:
    min_aggs = {name: F.min(name) for name in least_of}
    monthly = merge_totals(
        totals, "month_start", *keys, day_bits=F.bit_or("day_bits"), **min_aggs
    )
    return merge_totals(
        monthly,
        *keys,
        days_active=F.sum(F.bit_count("day_bits")).cast("int"),
        **min_aggs
    )


SUMMARIES = {
    spec.table: spec
    for spec in (
        SummarySpec(
            schemas.DAILY_ZONE_METRICS,
            daily_zone_metrics,
            grain=("trip_date", "pickup_location_id"),
            lookups=(schemas.ZONES,),
            trips_column="total_trips",
        ),
        SummarySpec(
            schemas.HOURLY_TRENDS,
            hourly_trends,
            grain=("trip_date", "trip_hour", "pickup_location_id"),
            lookups=(),
            trips_column="trip_volume",
        ),
        SummarySpec(
            schemas.PAYMENT_ANALYSIS,
            payment_analysis,
            grain=("trip_date", "payment_type"),
            lookups=(schemas.PAYMENT_TYPES,),
            trips_column="transaction_count",
        ),
        SummarySpec(
            schemas.MONTHLY_METRICS,
            monthly_metrics,
            grain=("trip_date",),
            lookups=(),
            trips_column="trip_volume",
        ),
        SummarySpec(
            schemas.ROUTE_EFFICIENCY,
            route_efficiency,
            grain=ROUTE_GRAIN,
            lookups=(schemas.ZONES,),
            trips_column="route_frequency",
            revenue_column="total_route_revenue",
        ),
        SummarySpec(
            schemas.ZONE_HEATMAP,
            zone_heatmap,
            grain=("month_start", "pickup_location_id"),
            lookups=(schemas.ZONES,),
            trips_column="total_trips",
        ),
    )
}


def summarise(table: Table, trips: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Build one summary table directly from the trips and its required lookup tables."""
    spec = SUMMARIES[table]
    return spec.build(summary_totals(trips, spec.grain), *lookups)
