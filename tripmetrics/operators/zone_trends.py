"""Weekly patterns and long-term trends by pickup zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import (
    from_hundredths,
    percentage,
    rounded_ratio,
    widen_to_decimal,
)
from tripmetrics.functions.text import parse_code
from tripmetrics.functions.times import weekday_name
from tripmetrics.operators.cleaning import MAX_FARE
from tripmetrics.operators.lookups import with_zone
from tripmetrics.operators.periods import filter_by_pickup_date
from tripmetrics.operators.totals import revenue, aggregate_trips


def zone_rolling_revenue(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Return trailing-week revenue, its rank and prior-week revenue for each pickup zone and date with trips."""
    zone_window = Window.partitionBy("pickup_location_id").orderBy(
        F.unix_date("trip_date")
    )

    def sum_week_revenue(weeks_back: int) -> Column:
        week_window = zone_window.rangeBetween(
            1 - window_days * (weeks_back + 1), -window_days * weeks_back
        )
        return from_hundredths(
            F.coalesce(F.sum("total_sum").over(week_window), F.lit(0))
        )

    return (
        aggregate_trips(
            trips.filter(F.isnotnull("pickup_location_id")),
            "pickup_location_id",
            "trip_date",
        )
        .select(
            "pickup_location_id",
            "trip_date",
            revenue().alias("revenue"),
            sum_week_revenue(0).alias("week_revenue"),
            sum_week_revenue(1).alias("prior_week_revenue"),
        )
        .withColumn(
            "week_rank",
            F.rank().over(
                Window.partitionBy("trip_date").orderBy(F.desc("week_revenue"))
            ),
        )
    )


def zone_peak_hours(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the busiest hours of the week per pickup zone, breaking ties by earliest hour starting from Monday."""
    rank_window = Window.partitionBy("location_id").orderBy(
        F.desc("trips"), "weekday", "trip_hour"
    )
    zone_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    zone_id = F.col("pickup_location_id")
    peak_hours = (
        aggregate_trips(
            trips.filter(zone_id.isNotNull()),
            zone_id.alias("location_id"),
            "weekday",
            "trip_hour",
        )
        .withColumns(
            {
                "position": F.row_number().over(rank_window),
                "all_trips": F.sum("trips").over(zone_window),
            }
        )
        .filter(F.col("position") <= top_n)
    )
    return with_zone(peak_hours, zones, "location_id").select(
        "location_id",
        "position",
        "zone",
        weekday_name("weekday").alias("day_name"),
        F.col("trip_hour").alias("hour"),
        "trips",
        percentage(F.col("trips"), F.col("all_trips")).alias("share_pct"),
    )


def zone_change_since_archive(
    trips: DataFrame,
    warehouse_trips: DataFrame,
    zones: DataFrame,
    old_date_range: tuple[date, date],
    new_date_range: tuple[date, date],
) -> DataFrame:
    """Compare paid trip count, mean fare and trip share per pickup zone between a warehouse and a stored period.

    Date ranges are inclusive. Fares are capped as they are during ingestion, but not rounded.
    """
    old_totals = _paid_trips_by_zone(
        filter_by_pickup_date(warehouse_trips, *old_date_range), "old"
    )
    new_totals = _paid_trips_by_zone(
        filter_by_pickup_date(trips, *new_date_range), "new"
    )
    combined_totals = (
        old_totals.withColumn("location_id", parse_code("location_id"))
        .unionByName(new_totals)
        .filter(F.isnotnull("location_id"))
        .withColumn("side_trips", F.sum("trips").over(Window.partitionBy("side")))
    )

    def value_for_side(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    def trip_count(side: str) -> Column:
        return F.coalesce(F.sum(value_for_side(side, "trips")), F.lit(0))

    def mean_fare(side: str) -> Column:
        return rounded_ratio(
            F.sum(widen_to_decimal(value_for_side(side, "fares"))),
            widen_to_decimal(trip_count(side)) * 10_000,
            precision=10,
        )

    def trip_share(side: str) -> Column:
        return percentage(
            trip_count(side),
            F.coalesce(F.max(value_for_side(side, "side_trips")), F.lit(1)),
        )

    metrics = {"trips": trip_count, "avg_fare": mean_fare, "share_pct": trip_share}
    columns = {
        f"{side}_{name}": metric(side)
        for name, metric in metrics.items()
        for side in ("old", "new")
    }
    comparison = combined_totals.groupBy("location_id").agg(
        *(expr.alias(name) for name, expr in columns.items())
    )
    return with_zone(comparison, zones, "location_id").select(
        "location_id", "zone", *columns
    )


def _paid_trips_by_zone(trips: DataFrame, side: str) -> DataFrame:
    """Count paid trips and sum capped fares per raw pickup ID. Sums use the warehouse's scale of ten-thousandths."""
    capped_fare = F.least(F.col("fare_amount").cast("double"), F.lit(MAX_FARE))
    return (
        trips.filter(F.col("fare_amount") > 0)
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.rint(capped_fare * 10_000).cast("bigint")).alias("fares"),
        )
        .withColumn("side", F.lit(side))
    )
