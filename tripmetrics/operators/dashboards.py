"""Datasets for dashboard cards and charts.

Each dataset is built from trips. To apply the dashboard filters, pass in the result of ``filter_trips(...)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import from_hundredths, to_hundredths, percentage
from tripmetrics.functions.text import matches_name
from tripmetrics.functions.times import WEEKDAYS, month_label
from tripmetrics.operators.joins import join_lookup
from tripmetrics.operators.lookups import (
    with_canonical_zone,
    with_payment_name,
    with_zone,
)
from tripmetrics.operators.periods import (
    filter_by_pickup_date,
    filter_by_pickup_time,
    filter_recent_days,
)
from tripmetrics.operators.totals import (
    is_aggregated,
    merge_totals,
    mean,
    revenue,
    aggregate_trips,
    tip_percentage,
)

TIP_TARGET_PERCENT = 15


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter values. Unset filters are ignored.

    Both dates are inclusive. Borough and zone match the pickup location, ignoring case, accents and
    trailing spaces.
    """

    first_day: date | None = None
    last_day: date | None = None
    payment_types: Sequence[int] | None = None
    borough: str | None = None
    zone: str | None = None


@dataclass(frozen=True)
class KpiTargets:
    """Targets for the KPI gauges. A trip is on time if it takes at most ``on_time_minutes``."""

    tip_percentage: float = TIP_TARGET_PERCENT
    on_time_rate: float = 90
    revenue_per_trip: float = 25
    on_time_minutes: int = 30


def filter_trips(
    trips: DataFrame, zones: DataFrame, filters: DashboardFilters
) -> DataFrame:
    """Return the trips that match all active filters."""
    trips = filter_by_pickup_date(trips, filters.first_day, filters.last_day)
    if filters.payment_types is not None:
        trips = trips.filter(F.col("payment_type").isin(*filters.payment_types))
    if filters.borough is None and filters.zone is None:
        return trips
    if filters.borough is not None:
        zones = zones.filter(matches_name("borough", filters.borough))
    if filters.zone is not None:
        zones = zones.filter(matches_name("zone", filters.zone))
    location_ids = zones.select(F.col("location_id").alias("pickup_location_id"))
    salt_column = "pickup_datetime" if is_aggregated(trips) else "trip_id"
    return join_lookup(
        trips, location_ids, ["pickup_location_id"], "left_semi", salt_column
    )


def trip_drilldown(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip-level details with pickup and dropoff zone names."""
    pickup_zones = zones.selectExpr(
        "location_id AS pickup_location_id", "borough", "zone AS pickup_zone"
    )
    dropoff_zones = zones.selectExpr(
        "location_id AS dropoff_location_id", "zone AS dropoff_zone"
    )
    enriched = join_lookup(trips, pickup_zones, ["pickup_location_id"])
    return join_lookup(enriched, dropoff_zones, ["dropoff_location_id"]).select(
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "borough",
        "pickup_zone",
        "dropoff_zone",
        "payment_type",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def kpi_cards(trips: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Compute the six KPIs for the ``hours`` up to ``as_of``. Returns one row, even if there are no trips."""
    recent_trips = filter_by_pickup_time(trips, as_of - timedelta(hours=hours), as_of)
    return aggregate_trips(
        recent_trips, active_zones=F.count_distinct("pickup_location_id")
    ).select(
        F.zeroifnull("trips").alias("total_trips"),
        revenue().alias("total_revenue"),
        mean("fare").alias("avg_fare"),
        tip_percentage().alias("tip_percentage"),
        "active_zones",
        mean("duration", 15).alias("avg_duration"),
    )


def target_gauges(trips: DataFrame, targets: KpiTargets = KpiTargets()) -> DataFrame:
    """Compare tip percentage, on-time rate and revenue per trip against their targets."""
    totals = aggregate_trips(
        trips,
        on_time=F.count_if(F.col("trip_duration_minutes") <= targets.on_time_minutes),
    )

    def build_gauge(metric: str, actual: Column, target: float) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            actual.alias("actual"),
            F.lit(target).cast("decimal(15,2)").alias("target"),
        )

    gauges = F.array(
        build_gauge("tip_percentage", tip_percentage(), targets.tip_percentage),
        build_gauge(
            "on_time_rate",
            percentage(F.col("on_time"), F.col("duration_count"), 15),
            targets.on_time_rate,
        ),
        build_gauge("revenue_per_trip", mean("total", 15), targets.revenue_per_trip),
    )
    return totals.select(F.inline(gauges)).withColumn(
        "met", F.col("actual") >= F.col("target")
    )


def daily_volume_by_payment(
    trips: DataFrame, payment_types: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Count recent trips by day and payment name, and include each day's total."""
    totals = aggregate_trips(
        filter_recent_days(trips, as_of, days), "trip_date", "payment_type"
    )
    return merge_totals(
        with_payment_name(totals, payment_types), "trip_date", "payment_type_name"
    ).select(
        "trip_date",
        F.col("payment_type_name").alias("payment"),
        "trips",
        F.sum("trips").over(Window.partitionBy("trip_date")).alias("day_trips"),
    )


def top_zones(
    trips: DataFrame, zones: DataFrame, today: date, limit: int = 10
) -> DataFrame:
    """Return the top pickup locations by revenue for the ``today`` and ``all`` periods. Ties go to the lower id."""
    is_today = (F.col("trip_date") == F.lit(today)).alias("is_today")
    totals = aggregate_trips(
        trips.filter(F.isnotnull("pickup_location_id")), "pickup_location_id", is_today
    )
    periods = F.when(F.col("is_today"), F.lit(["all", "today"])).otherwise(
        F.lit(["all"])
    )
    rank_window = Window.partitionBy("period").orderBy(
        F.desc("total_sum"), "pickup_location_id"
    )
    top_locations = (
        merge_totals(
            totals.withColumn("period", F.explode(periods)),
            "period",
            "pickup_location_id",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
    )
    return with_zone(top_locations, zones).select(
        "period",
        "position",
        F.col("pickup_location_id").alias("location_id"),
        "zone",
        "trips",
        revenue().alias("revenue"),
    )


def fare_scatter(
    trips: DataFrame, miles: int = 1, minutes: int = 5, dollars: int = 5
) -> DataFrame:
    """Build 2D histograms of fare by distance and fare by duration, using the given bin widths.

    Binning keeps the result small enough to plot at any trip volume. Bins are labelled by their lower bounds.
    """

    def floor_to_bin(value: Column, width: int, scale: int) -> Column:
        return F.floor(value / (width * scale)) * width

    bins = aggregate_trips(
        trips,
        floor_to_bin(to_hundredths("trip_distance"), miles, 100).alias("distance"),
        floor_to_bin(F.col("trip_duration_minutes"), minutes, 1).alias("duration"),
        floor_to_bin(to_hundredths("fare_amount"), dollars, 100).alias("fare_from"),
        "payment_type",
    )
    return (
        bins.unpivot(
            ["fare_from", "payment_type", "trips"],
            ["distance", "duration"],
            "axis",
            "x_from",
        )
        .filter(F.isnotnull("x_from"))
        .groupBy("axis", "x_from", "fare_from", "payment_type")
        .agg(F.sum("trips").alias("trips"))
    )


def zone_trip_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups for every zone in the lookup, defaulting to 0 so that the map has no gaps."""
    counts = aggregate_trips(trips, F.col("pickup_location_id").alias("location_id"))
    return zones.join(counts, "location_id", "left").select(
        "location_id", "zone", "borough", F.zeroifnull("trips").alias("trips")
    )


def hour_weekday_matrix(trips: DataFrame) -> DataFrame:
    """Pivot trip counts into one row for each of the 24 hours and one column per weekday."""
    hours = trips.sparkSession.range(24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    counts = aggregate_trips(trips, F.col("trip_hour").alias("hour"), "weekday").select(
        "hour", "weekday", "trips"
    )
    weekday_columns = [
        F.sum(F.when(F.col("weekday") == index, F.col("trips")).otherwise(0)).alias(
            name.lower()
        )
        for index, name in enumerate(WEEKDAYS)
    ]
    return (
        counts.unionByName(hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(*weekday_columns)
        .orderBy("hour")
    )


def hourly_revenue(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return a gap-filled hourly revenue series for a date range, so that outages appear as zeros."""
    hour_spine = trips.sparkSession.range(
        ((last_day - first_day).days + 1) * 24
    ).select(
        F.date_add(F.lit(first_day), (F.col("id") / 24).cast("int")).alias("trip_date"),
        (F.col("id") % 24).cast("int").alias("trip_hour"),
    )
    totals = aggregate_trips(
        filter_by_pickup_date(trips, first_day, last_day), "trip_date", "trip_hour"
    )
    return (
        hour_spine.join(totals, ["trip_date", "trip_hour"], "left")
        .select(
            "trip_date",
            "trip_hour",
            F.zeroifnull("trips").alias("trips"),
            revenue().alias("revenue"),
            mean("fare").alias("avg_fare"),
            mean("tip").alias("avg_tip"),
        )
        .orderBy("trip_date", "trip_hour")
    )


def payment_share(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Compute the share of trips and the tip percentage for each payment name."""
    totals = merge_totals(
        with_payment_name(aggregate_trips(trips, "payment_type"), payment_types),
        "payment_type_name",
    )
    # The unpartitioned window is safe: its input has only one row per payment name.
    total_trips = F.sum("trips").over(Window.partitionBy())
    return totals.withColumn("all_trips", total_trips).select(
        F.col("payment_type_name").alias("payment"),
        "trips",
        percentage(F.col("trips"), F.col("all_trips")).alias("share_pct"),
        tip_percentage().alias("tip_pct"),
    )


def monthly_payment_shift(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Compute each payment name's monthly share of trips and its month-over-month change in percentage points.

    Each name gets a row for every month with trips, so a name that is no longer used shows a drop to zero.
    """
    # Wrap the name in a struct so that a null name is kept by collect_set and is valid as a map key.
    counts = (
        with_payment_name(
            aggregate_trips(trips, "month_start", "payment_type"), payment_types
        )
        .groupBy(
            "month_start",
            F.struct(F.col("payment_type_name").alias("payment")).alias("name"),
        )
        .agg(F.sum("trips").alias("trips"))
    )
    # The unpartitioned window is safe: its input has only one row per month and payment name.
    monthly_totals = (
        counts.withColumn("all_names", F.collect_set("name").over(Window.partitionBy()))
        .groupBy("month_start")
        .agg(
            F.first("all_names").alias("all_names"),
            F.map_from_entries(F.collect_list(F.struct("name", "trips"))).alias(
                "trips_by_name"
            ),
            F.sum("trips").alias("month_trips"),
        )
    )
    payment_trips = F.zeroifnull(F.try_element_at("trips_by_name", "name"))
    shares = monthly_totals.withColumn("name", F.explode("all_names")).select(
        "month_start",
        "name.payment",
        payment_trips.alias("trips"),
        percentage(payment_trips, F.col("month_trips")).alias("share_pct"),
    )
    share_change = F.col("share_pct") - _previous_month_value("share_pct", "payment")
    return shares.select(
        month_label("month_start").alias("year_month"),
        "payment",
        "trips",
        "share_pct",
        share_change.cast("decimal(5,2)").alias("change_points"),
    )


def month_over_month(trips: DataFrame) -> DataFrame:
    """Compute the change in trips and revenue from the previous calendar month, or null if it had no trips."""
    prev_trips = F.col("trips_before")
    prev_total = F.col("total_before")
    trips_change = F.col("trips") - prev_trips
    total_change = F.col("total_sum") - prev_total
    monthly_totals = aggregate_trips(trips, "month_start").withColumns(
        {
            "trips_before": _previous_month_value("trips"),
            "total_before": _previous_month_value("total_sum"),
        }
    )
    return monthly_totals.select(
        month_label("month_start").alias("year_month"),
        "trips",
        revenue().alias("revenue"),
        trips_change.alias("trips_change"),
        from_hundredths(total_change).alias("revenue_change"),
        percentage(trips_change, prev_trips, 15).alias("trips_change_pct"),
        percentage(total_change, prev_total, 15).alias("revenue_change_pct"),
    )


def dashboard_filter_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of date, borough and payment code, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for borough and 1 for payment code.
    The cube runs on pre-aggregated totals to avoid expanding every trip into eight rows.
    """
    totals = aggregate_trips(trips, "trip_date", "pickup_location_id", "payment_type")
    cube = with_canonical_zone(totals, zones).cube(
        "trip_date", "borough", "payment_type"
    )
    return cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count_distinct("pickup_location_id").alias("active_zones"),
        *(
            F.sum(name).alias(name)
            for name in ("trips", "total_sum", "fare_sum", "fare_count")
        ),
    ).select(
        "rolled_up",
        "trip_date",
        "borough",
        "payment_type",
        "trips",
        revenue().alias("revenue"),
        "active_zones",
        mean("fare").alias("avg_fare"),
    )


def _previous_month_value(column: str, *partition_by: str) -> Column:
    """Return a column's value in the previous calendar month. Expects one row per month and ``partition_by`` key."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    return F.first(column).over(
        Window.partitionBy(*partition_by).orderBy(month_index).rangeBetween(-1, -1)
    )
