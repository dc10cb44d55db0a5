"""Analytical queries for the fleet, zones and routes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.jobs.refresh import ROUTE_SKETCHES, write_totals
from tripmetrics.operators import (
    estimates,
    fleet,
    network,
    outliers,
    routes,
    zone_trends,
)
from tripmetrics.plans.inputs import read_trips_or_totals
from tripmetrics.plans.sql_parts import (
    DAY,
    DAY_NAME,
    HOUR,
    REVENUE,
    parse_warehouse_code,
    count_where,
    ratio,
)
from tripmetrics.schemas import TRIPS, WAREHOUSE_TRIPS, ZONES
from tripmetrics.sources.dataset import read_table, read_tables
from tripmetrics.sources.store import Store


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropoffs with pickups per zone and hour to show cab surpluses and shortages."""
    return fleet.zone_hourly_balance(read_table(spark, data_dir, TRIPS))


ZONE_HOURLY_BALANCE_SQL = """
    WITH departures AS (
        SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n
        FROM trips WHERE pickup_location_id NOTNULL GROUP BY ALL
    ), arrivals AS (
        SELECT dropoff_location_id AS location_id, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS n
        FROM trips WHERE dropoff_location_id NOTNULL GROUP BY ALL
    )
    SELECT location_id, hour_start, coalesce(departures.n, 0) AS pickups, coalesce(arrivals.n, 0) AS dropoffs,
           dropoffs - pickups AS net,
           sum(net) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_net
    FROM departures FULL JOIN arrivals USING (location_id, hour_start)
"""


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per hour."""
    return fleet.trips_in_progress(read_table(spark, data_dir, TRIPS))


TRIPS_IN_PROGRESS_SQL = """
    WITH events AS (
        SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS change
        FROM trips WHERE dropoff_datetime > pickup_datetime
    ), starts AS (
        SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM events QUALIFY change = 1
    )
    SELECT date_trunc('hour', instant) AS hour_start, count(*) AS pickups, max(under_way) AS peak_trips,
           first(instant ORDER BY under_way DESC, instant) AS peak_at
    FROM starts GROUP BY ALL
"""


def zone_rolling_revenue(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Return trailing-week revenue, its rank and prior-week revenue per zone and date."""
    return zone_trends.zone_rolling_revenue(
        read_trips_or_totals(spark, data_dir, from_totals)
    )


ZONE_ROLLING_REVENUE_SQL = f"""
    WITH days AS (
        SELECT pickup_location_id, {DAY} AS trip_date, {REVENUE} AS revenue FROM trips GROUP BY ALL
    ), weeks AS (
        SELECT now.*, sum(if(now.trip_date - past.trip_date < 7, past.revenue, 0))::DECIMAL(15,2) AS week_revenue,
               sum(if(now.trip_date - past.trip_date < 7, 0, past.revenue))::DECIMAL(15,2) AS prior_week_revenue
        FROM days now JOIN days past USING (pickup_location_id)
        WHERE now.trip_date - past.trip_date BETWEEN 0 AND 13 GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY trip_date ORDER BY week_revenue DESC)::INT AS week_rank FROM weeks
"""


def zone_peak_hours(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Return the three busiest hours of the week for each pickup zone."""
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    return zone_trends.zone_peak_hours(trips, read_table(spark, data_dir, ZONES))


ZONE_PEAK_HOURS_SQL = f"""
    WITH slots AS (
        SELECT pickup_location_id AS location_id, isodow(pickup_datetime) AS day, {DAY_NAME} AS day_name,
               {HOUR} AS hour, count(*) AS trips
        FROM trips WHERE pickup_location_id NOTNULL GROUP BY ALL
    )
    SELECT location_id,
           row_number() OVER (PARTITION BY location_id ORDER BY trips DESC, day, hour)::INT AS position,
           zone, day_name, hour, trips,
           {ratio("100 * trips", "sum(trips) OVER (PARTITION BY location_id)", 5)} AS share_pct
    FROM slots LEFT JOIN zones USING (location_id) QUALIFY position <= 3
"""


def zone_change_since_archive(
    spark: SparkSession, data_dir: str, old_year: int = 2019, new_year: int = 2023
) -> DataFrame:
    """Compare each zone's Q4 metrics for ``new_year`` with Q4 of ``old_year`` in the warehouse."""
    old_date_range, new_date_range = (
        (date(year, 10, 1), date(year, 12, 31)) for year in (old_year, new_year)
    )
    tables = read_tables(spark, data_dir, TRIPS, WAREHOUSE_TRIPS, ZONES)
    return zone_trends.zone_change_since_archive(
        *tables, old_date_range, new_date_range
    )


def _fourth_quarter_sql(table: str, location_id: str, year: int) -> str:
    return f"""(
        SELECT {location_id} AS location_id, count(*) AS trips,
               {ratio("sum(least(fare_amount, 500)) * 10000", "count(*) * 10000")} AS avg_fare,
               {ratio("100 * count(*)", "sum(count(*)) OVER ()", 5)} AS share_pct
        FROM {table}
        WHERE year(pickup_datetime) = {year} AND quarter(pickup_datetime) = 4 AND fare_amount > 0
          AND location_id NOTNULL
        GROUP BY location_id)"""


ZONE_CHANGE_SINCE_ARCHIVE_SQL = f"""
    SELECT location_id, zone, coalesce(past.trips, 0) AS old_trips, coalesce(now.trips, 0) AS new_trips,
           past.avg_fare AS old_avg_fare, now.avg_fare AS new_avg_fare,
           coalesce(past.share_pct, 0)::DECIMAL(5,2) AS old_share_pct,
           coalesce(now.share_pct, 0)::DECIMAL(5,2) AS new_share_pct
    FROM {_fourth_quarter_sql("warehouse_trips", parse_warehouse_code("pickup_location_id"), 2019)} past
         FULL JOIN {_fourth_quarter_sql("trips", "pickup_location_id", 2023)} now USING (location_id)
         LEFT JOIN zones USING (location_id)
"""


def route_duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duration percentiles for frequent routes and the revenue from their slowest trips."""
    return routes.route_duration_spread(read_table(spark, data_dir, TRIPS))


ROUTE_DURATION_SPREAD_SQL = f"""
    WITH regular AS (
        FROM trips WHERE trip_duration_minutes BETWEEN 5 AND 120
    ), spreads AS (
        SELECT pickup_location_id, dropoff_location_id, len(sorted) AS trips,
               sorted[(trips + 9) // 10] AS p10_minutes, sorted[(trips + 1) // 2] AS p50_minutes,
               sorted[(9 * trips + 9) // 10] AS p90_minutes
        FROM (SELECT pickup_location_id, dropoff_location_id, list_sort(list(trip_duration_minutes)) AS sorted
              FROM regular GROUP BY ALL)
    )
    SELECT spreads.*, {count_where("trip_duration_minutes > p90_minutes")} AS slow_trips,
           sum(if(trip_duration_minutes > p90_minutes, total_amount, 0))::DECIMAL(15,2) AS slow_revenue
    FROM spreads JOIN regular USING (pickup_location_id, dropoff_location_id)
    WHERE spreads.trips > 50 GROUP BY ALL
"""


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the total amount per pickup month and zone."""
    return estimates.fare_percentiles(read_table(spark, data_dir, TRIPS))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Estimate the distinct route count per day, per month and overall from stored daily sketches."""
    if from_totals:
        return estimates.distinct_routes(read_table(spark, data_dir, ROUTE_SKETCHES))
    store = Store.scratch(spark, "sketches")
    write_totals(store, ROUTE_SKETCHES, read_table(spark, data_dir, TRIPS))
    return estimates.distinct_routes(store.read(ROUTE_SKETCHES))


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (route, hour of day) combinations account for at least 0.1% of trips."""
    return estimates.busy_routes(read_table(spark, data_dir, TRIPS))


APPROX_BUSY_ROUTES_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id, {HOUR} AS hour, count(*) AS est_trips,
           sum(count(*)) OVER ()::BIGINT AS all_trips
    FROM trips WHERE pickup_location_id NOTNULL AND dropoff_location_id NOTNULL
    GROUP BY 1, 2, 3 QUALIFY 1000 * est_trips >= all_trips
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 1,000 trips per payment code for scatter plots."""
    return estimates.scatter_sample(read_table(spark, data_dir, TRIPS))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest typical travel time between each pair of zones, over direct or multi-hop paths."""
    return network.fastest_zone_paths(read_table(spark, data_dir, TRIPS))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the steady-state probability that a cab taking successive fares ends up there."""
    return network.zone_flow_rank(read_table(spark, data_dir, TRIPS))


def trimmed_zone_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's baseline total amounts after iterative three-sigma outlier removal."""
    return outliers.trimmed_zone_baselines(read_table(spark, data_dir, TRIPS))
