"""Dashboard dataset queries. The ``selection`` parameter holds the dashboard's active filters."""

from collections.abc import Iterator
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.jobs.refresh import HOURLY_TOTALS, write_totals
from tripmetrics.operators import dashboards
from tripmetrics.operators.dashboards import DashboardFilters, KpiTargets
from tripmetrics.operators.totals import totals_as_trips
from tripmetrics.plans import AS_OF
from tripmetrics.plans.inputs import read_trips_or_totals
from tripmetrics.plans.sql_parts import (
    DAY,
    HOUR,
    TRIPS_WITH_PAYMENT_NAME,
    REVENUE,
    TRIPS_WITH_ZONE,
    count_where,
    normalise_text,
    mean,
    ratio,
    tip_percentage,
)
from tripmetrics.schemas import PAYMENT_TYPES, TRIPS, WIDE_REVENUE, ZONES
from tripmetrics.sources.dataset import read_table, read_tables
from tripmetrics.sources.store import Store

ALL_TRIPS = DashboardFilters()

# Default filters for the drill-down, map and trend line.
DRILLDOWN_SELECTION = DashboardFilters(
    date(2023, 12, 15), date(2024, 1, 15), payment_types=(1, 2), borough="Corvane"
)
MAP_SELECTION = DashboardFilters(
    date(2024, 1, 1), date(2024, 1, 31), payment_types=(1,)
)
TREND_SELECTION = DashboardFilters(date(2023, 9, 1), date(2024, 1, 31))


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return the six KPIs for the 24 hours before ``as_of``."""
    return dashboards.kpi_cards(
        _read_filtered_trips(spark, data_dir, selection, from_totals), as_of
    )


KPI_CARDS_SQL = f"""
    SELECT count(*) AS total_trips, {REVENUE} AS total_revenue, {mean("fare_amount")} AS avg_fare,
           {tip_percentage()} AS tip_percentage, count(DISTINCT pickup_location_id) AS active_zones,
           {mean("trip_duration_minutes", 15)} AS avg_duration
    FROM trips WHERE pickup_datetime >= '2024-01-29 12:00:00' AND pickup_datetime < '2024-01-30 12:00:00'
"""


def daily_volume_by_payment(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return daily trip counts by payment type name for the last 30 days."""
    payment_types = read_table(spark, data_dir, PAYMENT_TYPES)
    return dashboards.daily_volume_by_payment(
        _read_filtered_trips(spark, data_dir, selection, from_totals),
        payment_types,
        as_of,
    )


DAILY_VOLUME_BY_PAYMENT_SQL = f"""
    SELECT *, sum(trips) OVER (PARTITION BY trip_date)::BIGINT AS day_trips
    FROM (SELECT {DAY} AS trip_date, payment_type_name AS payment, count(*) AS trips
          FROM {TRIPS_WITH_PAYMENT_NAME} WHERE pickup_datetime >= '2024-01-01' GROUP BY ALL)
"""


def top_zones(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return the top ten pickup zones by revenue, for the ``as_of`` date and for all time."""
    zones = read_table(spark, data_dir, ZONES)
    return dashboards.top_zones(
        _read_filtered_trips(spark, data_dir, selection, from_totals),
        zones,
        as_of.date(),
    )


TOP_ZONES_SQL = f"""
    WITH periods AS (
        SELECT 'all' AS period, * FROM trips UNION ALL SELECT 'today', * FROM trips WHERE {DAY} = '2024-01-30'
    ), earnings AS (
        SELECT period, pickup_location_id AS location_id, count(*) AS trips, {REVENUE} AS revenue
        FROM periods WHERE pickup_location_id IS NOT NULL GROUP BY ALL
    )
    SELECT period, row_number() OVER (PARTITION BY period ORDER BY revenue DESC, location_id)::INT AS position,
           location_id, zone, trips, revenue
    FROM earnings LEFT JOIN zones USING (location_id) QUALIFY position <= 10
"""


def fare_scatter(
    spark: SparkSession, data_dir: str, selection: DashboardFilters = ALL_TRIPS
) -> DataFrame:
    """Return trip counts per payment code, binned by fare and distance and by fare and duration."""
    return dashboards.fare_scatter(_read_filtered_trips(spark, data_dir, selection))


FARE_SCATTER_SQL = """
    SELECT axis, x_from::BIGINT AS x_from, floor(fare_amount / 5)::BIGINT * 5 AS fare_from, payment_type,
           count(*) AS trips
    FROM (SELECT 'distance' AS axis, floor(trip_distance) AS x_from, * FROM trips
          UNION ALL SELECT 'duration', floor(trip_duration_minutes / 5) * 5, * FROM trips)
    WHERE x_from IS NOT NULL GROUP BY ALL
"""


def target_gauges(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Compare tip percentage, on-time rate and revenue per trip with their targets."""
    return dashboards.target_gauges(
        _read_filtered_trips(spark, data_dir, selection), targets
    )


_ON_TIME_RATE = ratio(
    "100 * " + count_where("trip_duration_minutes <= 30"),
    "count(trip_duration_minutes)",
    15,
)
TARGET_GAUGES_SQL = f"""
    SELECT metric, actual, target::DECIMAL(15,2) AS target, actual >= target AS met
    FROM (SELECT 'tip_percentage' AS metric, {tip_percentage()} AS actual, 15 AS target FROM trips
          UNION ALL SELECT 'on_time_rate', {_ON_TIME_RATE}, 90 FROM trips
          UNION ALL SELECT 'revenue_per_trip', {mean("total_amount", 15)}, 25 FROM trips)
"""


def trip_drilldown(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = DRILLDOWN_SELECTION,
) -> DataFrame:
    """Return the individual trips that match ``selection``."""
    return dashboards.trip_drilldown(
        _read_filtered_trips(spark, data_dir, selection),
        read_table(spark, data_dir, ZONES),
    )


TRIP_DRILLDOWN_SQL = f"""
    SELECT trip_id, pickup_datetime, dropoff_datetime, origin.borough, origin.zone AS pickup_zone,
           destination.zone AS dropoff_zone, payment_type, passenger_count, trip_distance,
           trip_duration_minutes, fare_amount, tip_amount, total_amount
    FROM trips JOIN zones origin ON origin.location_id = pickup_location_id
         LEFT JOIN zones destination ON destination.location_id = dropoff_location_id
    WHERE {DAY} BETWEEN '2023-12-15' AND '2024-01-15' AND payment_type IN (1, 2)
      AND {normalise_text("origin.borough")} = 'corvane'
"""


def zone_trip_counts(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = MAP_SELECTION,
    from_totals: bool = False,
) -> DataFrame:
    """Count the pickups that match ``selection`` for every zone on the map."""
    trips = _read_filtered_trips(spark, data_dir, selection, from_totals)
    return dashboards.zone_trip_counts(trips, read_table(spark, data_dir, ZONES))


ZONE_TRIP_COUNTS_SQL = f"""
    SELECT location_id, zone, borough, count(trip_id) AS trips
    FROM zones LEFT JOIN trips
      ON pickup_location_id = location_id AND payment_type = 1 AND {DAY} BETWEEN '2024-01-01' AND '2024-01-31'
    GROUP BY ALL
"""


def hour_weekday_matrix(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return trip counts by hour and weekday for the heatmap."""
    return dashboards.hour_weekday_matrix(
        _read_filtered_trips(spark, data_dir, selection, from_totals)
    )


HOUR_WEEKDAY_MATRIX_SQL = f"""
    SELECT clock::INT AS hour, {count_where("day = 1")} AS monday, {count_where("day = 2")} AS tuesday,
           {count_where("day = 3")} AS wednesday, {count_where("day = 4")} AS thursday,
           {count_where("day = 5")} AS friday, {count_where("day = 6")} AS saturday,
           {count_where("day = 7")} AS sunday
    FROM range(24) hours (clock)
         LEFT JOIN (SELECT {HOUR} AS clock, isodow(pickup_datetime) AS day FROM trips) USING (clock)
    GROUP BY ALL
"""


def hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = TREND_SELECTION,
    from_totals: bool = False,
) -> DataFrame:
    """Return a gap-filled hourly revenue series. ``selection`` must set both ``first_day`` and ``last_day``."""
    if selection.first_day is None or selection.last_day is None:
        raise ValueError("an unbroken series needs a first and a last day")
    trips = _read_filtered_trips(spark, data_dir, selection, from_totals)
    return dashboards.hourly_revenue(trips, selection.first_day, selection.last_day)


HOURLY_REVENUE_SQL = f"""
    SELECT clock::DATE AS trip_date, hour(clock)::INT AS trip_hour, count(trip_id) AS trips,
           {REVENUE} AS revenue, {mean("fare_amount")} AS avg_fare, {mean("tip_amount")} AS avg_tip
    FROM range(TIMESTAMP '2023-09-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR) hours (clock)
         LEFT JOIN trips ON date_trunc('hour', pickup_datetime) = clock
    GROUP BY ALL
"""


def payment_share(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return trip share and tip percentage by payment type name."""
    payment_types = read_table(spark, data_dir, PAYMENT_TYPES)
    return dashboards.payment_share(
        _read_filtered_trips(spark, data_dir, selection, from_totals), payment_types
    )


PAYMENT_SHARE_SQL = f"""
    SELECT payment_type_name AS payment, count(*) AS trips,
           {ratio("100 * count(*)", "(SELECT count(*) FROM trips)", 5)} AS share_pct,
           {tip_percentage()} AS tip_pct
    FROM {TRIPS_WITH_PAYMENT_NAME} GROUP BY payment
"""


def monthly_payment_shift(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return the month-over-month change in trip share by payment type name."""
    payment_types = read_table(spark, data_dir, PAYMENT_TYPES)
    return dashboards.monthly_payment_shift(
        _read_filtered_trips(spark, data_dir, selection, from_totals), payment_types
    )


MONTHLY_PAYMENT_SHIFT_SQL = f"""
    WITH counts AS (
        SELECT date_trunc('month', pickup_datetime) AS month, payment_type_name AS payment, count(*) AS n
        FROM {TRIPS_WITH_PAYMENT_NAME} GROUP BY ALL
    ), grid AS (
        SELECT *, unnest((SELECT list(DISTINCT payment) FROM counts)) AS payment
        FROM (SELECT month, sum(n) AS month_trips FROM counts GROUP BY month)
    ), shares AS (
        SELECT grid.month, grid.payment, coalesce(n, 0) AS trips,
               {ratio("100 * coalesce(n, 0)", "month_trips", 5)} AS share_pct
        FROM grid LEFT JOIN counts ON counts.month = grid.month AND counts.payment IS NOT DISTINCT FROM grid.payment
    )
    SELECT strftime(now.month, '%Y-%m') AS year_month, now.payment, now.trips, now.share_pct,
           (now.share_pct - earlier.share_pct)::DECIMAL(5,2) AS change_points
    FROM shares now LEFT JOIN shares earlier
      ON earlier.month + INTERVAL 1 MONTH = now.month AND earlier.payment IS NOT DISTINCT FROM now.payment
"""


def month_over_month(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return the month-over-month change in trip count and revenue."""
    return dashboards.month_over_month(
        _read_filtered_trips(spark, data_dir, selection, from_totals)
    )


MONTH_OVER_MONTH_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', pickup_datetime) AS month, count(*) AS trips, {REVENUE} AS revenue
        FROM trips GROUP BY ALL
    )
    SELECT strftime(now.month, '%Y-%m') AS year_month, now.trips, now.revenue,
           now.trips - earlier.trips AS trips_change,
           (now.revenue - earlier.revenue)::DECIMAL(15,2) AS revenue_change,
           {ratio("100 * trips_change", "earlier.trips", 15)} AS trips_change_pct,
           {ratio("100 * (100 * revenue_change)::HUGEINT", "100 * earlier.revenue", 15)} AS revenue_change_pct
    FROM months now LEFT JOIN months earlier ON earlier.month + INTERVAL 1 MONTH = now.month
"""


def dashboard_filter_totals(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters = ALL_TRIPS,
    from_totals: bool = False,
) -> DataFrame:
    """Return KPIs for every combination of date, borough and payment code, with subtotals."""
    zones = read_table(spark, data_dir, ZONES)
    return dashboards.dashboard_filter_totals(
        _read_filtered_trips(spark, data_dir, selection, from_totals), zones
    )


DASHBOARD_FILTER_TOTALS_SQL = f"""
    SELECT grouping({DAY}, borough, payment_type)::INT AS rolled_up, {DAY} AS trip_date, borough, payment_type,
           count(*) AS trips, {REVENUE} AS revenue, count(DISTINCT pickup_location_id) AS active_zones,
           {mean("fare_amount")} AS avg_fare
    FROM {TRIPS_WITH_ZONE} GROUP BY CUBE ({DAY}, borough, payment_type) HAVING count(*) > 0
"""


def dashboards_from_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one metric per item for six datasets, unfiltered and filtered, from one stored hourly totals table."""
    store = Store.scratch(spark, "totals")
    trips, zones, payment_types = read_tables(
        spark, data_dir, TRIPS, ZONES, PAYMENT_TYPES
    )
    write_totals(store, HOURLY_TOTALS, trips)
    totals = totals_as_trips(store.read(HOURLY_TOTALS))
    date_range = [
        day or as_of.date()
        for day in totals.agg(F.min("trip_date"), F.max("trip_date")).first()
    ]
    as_of_hour = as_of.replace(minute=0, second=0, microsecond=0)

    def append_hour(label: Column | str, hour_column: str) -> Column:
        return F.concat_ws(" ", label, F.lpad(hour_column, 2, "0"))

    def build_datasets(
        selection_name: str, selection: DashboardFilters
    ) -> Iterator[DataFrame]:
        filtered = dashboards.filter_trips(totals, zones, selection)
        heatmap = (
            dashboards.hour_weekday_matrix(filtered)
            .unpivot("hour", None, "day", "trips")
            .filter("trips > 0")
        )
        hourly_series = dashboards.hourly_revenue(filtered, *date_range).filter(
            "trips > 0"
        )
        ranked_zones = dashboards.top_zones(filtered, zones, as_of.date()).filter(
            "period = 'all'"
        )
        kpis = dashboards.kpi_cards(filtered, as_of_hour).withColumnRenamed(
            "total_trips", "trips"
        )
        datasets = {
            "hourly_revenue": (
                hourly_series,
                append_hour("trip_date", "trip_hour"),
                F.col("avg_fare"),
            ),
            "month_over_month": (
                dashboards.month_over_month(filtered),
                F.col("year_month"),
                F.col("revenue"),
            ),
            "top_zones": (ranked_zones, F.col("location_id"), F.col("revenue")),
            "hour_weekday_matrix": (
                heatmap,
                append_hour(F.initcap("day"), "hour"),
                F.lit(None),
            ),
            "payment_share": (
                dashboards.payment_share(filtered, payment_types),
                F.col("payment"),
                F.col("tip_pct"),
            ),
            "kpi_cards": (kpis, F.lit(None), F.col("avg_duration")),
        }
        for dataset, (df, item, metric) in datasets.items():
            yield df.select(
                F.lit(selection_name),
                F.lit(dataset),
                item.cast("string"),
                "trips",
                metric.cast(WIDE_REVENUE),
            )

    results = [
        *build_datasets("all", ALL_TRIPS),
        *build_datasets("filtered", DRILLDOWN_SELECTION),
    ]
    return reduce(DataFrame.union, results).toDF(
        "selection", "dataset", "item", "trips", "figure"
    )


_SELECTED_TRIPS = {
    "all": f"(FROM {TRIPS_WITH_PAYMENT_NAME})",
    "filtered": f"""(
        FROM {TRIPS_WITH_PAYMENT_NAME} WHERE {DAY} BETWEEN '2023-12-15' AND '2024-01-15' AND payment_type IN (1, 2)
        AND pickup_location_id IN (SELECT location_id FROM zones WHERE {normalise_text("borough")} = 'corvane'))""",
}

# Dataset name -> (item expression, metric expression, trailing SQL clauses).
_DATASET_ITEMS = {
    "hourly_revenue": (
        "strftime(pickup_datetime, '%Y-%m-%d %H')",
        mean("fare_amount"),
        "GROUP BY item",
    ),
    "month_over_month": (
        "strftime(pickup_datetime, '%Y-%m')",
        REVENUE,
        "GROUP BY item",
    ),
    "top_zones": (
        "pickup_location_id",
        REVENUE,
        "WHERE item NOTNULL GROUP BY pickup_location_id ORDER BY figure DESC, pickup_location_id LIMIT 10",
    ),
    "hour_weekday_matrix": (
        "strftime(pickup_datetime, '%A %H')",
        "NULL",
        "GROUP BY item",
    ),
    "payment_share": ("payment_type_name", tip_percentage(), "GROUP BY item"),
    "kpi_cards": (
        "NULL",
        mean("trip_duration_minutes", 15),
        "WHERE pickup_datetime >= '2024-01-29 12:00' AND pickup_datetime < '2024-01-30 12:00'",
    ),
}

DASHBOARDS_FROM_TOTALS_SQL = " UNION ALL ".join(
    f"""(SELECT '{selection}' AS selection, '{dataset}' AS dataset, ({item})::TEXT AS item, count(*) AS trips,
                ({metric})::DECIMAL(32,2) AS figure FROM {subquery} {clauses})"""
    for selection, subquery in _SELECTED_TRIPS.items()
    for dataset, (item, metric, clauses) in _DATASET_ITEMS.items()
)


def _read_filtered_trips(
    spark: SparkSession,
    data_dir: str,
    selection: DashboardFilters,
    from_totals: bool = False,
) -> DataFrame:
    trips = read_trips_or_totals(spark, data_dir, from_totals)
    return dashboards.filter_trips(trips, read_table(spark, data_dir, ZONES), selection)
