"""The five dashboard views. Each query registers a session-scoped temp view and reads from it."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators.views import VIEWS, publish_view, query_view
from tripmetrics.plans.sql_parts import (
    DAY,
    DAY_NAME,
    HOUR,
    REVENUE,
    WIDE_REVENUE,
    mean,
    ratio,
)
from tripmetrics.schemas import TRIPS
from tripmetrics.sources.dataset import read_table, table_path

# Truncate each rate to 24 decimal places and round the sum to 12, so exact halves still round correctly.
_TIP_RATE = "(tip_amount * 100)::HUGEINT * '1e26'::HUGEINT // nullif(fare_amount * 100, 0)::HUGEINT"
_MEAN_TIP_RATE = ratio(
    f"(sum({_TIP_RATE}) + sign(sum({_TIP_RATE})) * 500000000000) // 1000000000000",
    f"count({_TIP_RATE})::HUGEINT * 1000000000000",
    precision=15,
    scale=1,
)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, average total amount and average tip rate per day."""
    return _publish_and_read_view(spark, data_dir, "daily_revenue")


DAILY_REVENUE_SQL = f"""
    SELECT {DAY} AS day, count(*) AS trips, {REVENUE} AS revenue, {mean("total_amount")} AS avg_fare,
           {_MEAN_TIP_RATE} AS avg_tip_pct
    FROM trips GROUP BY ALL
"""


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average duration by hour and day of week."""
    return _publish_and_read_view(spark, data_dir, "hourly_patterns")


HOURLY_PATTERNS_SQL = f"""
    SELECT {HOUR} AS hour, {DAY_NAME} AS day_name, count(*) AS trips, {REVENUE} AS revenue,
           {mean("trip_duration_minutes", 15, 1)} AS avg_duration_mins
    FROM trips GROUP BY ALL
"""


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, distance and tip metrics per pickup location for trips with a positive fare."""
    return _publish_and_read_view(spark, data_dir, "zone_summary")


ZONE_SUMMARY_SQL = f"""
    SELECT pickup_location_id AS zone_id, count(*) AS trips, {mean("total_amount")} AS avg_fare,
           {mean("trip_distance")} AS avg_distance_miles, {_MEAN_TIP_RATE} AS avg_tip_pct,
           {REVENUE} AS total_revenue
    FROM trips WHERE fare_amount > 0 GROUP BY ALL
"""


def payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average tip per payment type. Multiple types may be labeled Other."""
    return _publish_and_read_view(spark, data_dir, "payment_split")


PAYMENT_SPLIT_SQL = f"""
    SELECT coalesce(any_value(label), 'Other') AS payment_label, count(*) AS trips, {WIDE_REVENUE} AS revenue,
           {mean("tip_amount")} AS avg_tip
    FROM trips LEFT JOIN (
        VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'App or digital')
    ) labels (payment_type, label) USING (payment_type)
    GROUP BY payment_type
"""


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 trips by z-score whose total is over three standard deviations from the zone mean."""
    return _publish_and_read_view(spark, data_dir, "anomalies")


ANOMALIES_SQL = """
    WITH moments AS (
        SELECT *, count(*) OVER peers * cents - sum(cents) OVER peers AS gap,
               count(*) OVER peers * sum(cents * cents) OVER peers
                   - sum(cents) OVER peers * sum(cents) OVER peers AS scatter
        FROM (SELECT *, (total_amount * 100)::HUGEINT AS cents FROM trips WHERE pickup_location_id NOTNULL)
        WINDOW peers AS (PARTITION BY pickup_location_id)
    )
    SELECT trip_id AS id, pickup_datetime, pickup_location_id AS zone_id, total_amount AS fare, trip_distance,
           payment_type, (round(100 * abs(gap) / sqrt(scatter)) / 100)::DECIMAL(10,2) AS z_score
    FROM moments WHERE gap * gap > 9 * scatter
    QUALIFY row_number() OVER (ORDER BY z_score DESC, id) <= 1000
"""


def _publish_and_read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Register and read a view over the trips path, so every read re-lists the files.

    The view requires at least one file. If there are none, query the empty table directly.
    """
    path = table_path(data_dir, TRIPS).replace("`", "``")
    try:
        publish_view(spark, name, VIEWS[name], f"parquet.`{path}`")
    except AnalysisException:
        trips = read_table(spark, data_dir, TRIPS)
        if trips.inputFiles():
            raise
        spark.catalog.dropTempView(name)
        return query_view(trips, name)
    return spark.table(name)
