"""The five dashboard views.

The views are defined in Spark SQL because the catalog stores the query text and resolves it on every
read. They therefore reflect later loads, and any SQL client of the catalog can query them. A view
created from a DataFrame would keep using its original file listing.

In these views ``avg_fare`` is the mean *total amount*, and ``avg_tip_pct`` is the mean of the per-trip tip
rates. The reports and summaries use the metered fare and a ratio of means instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.functions.amounts import to_hundredths_sql
from tripmetrics.schemas import REVENUE, WIDE_REVENUE

ANOMALY_DEVIATIONS = 3
ANOMALY_LIMIT = 1000

# Labels for the payment_split view. They are independent of the payment lookup table and differ from it.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "App or digital",
}
OTHER_PAYMENT_LABEL = "Other"


def _mean_sql(column: str) -> str:
    return f"CAST(try_divide(0.01 * sum({to_hundredths_sql(column)}), count({column})) AS DECIMAL(10,2))"


_TOTAL = f"0.01 * sum({to_hundredths_sql('total_amount')})"
_REVENUE = f"CAST({_TOTAL} AS {REVENUE})"

# Round to nine decimal places first to remove floating-point error, so exact halves round correctly.
_MEAN_TIP_RATE = (
    "CAST(CAST(100 * avg(try_divide(double(tip_amount), double(fare_amount))) AS DECIMAL(25,9))"
    " AS DECIMAL(15,1))"
)

_LABELS = ", ".join(f"{code}L, '{label}'" for code, label in PAYMENT_LABELS.items())

_CENTS = "CAST(total_amount * 100 AS DECIMAL(10,0))"

# Trips with the same zone and total amount share a z-score, so only distinct pairs are scored.
# The top N pairs, with ties broken by lowest trip ID, cover all of the top N trips. That limit
# bounds the broadcast size, and trip-level rows are never shuffled. The z-score is computed as
# |n * x - sum| / sqrt(n * squares - sum^2) on integer cents, so a score of exactly 3 has no rounding error.
# HAVING is always true. It stops Spark pruning either aggregate, so both references to amounts share one scan.
_ANOMALIES = f"""
    WITH amounts AS (
        SELECT pickup_location_id, total_amount, count(*) AS trips, min(trip_id) AS first_id
        FROM {{trips}}
        WHERE pickup_location_id IS NOT NULL AND total_amount IS NOT NULL
        GROUP BY pickup_location_id, total_amount
        HAVING trips > 0 AND first_id IS NOT NULL
    ), sums AS (
        SELECT pickup_location_id, sum(trips) AS n, sum(trips * {_CENTS}) AS cents_sum,
               sum(trips * {_CENTS} * {_CENTS}) AS squares
        FROM amounts
        GROUP BY pickup_location_id
    ), scores AS (
        SELECT *, try_divide(abs(n * {_CENTS} - cents_sum), spread) AS z
        FROM amounts
        JOIN (SELECT *, sqrt(n * squares - cents_sum * cents_sum) AS spread FROM sums) USING (pickup_location_id)
    ), top_amounts AS (
        SELECT pickup_location_id, total_amount, CAST(z AS DECIMAL(10,2)) AS z_score
        FROM scores
        WHERE z > {ANOMALY_DEVIATIONS}
        ORDER BY z_score DESC, first_id
        LIMIT {ANOMALY_LIMIT}
    )
    SELECT /*+ BROADCAST(top_amounts) */
           trip_id AS id, pickup_datetime, pickup_location_id AS zone_id, total_amount AS fare,
           trip_distance, payment_type, z_score
    FROM {{trips}} JOIN top_amounts USING (pickup_location_id, total_amount)
    ORDER BY z_score DESC, id
    LIMIT {ANOMALY_LIMIT}
"""

# Each definition uses {trips} as a placeholder for the trips table.
VIEWS = {
    "daily_revenue": f"""
        SELECT to_date(pickup_datetime) AS day, count(*) AS trips, {_REVENUE} AS revenue,
               {_mean_sql("total_amount")} AS avg_fare, {_MEAN_TIP_RATE} AS avg_tip_pct
        FROM {{trips}} GROUP BY ALL ORDER BY day
    """,
    "hourly_patterns": f"""
        SELECT hour(pickup_datetime) AS hour,
               date_format(to_date(max(pickup_datetime)), 'EEEE') AS day_name,
               count(*) AS trips, {_REVENUE} AS revenue,
               CAST(try_divide(1.0 * sum(trip_duration_minutes), count(trip_duration_minutes))
                    AS DECIMAL(15,1)) AS avg_duration_mins
        FROM {{trips}} GROUP BY hour(pickup_datetime), weekday(pickup_datetime)
    """,
    "zone_summary": f"""
        SELECT pickup_location_id AS zone_id, count(*) AS trips, {_mean_sql("total_amount")} AS avg_fare,
               {_mean_sql("trip_distance")} AS avg_distance_miles, {_MEAN_TIP_RATE} AS avg_tip_pct,
               {_REVENUE} AS total_revenue
        FROM {{trips}} WHERE fare_amount > 0 GROUP BY ALL ORDER BY trips DESC
    """,
    "payment_split": f"""
        SELECT coalesce(try_element_at(map({_LABELS}), payment_type), '{OTHER_PAYMENT_LABEL}')
                   AS payment_label,
               count(*) AS trips, CAST({_TOTAL} AS {WIDE_REVENUE}) AS revenue, {_mean_sql("tip_amount")} AS avg_tip
        FROM {{trips}} GROUP BY payment_type
    """,
    "anomalies": _ANOMALIES,
}


def query_view(trips: DataFrame, name: str) -> DataFrame:
    """Run the query for view ``name`` against ``trips``."""
    return trips.sparkSession.sql(VIEWS[name], trips=trips)


def publish_view(
    spark: SparkSession,
    name: str,
    definition: str,
    trips_table: str,
    database: str | None = None,
) -> None:
    """Create or replace a view over ``trips_table``. The view is temporary unless ``database`` is given."""
    target = f"VIEW `{database}`.{name}" if database else f"TEMPORARY VIEW {name}"
    spark.sql(f"CREATE OR REPLACE {target} AS {definition.format(trips=trips_table)}")
