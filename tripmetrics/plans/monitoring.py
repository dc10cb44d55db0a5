"""Data quality and monitoring queries for stored trips, source files and load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.jobs.journal import Load
from tripmetrics.jobs.loads import REJECTED_TRIPS, quarantine_raw
from tripmetrics.jobs.logs import log_quality
from tripmetrics.operators import cleaning, quality, rides, runs
from tripmetrics.plans.inputs import read_trips_or_totals
from tripmetrics.plans.sql_parts import (
    CLEAN_TRIPS,
    DAY,
    RAW_MINUTES,
    RAW_RULES,
    YEAR_MONTH,
    TRIPS_WITH_ZONE,
    count_where,
    normalise_text,
    ratio,
)
from tripmetrics.schemas import (
    MONEY_COLUMNS,
    PAYMENT_TYPES,
    QUALITY_LOGS,
    RAW_TRIPS,
    RUN_LOGS,
    TRIPS,
    ZONES,
)
from tripmetrics.sources.dataset import read_table, read_tables
from tripmetrics.sources.store import Store

_INVALID_COUNTS = f"""
    {count_where("fare_amount < 0")} AS invalid_fares, {count_where("tip_amount < 0")} AS invalid_tips,
    {count_where("trip_duration_minutes <= 0")} AS invalid_duration"""


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid stored trips per day for the latest 90 pickup dates."""
    return quality.daily_quality(read_table(spark, data_dir, TRIPS))


DAILY_QUALITY_SQL = f"""
    SELECT {DAY} AS check_date, count(*) AS total_records, count(DISTINCT pickup_location_id) AS unique_zones,
           {_INVALID_COUNTS}, count(*) - count(pickup_location_id) AS null_pickup_zones
    FROM trips GROUP BY check_date QUALIFY rank() OVER (ORDER BY check_date DESC) <= 90
"""


def daily_quality_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid stored trips and distinct pickup zone names for every pickup date."""
    return quality.daily_quality_all(*read_tables(spark, data_dir, TRIPS, ZONES))


DAILY_QUALITY_ALL_SQL = f"""
    SELECT {DAY} AS date, count(*) AS total_records, count(DISTINCT zone) AS unique_zones, {_INVALID_COUNTS}
    FROM {TRIPS_WITH_ZONE} GROUP BY ALL
"""


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log daily quality checks of stored and raw trips to a scratch store and return the entries."""
    store = Store.scratch(spark, "quality")
    trips, raw_trips = read_tables(spark, data_dir, TRIPS, RAW_TRIPS)
    log_quality(store, TRIPS.name, trips)
    log_quality(store, RAW_TRIPS.name, quality.prepare_raw_for_checks(raw_trips))
    return store.read(QUALITY_LOGS).drop("log_id", "created_at", "run_id")


QUALITY_LOG_SQL = f"""
    WITH checked AS (
        SELECT 'trips' AS table_name, pickup_datetime, fare_amount::DOUBLE AS fare_amount,
               tip_amount::DOUBLE AS tip_amount, trip_duration_minutes, pickup_location_id
        FROM trips
        UNION ALL
        SELECT 'raw_trips', tpep_pickup_datetime, fare_amount, tip_amount, {RAW_MINUTES}, pulocationid
        FROM raw_trips
    )
    SELECT *, if(invalid_fares + invalid_tips + invalid_duration + null_zones = 0, 'PASS', 'FAIL') AS status
    FROM (SELECT table_name, {DAY} AS check_date, count(*) AS total_records, {_INVALID_COUNTS},
                 count(*) - count(pickup_location_id) AS null_zones
          FROM checked WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
"""


def dictionary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the codes, zone IDs and totals of stored trips against the data dictionary."""
    return quality.dictionary_checks(
        *read_tables(spark, data_dir, TRIPS, ZONES, PAYMENT_TYPES)
    )


_VIOLATIONS = {
    "vendor": "vendor_id NOT IN (1, 2)",
    "payment": "payment_type NOT IN (SELECT payment_type_id FROM payment_types)",
    "pickup_zone": "pickup_location_id NOTNULL AND pickup_location_id NOT IN (SELECT location_id FROM zones)",
    "dropoff_zone": "dropoff_location_id NOTNULL AND dropoff_location_id NOT IN (SELECT location_id FROM zones)",
    "flag": "store_and_fwd_flag NOT IN ('Y', 'y', 'N', 'n')",
    "total": "total_amount <> list_sum("
    "[fare_amount, extra, mta_tax, tip_amount, tolls_amount, congestion_surcharge, airport_fee])",
}
DICTIONARY_CHECKS_SQL = " UNION ALL ".join(f"""
    SELECT {YEAR_MONTH} AS year_month, '{rule}' AS rule_name, count(*) AS checked,
           {count_where("violated")} AS violations, min(trip_id) FILTER (violated) AS first_trip_id
    FROM (SELECT *, {violation} AS violated FROM trips) GROUP BY year_month
    """ for rule, violation in _VIOLATIONS.items())


def coverage_gaps(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Find ranges of consecutive hours with no pickups in the stored trips."""
    return quality.coverage_gaps(read_trips_or_totals(spark, data_dir, from_totals))


COVERAGE_GAPS_SQL = """
    WITH busy AS (SELECT DISTINCT date_trunc('hour', pickup_datetime) AS hour FROM trips)
    SELECT last.hour + INTERVAL 1 HOUR AS gap_start, following.hour AS gap_end,
           date_diff('hour', gap_start, gap_end) AS hours
    FROM busy last ASOF JOIN busy following ON last.hour < following.hour
    WHERE hours > 0
"""


def volume_alerts(
    spark: SparkSession, data_dir: str, from_totals: bool = False
) -> DataFrame:
    """Find days with anomalous trip volume relative to the same weekday in the previous four weeks."""
    return quality.volume_alerts(read_trips_or_totals(spark, data_dir, from_totals))


VOLUME_ALERTS_SQL = f"""
    WITH days AS (
        SELECT trip_date, count(trip_id) AS trips
        FROM (SELECT unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY))::DATE AS trip_date FROM trips)
             LEFT JOIN trips ON {DAY} = trip_date
        GROUP BY ALL
    )
    SELECT *, {ratio("100 * (2 * trips - 2 * usual_trips)", "2 * usual_trips", 15)} AS change_pct
    FROM (SELECT now.trip_date, now.trips, median(past.trips) AS usual_trips
          FROM (SELECT *, trip_date - unnest([7, 14, 21, 28]) AS earlier FROM days) now
               JOIN days past ON past.trip_date = earlier
          GROUP BY ALL HAVING count(*) = 4)
    WHERE abs(change_pct) > 25
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between pickup and ingestion by pickup month."""
    return quality.late_arrivals(read_table(spark, data_dir, TRIPS))


LATE_ARRIVALS_SQL = f"""
    SELECT {YEAR_MONTH} AS year_month, count(*) AS trips,
           {ratio("100 * " + count_where("delay <= 1"), "count(*)", 5)} AS within_1d_pct,
           {ratio("100 * " + count_where("delay <= 7"), "count(*)", 5)} AS within_7d_pct,
           {ratio("100 * " + count_where("delay <= 30"), "count(*)", 5)} AS within_30d_pct,
           max(delay)::INT AS longest_days
    FROM (SELECT *, created_at::DATE - {DAY} AS delay FROM trips WHERE created_at NOTNULL) GROUP BY ALL
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load stage's output rows and the clamped amounts per source file."""
    return cleaning.stage_counts(read_table(spark, data_dir, RAW_TRIPS))


STAGE_COUNTS_SQL = f"""
    SELECT file_month, count(*) AS source_rows, {count_where("extracted")} AS extracted_rows,
           {count_where("loaded")} AS loaded_rows,
           {count_where("loaded AND fare_amount > 500")} AS fares_capped,
           {count_where("loaded AND total_amount > 500")} AS totals_capped,
           {count_where("loaded AND isfinite(tip_amount) AND tip_amount NOT BETWEEN 0 AND 200")} AS tips_clamped
    FROM (SELECT *, {" AND ".join(predicate for rule, predicate in RAW_RULES.items() if rule != "required")} AS extracted,
                 extracted AND {RAW_RULES["required"]} AS loaded
          FROM raw_trips)
    GROUP BY ALL
"""


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric measure per source file: null, non-finite and negative counts, min and max."""
    return quality.source_profile(read_table(spark, data_dir, RAW_TRIPS))


SOURCE_PROFILE_SQL = f"""
    SELECT file_month, field, count(*) AS source_rows, count(*) - count(value) AS missing,
           {count_where("NOT isfinite(value)")} AS not_finite,
           {count_where("isfinite(value) AND value < 0")} AS negative,
           min(value) FILTER (isfinite(value)) AS lowest, max(value) FILTER (isfinite(value)) AS highest
    FROM raw_trips
    UNPIVOT INCLUDE NULLS (value FOR field IN (passenger_count, trip_distance, {", ".join(MONEY_COLUMNS)}))
    GROUP BY ALL
"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source rows in a scratch store and return each with its first failed rule."""
    store = Store.scratch(spark, "quarantine")
    quarantine_raw(Load(store), read_table(spark, data_dir, RAW_TRIPS))
    return cleaning.with_stored_names(store.read(REJECTED_TRIPS)).select(
        # An empty partition value reads back as null.
        F.coalesce("file_month", F.lit("")).alias("file_month"),
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "duration_minutes",
        "reason",
        "rules_broken",
    )


_FAULTS = ", ".join(
    f"if({predicate}, NULL, '{rule}')" for rule, predicate in RAW_RULES.items()
)
REJECTED_TRIPS_SQL = f"""
    SELECT file_month, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, pulocationid AS pickup_location_id,
           {RAW_MINUTES} AS duration_minutes, coalesce({_FAULTS}) AS reason,
           list_count([{_FAULTS}])::INT AS rules_broken
    FROM raw_trips WHERE rules_broken > 0
"""


def source_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, source rows not yet loaded and stored trips missing from the source."""
    return rides.reconcile(*read_tables(spark, data_dir, RAW_TRIPS, TRIPS))


_RIDE = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"
SOURCE_STORE_RECONCILIATION_SQL = f"""
    WITH sent AS (SELECT {_RIDE} FROM {CLEAN_TRIPS}), held AS (SELECT {_RIDE} FROM trips)
    SELECT {DAY} AS trip_date, {count_where("side = 'sent'")} AS source_rows,
           {count_where("side = 'held'")} AS stored_rows, {count_where("side = 'both'")} AS matched_rows,
           source_rows - matched_rows AS missing_rows, stored_rows - matched_rows AS extra_rows
    FROM (SELECT 'sent' AS side, * FROM sent UNION ALL SELECT 'held', * FROM held
          UNION ALL SELECT 'both', * FROM (FROM sent INTERSECT ALL FROM held))
    GROUP BY trip_date
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent load runs."""
    return runs.recent_runs(read_table(spark, data_dir, RUN_LOGS))


_RUNS = f"SELECT {', '.join(RUN_LOGS.columns)} FROM run_logs"
RECENT_RUNS_SQL = f"{_RUNS} QUALIFY row_number() OVER (ORDER BY execution_date DESC, log_id DESC) <= 10"


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed load runs, newest first."""
    return runs.failed_runs(read_table(spark, data_dir, RUN_LOGS))


FAILED_RUNS_SQL = f"{_RUNS} WHERE {normalise_text('status')} = 'failed'"


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate, record count and throughput of load runs."""
    return runs.run_health(read_table(spark, data_dir, RUN_LOGS))


RUN_HEALTH_SQL = f"""
    SELECT execution_date::DATE AS run_date, count(*) AS runs, {count_where("outcome = 'failed'")} AS failed_runs,
           {ratio("100 * failed_runs", "runs", 5)} AS failed_pct,
           coalesce(sum(records) FILTER (outcome = 'success'), 0)::BIGINT AS records_loaded,
           {ratio("sum(records) FILTER (measured)", "sum(seconds) FILTER (measured)", 15)} AS records_per_second,
           max(seconds) AS longest_seconds
    FROM (SELECT execution_date, {normalise_text("status")} AS outcome, records_loaded AS records,
                 execution_time_seconds AS seconds, outcome = 'success' AND records + seconds NOTNULL AS measured
          FROM run_logs)
    GROUP BY run_date
"""
