"""Previews of the jobs that modify a store.

Each preview runs the actual job against a copy of its target table in a scratch store and returns
the result for inspection.
"""

from datetime import date, datetime
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics import schemas
from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.jobs import loads, refresh, repairs, setup
from tripmetrics.operators.cleaning import clean_raw
from tripmetrics.operators.lookups import canonical_name
from tripmetrics.operators.summaries import SUMMARIES
from tripmetrics.plans.sql_parts import (
    CLEAN_TRIPS,
    DAY,
    TRIPS_WITH_ROUTE_NAMES,
    WIDE_REVENUE,
    parse_warehouse_code,
    count_where,
    minutes,
    ratio,
)
from tripmetrics.schemas import (
    CLEAN_COLUMNS,
    CSV_LINES,
    LOAD_ID_COLUMN,
    METER_COLUMNS,
    LINEAGE_COLUMNS,
    PAYMENT_TYPES,
    RAW_TRIPS,
    RIDE_KEY,
    TRIPS,
    WAREHOUSE_TRIPS,
    ZONE_FEED,
    ZONES,
    Table,
)
from tripmetrics.sources import csv_files
from tripmetrics.sources.dataset import read_table, read_tables, table_path
from tripmetrics.sources.store import Store

_MAIN_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_minutes",
)
_MERGED_COLUMNS = tuple(
    name for name in _MAIN_COLUMNS if name in (*RIDE_KEY, "tip_amount", "total_amount")
)

# The column that holds the pickup zone name in each summary table.
_ZONE_COLUMNS = {
    schemas.DAILY_ZONE_METRICS: "zone_name",
    schemas.ZONE_HEATMAP: "zone",
    schemas.ROUTE_EFFICIENCY: "pickup_zone",
}

# Select list of cleaned main columns and validation predicate for source rows with decimal amounts.
_CLEAN_DECIMALS = f"""
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    TRY_CAST(round(trip_distance, 2) AS DECIMAL(10,2)) AS trip_distance, pickup_location_id, dropoff_location_id,
    payment_type, least(fare_amount, 500)::DECIMAL(10,2) AS fare_amount,
    least(greatest(tip_amount, 0), 200)::DECIMAL(10,2) AS tip_amount,
    least(total_amount, 500)::DECIMAL(10,2) AS total_amount, {minutes()}::INT AS trip_duration_minutes"""
_VALID_DECIMALS = f"""
    vendor_id NOTNULL AND payment_type NOTNULL AND {minutes()} BETWEEN 1 AND 300
    AND COLUMNS(['fare_amount', 'total_amount', 'trip_distance', 'passenger_count']) > 0"""


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips from all monthly source files, without IDs or audit columns."""
    return clean_raw(read_table(spark, data_dir, RAW_TRIPS))


CLEANED_TRIPS_SQL = f"SELECT * EXCLUDE (file_month) FROM {CLEAN_TRIPS}"


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 1, 1),
    last_day: date = date(2019, 12, 31),
) -> DataFrame:
    """Backfill from the warehouse table and return the loaded trips."""
    store = Store.scratch(spark, "warehouse")
    source_path = table_path(data_dir, WAREHOUSE_TRIPS)
    loads.backfill_from_warehouse(
        store, source_path, first_day, last_day
    ).raise_on_failure()
    return store.read(TRIPS).select(*_MAIN_COLUMNS, "revenue_per_minute")


WAREHOUSE_BACKFILL_SQL = f"""
    SELECT {_CLEAN_DECIMALS}, {ratio("coded.fare_amount * 10000", f"10000 * {minutes()}", scale=4)}
               AS revenue_per_minute
    FROM (SELECT * REPLACE (
              {parse_warehouse_code("vendor_id")} AS vendor_id, {parse_warehouse_code("payment_type")} AS payment_type,
              {parse_warehouse_code("pickup_location_id")} AS pickup_location_id,
              {parse_warehouse_code("dropoff_location_id")} AS dropoff_location_id)
          FROM warehouse_trips WHERE {DAY} BETWEEN '2019-01-01' AND '2019-12-31') coded
    WHERE {_VALID_DECIMALS}
"""


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines and return the resulting trips with their lineage columns."""
    store = Store.scratch(spark, "csv")
    loads.load_csv_lines(
        store, read_table(spark, data_dir, CSV_LINES), "lines"
    ).raise_on_failure()
    return store.read(TRIPS).select(*LINEAGE_COLUMNS, *_MAIN_COLUMNS)


_SPLIT_LINES = r"""(
    SELECT *,
           [nullif(regexp_replace(piece, '^"(.*)"$', '\1'), '') FOR piece IN split(line_text, ',')] AS fields,
           len(fields) = 16 AND list_bool_and([
               CASE WHEN field IS NULL THEN true
                    WHEN place IN (2, 3) THEN field IS NOT DISTINCT FROM
                        strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                    WHEN place IN (1, 4, 6, 7, 8) THEN field SIMILAR TO '[0-9]{1,9}'
                    ELSE field SIMILAR TO '-?[0-9]{1,8}(\.[0-9]{1,2})?' END
               FOR field, place IN fields]) AS well_formed
    FROM trip_csv_lines)"""

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(fields[{position}] AS {data_type.removesuffix('_ntz')}) AS {name}"
    for position, (name, data_type) in enumerate(
        list(CLEAN_COLUMNS.items())[:16], start=1
    )
)

CSV_LOAD_SQL = f"""
    SELECT file_name, line_no, {_CLEAN_DECIMALS}
    FROM (SELECT file_name, line_no, {_TYPED_FIELDS} FROM {_SPLIT_LINES} WHERE line_no <> 1 AND well_formed)
    WHERE {_VALID_DECIMALS}
"""


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and duplicate lines per CSV file before loading."""
    return csv_files.check_files(read_table(spark, data_dir, CSV_LINES))


CSV_FILE_CHECK_SQL = f"""
    SELECT file_name, {count_where("is_data")} AS data_lines,
           {count_where("is_data AND NOT well_formed")} AS malformed_lines,
           min(line_no) FILTER (is_data AND NOT well_formed) AS first_malformed,
           {count_where("is_data AND well_formed")} - count(DISTINCT line_text) FILTER (is_data AND well_formed)
               AS repeated_lines
    FROM (SELECT *, line_no <> 1 AS is_data FROM {_SPLIT_LINES}) GROUP BY ALL
"""


def merge_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source files and return all trips, labelled as inserted, updated or unchanged."""
    store = Store.scratch(spark, "merge")
    load_id = "merged"
    trips, raw_trips = read_tables(spark, data_dir, TRIPS, RAW_TRIPS)
    setup.import_trips(store, trips)
    started_at = datetime.now()
    repairs.merge_resent_trips(store, raw_trips, load_id).raise_on_failure()

    is_inserted = F.col(LOAD_ID_COLUMN) == load_id
    is_updated = F.col("updated_at").between(
        timestamp_ntz_literal(started_at), timestamp_ntz_literal(datetime.now())
    )
    return store.read(TRIPS).select(
        F.when(~is_inserted, F.col("trip_id")).alias("old_trip_id"),
        *_MERGED_COLUMNS,
        F.when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )


MERGE_RESENT_TRIPS_SQL = f"""
    WITH winners AS (
        FROM {CLEAN_TRIPS}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(RIDE_KEY)} ORDER BY total_amount DESC, tip_amount DESC) = 1
    )
    SELECT trip_id AS old_trip_id,
           {", ".join(f"coalesce(winners.{name}, trips.{name}) AS {name}" for name in _MERGED_COLUMNS)},
           CASE WHEN trip_id IS NULL THEN 'inserted'
                WHEN winners.vendor_id IS NULL THEN 'unchanged'
                WHEN winners.total_amount = trips.total_amount AND winners.tip_amount = trips.tip_amount
                    THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM trips FULL JOIN winners
      ON {" AND ".join(f"winners.{name} IS NOT DISTINCT FROM trips.{name}" for name in RIDE_KEY)}
"""


def remove_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips from repeated loads and return each removed row with the retained trip's ID."""
    store = Store.scratch(spark, "repair")
    setup.import_trips(store, read_table(spark, data_dir, TRIPS))
    repairs.remove_repeated_trips(store).raise_on_failure()
    removed_trips = store.read(repairs.REMOVED_TRIPS)
    return removed_trips.select(
        "trip_id", "kept_trip_id", "copies", "pickup_datetime", "total_amount"
    )


REMOVE_REPEATED_TRIPS_SQL = f"""
    SELECT trip_id, min(trip_id) OVER alike AS kept_trip_id, count(*) OVER alike AS copies, pickup_datetime,
           total_amount
    FROM trips WINDOW alike AS (PARTITION BY {", ".join(CLEAN_COLUMNS | METER_COLUMNS)})
    QUALIFY trip_id <> kept_trip_id
"""


def create_tables_and_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice to simulate a redeployment and return the payment lookup with new rows flagged."""
    store = Store.scratch(spark, "setup")
    existing_types = read_table(spark, data_dir, PAYMENT_TYPES)
    store.append(PAYMENT_TYPES, existing_types)
    setup.create_tables(store)
    setup.create_tables(store)
    return (
        store.read(PAYMENT_TYPES)
        .join(
            existing_types.select("payment_type_id", F.lit(True).alias("was_known")),
            "payment_type_id",
            "left",
        )
        .select(
            "payment_type_id", "payment_type_name", F.isnull("was_known").alias("added")
        )
    )


CREATE_TABLES_AND_PAYMENT_CODES_SQL = """
    SELECT payment_type_id, payment_type_name, false AS added FROM payment_types
    UNION ALL
    SELECT id, name, true
    FROM unnest(['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'])
         WITH ORDINALITY standard (name, id)
    WHERE id NOT IN (SELECT payment_type_id FROM payment_types)
"""


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone feed and return the zone lookup with the action applied to each location ID."""
    store = Store.scratch(spark, "zones")
    zones, feed = read_tables(spark, data_dir, ZONES, ZONE_FEED)
    store.append(ZONES, zones)
    actions = setup.load_zones(store, feed).select("location_id", "action")
    return store.read(ZONES).drop("created_at").join(actions, "location_id")


LOAD_ZONES_SQL = """
    WITH latest AS (
        FROM zone_feed
        WHERE location_id BETWEEN 1 AND 263 AND coalesce(length(zone), 0) <= 100
          AND greatest(length(borough), length(service_zone), 0) <= 50
        QUALIFY line_no = max(line_no) OVER (PARTITION BY location_id)
    )
    SELECT location_id, latest.borough, latest.zone, latest.service_zone,
           CASE WHEN zones.location_id IS NULL THEN 'inserted'
                WHEN (latest.borough, latest.zone, latest.service_zone)
                     IS DISTINCT FROM (zones.borough, zones.zone, zones.service_zone) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM latest LEFT JOIN zones USING (location_id)
    UNION ALL
    SELECT location_id, borough, zone, service_zone, 'unchanged' FROM zones ANTI JOIN latest USING (location_id)
"""


def apply_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the zone feed to the three summaries containing zone names and aggregate each by pickup zone."""
    store = Store.scratch(spark, "renaming")
    trips, zones, feed = read_tables(spark, data_dir, TRIPS, ZONES, ZONE_FEED)
    store.append(ZONES, zones)
    setup.import_trips(store, trips)
    refresh.refresh_summaries(store)
    setup.apply_zone_changes(store, feed)

    def read_zone_metrics(table: Table, zone_column: str) -> DataFrame:
        summary = SUMMARIES[table]
        return store.read(table).select(
            F.lit(table.name), zone_column, summary.trips_column, summary.revenue_column
        )

    metrics = reduce(
        DataFrame.union, starmap(read_zone_metrics, _ZONE_COLUMNS.items())
    ).toDF("table_name", "spelling", "n", "total")
    name_lookup = (
        store.read(ZONES)
        .select(F.col("zone").alias("spelling"), canonical_name("zone").alias("zone"))
        .distinct()
    )
    return (
        metrics.join(name_lookup, "spelling", "left")
        .groupBy("table_name", "zone")
        .agg(F.count("*"), F.sum("n"), F.sum("total").cast(schemas.WIDE_REVENUE))
        .toDF("table_name", "zone", "row_count", "trips", "revenue")
    )


APPLY_ZONE_CHANGES_SQL = f"""
    WITH updated AS ({LOAD_ZONES_SQL})
    SELECT table_name, pickup_zone AS zone, count(DISTINCT [detail]) AS row_count, count(*) AS trips,
           {WIDE_REVENUE} AS revenue
    FROM (SELECT *, unnest(['daily_zone_metrics', 'zone_heatmap', 'route_efficiency']) AS table_name,
                 unnest([concat({DAY}, '/', pickup_location_id), pickup_location_id::TEXT, dropoff_zone]) AS detail
          FROM {TRIPS_WITH_ROUTE_NAMES.replace("FROM zones", "FROM updated")})
    GROUP BY ALL
"""
