"""Schemas and partitioning for the tables shared by jobs and reports."""

from collections.abc import Mapping
from dataclasses import dataclass

AMOUNT = "decimal(10,2)"
REVENUE = "decimal(15,2)"
WIDE_REVENUE = "decimal(32,2)"
TIMESTAMP = "timestamp_ntz"

MONTH_COLUMN = "pickup_month"
LOAD_ID_COLUMN = "load_id"

# Full-refresh tables use this single partition, which Spark swaps only after the new rows are fully written.
PERIOD, ALL_TIME = "period", "all"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. Partition columns are strings and come after ``columns``."""

    name: str
    columns: Mapping[str, str]
    partitioned_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns, including partition columns."""
        return {**self.columns, **dict.fromkeys(self.partitioned_by, "string")}


# Charges added to the metered fare to make up the total amount.
EXTRA_CHARGE_COLUMNS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
MONEY_COLUMNS = ("fare_amount", *EXTRA_CHARGE_COLUMNS, "total_amount")

# Natural key of a ride, since source rows have no primary key.
RIDE_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
)

# The sixteen fields loaded from a source file, in CSV column order.
SOURCE_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": TIMESTAMP,
    "tpep_dropoff_datetime": TIMESTAMP,
    "passenger_count": "double",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(MONEY_COLUMNS, "double"),
}

# Source-to-target mapping for columns renamed on load.
STORED_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# The full source record, including the two fields that loads ignore.
RECORD_COLUMNS = {
    **SOURCE_COLUMNS,
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
}

# The eighteen columns of a cleaned trip.
CLEAN_COLUMNS = {
    "vendor_id": "bigint",
    "pickup_datetime": TIMESTAMP,
    "dropoff_datetime": TIMESTAMP,
    "passenger_count": "int",
    "trip_distance": AMOUNT,
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(MONEY_COLUMNS, AMOUNT),
    "trip_duration_minutes": "int",
    "revenue_per_minute": "decimal(10,4)",
}

# Columns that must be non-null in every stored trip.
REQUIRED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "payment_type",
    "fare_amount",
    "total_amount",
)

# Populated only for imported historical trips.
METER_COLUMNS = {"rate_code_id": "bigint", "store_and_fwd_flag": "string"}

# file_name is populated for trips from monthly and CSV files, line_no only for CSV files.
LINEAGE_COLUMNS = {"file_name": "string", "line_no": "bigint"}

# Diagnostics recorded for rows rejected during cleaning.
REJECTION_COLUMNS = {
    "duration_minutes": "bigint",
    "reason": "string",
    "rules_broken": "int",
}

ZONE_TEXT_COLUMNS = {"borough": "string", "zone": "string", "service_zone": "string"}


# Source tables

RAW_TRIPS = Table("raw_trips", {"file_month": "string", **RECORD_COLUMNS})

WAREHOUSE_TRIPS = Table(
    "warehouse_trips",
    {
        "vendor_id": "string",
        "pickup_datetime": TIMESTAMP,
        "dropoff_datetime": TIMESTAMP,
        "passenger_count": "int",
        "trip_distance": "decimal(12,4)",
        "pickup_location_id": "string",
        "dropoff_location_id": "string",
        "payment_type": "string",
        **dict.fromkeys(MONEY_COLUMNS, "decimal(12,4)"),
    },
)

CSV_LINES = Table("trip_csv_lines", {**LINEAGE_COLUMNS, "line_text": "string"})

ZONE_FEED = Table(
    "zone_feed", {"line_no": "bigint", "location_id": "bigint", **ZONE_TEXT_COLUMNS}
)


# Trips and lookup tables

TRIPS = Table(
    "trips",
    {
        "trip_id": "bigint",
        **CLEAN_COLUMNS,
        **METER_COLUMNS,
        **LINEAGE_COLUMNS,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    partitioned_by=(MONTH_COLUMN, LOAD_ID_COLUMN),
    sorted_by=("pickup_datetime",),
)

REMOVED_TRIPS = Table(
    "removed_trips",
    {**TRIPS.stored_columns, "kept_trip_id": "bigint", "copies": "bigint"},
    partitioned_by=("repair_id",),
)

ZONES = Table(
    "zones", {"location_id": "bigint", **ZONE_TEXT_COLUMNS, "created_at": TIMESTAMP}
)

PAYMENT_TYPES = Table(
    "payment_types",
    {
        "payment_type_id": "bigint",
        "payment_type_name": "string",
        "created_at": TIMESTAMP,
    },
)


# Log tables

RUN_LOGS = Table(
    "run_logs",
    {
        "log_id": "bigint",
        "execution_date": TIMESTAMP,
        "run_mode": "string",
        "records_loaded": "bigint",
        "execution_time_seconds": "int",
        "status": "string",
        "error_message": "string",
        "created_at": TIMESTAMP,
    },
)

QUALITY_LOGS = Table(
    "data_quality_logs",
    {
        "log_id": "bigint",
        "table_name": "string",
        "check_date": "date",
        "total_records": "bigint",
        "invalid_fares": "bigint",
        "invalid_tips": "bigint",
        "invalid_duration": "bigint",
        "null_zones": "bigint",
        "status": "string",
        "created_at": TIMESTAMP,
    },
    partitioned_by=("run_id",),
)


# Summary tables

DAILY_ZONE_METRICS = Table(
    "daily_zone_metrics",
    {
        "trip_date": "date",
        "pickup_location_id": "bigint",
        "zone_name": "string",
        "borough": "string",
        "total_trips": "bigint",
        "days_active": "int",
        "avg_distance": AMOUNT,
        "avg_duration_minutes": AMOUNT,
        "avg_fare": AMOUNT,
        "avg_tip": AMOUNT,
        "total_revenue": REVENUE,
        "revenue_per_trip": AMOUNT,
        "avg_passengers": AMOUNT,
        "max_fare": AMOUNT,
        "min_fare": AMOUNT,
        "credit_card_trips": "bigint",
        "cash_trips": "bigint",
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(MONTH_COLUMN,),
)

HOURLY_TRENDS = Table(
    "hourly_trends",
    {
        "trip_date": "date",
        "trip_hour": "int",
        "day_name": "string",
        "day_of_week": "int",
        "trip_volume": "bigint",
        "avg_distance": AMOUNT,
        "avg_duration_minutes": AMOUNT,
        "avg_fare": AMOUNT,
        "avg_tip": AMOUNT,
        "total_revenue": REVENUE,
        "avg_passengers": AMOUNT,
        "unique_zones": "int",
        "avg_tip_percentage": AMOUNT,
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(MONTH_COLUMN,),
)

PAYMENT_ANALYSIS = Table(
    "payment_analysis",
    {
        "trip_date": "date",
        "payment_type_name": "string",
        "transaction_count": "bigint",
        "avg_fare": AMOUNT,
        "avg_tip": AMOUNT,
        "tip_percentage": AMOUNT,
        "total_revenue": REVENUE,
        "avg_total_amount": AMOUNT,
        "max_tip": AMOUNT,
        "min_tip": AMOUNT,
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(MONTH_COLUMN,),
)

ROUTE_EFFICIENCY = Table(
    "route_efficiency",
    {
        "pickup_zone": "string",
        "dropoff_zone": "string",
        "pickup_borough": "string",
        "dropoff_borough": "string",
        "route_frequency": "bigint",
        "avg_distance": AMOUNT,
        "avg_duration_minutes": AMOUNT,
        "avg_fare": AMOUNT,
        "avg_tip": AMOUNT,
        "revenue_per_minute": "decimal(10,4)",
        "total_route_revenue": REVENUE,
        "days_active": "int",
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(PERIOD,),
)

ZONE_HEATMAP = Table(
    "zone_heatmap",
    {
        "location_id": "bigint",
        "zone": "string",
        "borough": "string",
        "total_trips": "bigint",
        "avg_fare": AMOUNT,
        "total_revenue": REVENUE,
        "avg_tip": AMOUNT,
        "days_active": "int",
        "max_fare": AMOUNT,
        "min_fare": AMOUNT,
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(PERIOD,),
)

MONTHLY_METRICS = Table(
    "monthly_metrics",
    {
        "year": "int",
        "month": "int",
        "year_month": "string",
        "trip_volume": "bigint",
        "days_in_month": "int",
        "avg_distance": AMOUNT,
        "avg_duration": AMOUNT,
        "total_revenue": REVENUE,
        "avg_fare": AMOUNT,
        "avg_tip": AMOUNT,
        "avg_passengers": AMOUNT,
        "credit_card_pct": "bigint",
        "cash_pct": "bigint",
        "last_updated": TIMESTAMP,
    },
    partitioned_by=(MONTH_COLUMN,),
)
