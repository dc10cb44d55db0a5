"""Helpers for building small test inputs. Rows are dicts, and omitted columns default to null."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmetrics.schemas import MONTH_COLUMN, RAW_TRIPS, TRIPS, Table, to_ddl
from tripmetrics.sources.store import Store

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(12,4)": pa.decimal128(12, 4),
}

_trip_ids = count(1000)


def at(timestamp: str | datetime) -> datetime:
    """Parse an ISO string as a wall-clock time, or return a datetime unchanged."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(
    pickup: str | datetime = "2024-01-10 08:00", minutes: int = 10, **values
) -> dict:
    """Build a stored trip row with a unique ID, overriding the defaults with ``values``."""
    return {
        "trip_id": next(_trip_ids),
        "vendor_id": 1,
        "pickup_datetime": at(pickup),
        "dropoff_datetime": at(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10,
        "tip_amount": 2,
        "total_amount": 12,
        "trip_duration_minutes": minutes,
        "created_at": at("2024-02-01"),
        "updated_at": at("2024-02-01"),
    } | values


def make_raw_trip(
    pickup: str | datetime = "2024-01-10 08:00", minutes: float = 10, **values
) -> dict:
    """Build a valid raw trip row, overriding the defaults with ``values``."""
    return {
        "file_month": f"{at(pickup):%Y-%m}",
        "vendorid": 1,
        "tpep_pickup_datetime": at(pickup),
        "tpep_dropoff_datetime": at(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10,
        "tip_amount": 2,
        "total_amount": 12,
    } | values


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows using the given column names and types."""
    rows = list(rows)

    def build_array(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_array(name, data_type) for name, data_type in schema.items()}
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the schema of ``table``."""
    return spark.createDataFrame(
        make_arrow_table(table.columns, rows), to_ddl(table.columns)
    )


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ``TRIPS`` schema."""
    return make_df(spark, TRIPS, rows)


def make_raw_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ``RAW_TRIPS`` schema."""
    return make_df(spark, RAW_TRIPS, rows)


def write_rows(
    path: Path | str, schema: Mapping[str, str], rows: Iterable[dict]
) -> None:
    """Write the rows to a single Parquet file."""
    pq.write_table(make_arrow_table(schema, rows), path)


def list_partition_files(store: Store, table: Table, month: str) -> set[str]:
    """Return the table's data files in the given pickup month partition."""
    return {
        path
        for path in store.read(table).inputFiles()
        if f"pickup_month={month}" in path
    }


def count_trips_by_month(store: Store) -> dict[str, int]:
    """Return the number of stored trips for each pickup month."""
    return dict(store.read(TRIPS).groupBy(MONTH_COLUMN).count().collect())


def reopen_store(store: Store) -> Store:
    """Reopen the store from its files alone, as a new session would."""
    return Store(store.spark, store.root, f"reopened_{uuid.uuid4().hex}")
