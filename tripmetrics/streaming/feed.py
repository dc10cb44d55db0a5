"""Streaming jobs that generate fare alerts and deduplicate source records.

Each batch writes to its own partitions, so a replayed batch overwrites its own rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.cleaning import clean_raw
from tripmetrics.operators.joins import join_lookup, join_on
from tripmetrics.operators.outliers import find_total_outliers, zone_baselines
from tripmetrics.operators.periods import distinct_periods
from tripmetrics.schemas import (
    AMOUNT,
    MONTH_COLUMN,
    RAW_TRIPS,
    RECORD_COLUMNS,
    TIMESTAMP,
    Table,
)
from tripmetrics.session import checkpoint
from tripmetrics.sources.store import Store
from tripmetrics.streaming.batch_tables import BATCH_ID_COLUMN, write_batch
from tripmetrics.streaming.batches import process_available

FARE_ALERTS = Table(
    "fare_alerts",
    {
        "vendor_id": "bigint",
        "pickup_datetime": TIMESTAMP,
        "zone_id": "bigint",
        "total_amount": AMOUNT,
        "z_score": "double",
    },
    partitioned_by=(BATCH_ID_COLUMN,),
)

DISTINCT_RECORDS = Table(
    "distinct_records",
    {**RAW_TRIPS.columns, "pickup_day": "string", "fingerprint": "bigint"},
    partitioned_by=(MONTH_COLUMN, BATCH_ID_COLUMN),
    sorted_by=("pickup_day",),
)


def write_fare_alerts(raw: DataFrame, baselines: DataFrame, store: Store) -> None:
    """Write valid source rows whose total amount is an outlier for their pickup zone to ``fare_alerts``.

    ``baselines`` comes from :func:`precompute_baselines` and can be reused across calls.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        alerts = find_total_outliers(batch_df, baselines).withColumnRenamed(
            "pickup_location_id", "zone_id"
        )
        write_batch(store, FARE_ALERTS, alerts, batch_name)

    trips = clean_raw(raw).select(
        "vendor_id", "pickup_datetime", "pickup_location_id", "total_amount"
    )
    process_available(trips, store, FARE_ALERTS.name, process_batch)


def precompute_baselines(history: DataFrame) -> DataFrame:
    """Compute and checkpoint zone baselines from historical trips to avoid recomputing them for every batch."""
    return checkpoint(zone_baselines(history))


def drop_repeats(raw: DataFrame, store: Store) -> None:
    """Deduplicate source records into ``distinct_records``, however often or late duplicates arrive.

    Duplicates match on every column except ``file_month``. ``dropDuplicates`` would need unbounded state, so
    each batch is checked against the target table instead. Duplicates share a pickup day, so a batch reads only
    the eight-byte fingerprints for its own days, and full records only where a fingerprint matches.
    """
    dedup_columns = list(RECORD_COLUMNS)
    pickup_day = F.coalesce(
        F.to_date("tpep_pickup_datetime").cast("string"), F.lit("undated")
    )
    lookup_keys = {
        "pickup_day": pickup_day,
        MONTH_COLUMN: F.substring(pickup_day, 1, 7),
        "fingerprint": F.xxhash64(*dedup_columns),
    }

    def match_fingerprints(stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        days = distinct_periods(lookup_df, "pickup_day")
        pruned = stored_df.filter(
            F.col(MONTH_COLUMN).isin({day[:7] for day in days})
            & F.col("pickup_day").isin(days)
        )
        return join_lookup(
            pruned,
            lookup_df.select("fingerprint"),
            ["fingerprint"],
            "left_semi",
            spread_by="fingerprint",
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        deduped = (
            batch_df.groupBy(*dedup_columns)
            .agg(F.min("file_month").alias("file_month"))
            .withColumns(lookup_keys)
        )
        records = checkpoint(deduped.repartitionByRange("pickup_day", "fingerprint"))
        existing = store.read(DISTINCT_RECORDS).filter(
            F.col(BATCH_ID_COLUMN) != batch_name
        )
        matches = checkpoint(match_fingerprints(existing.select(*lookup_keys), records))
        new_records = join_on(
            records,
            match_fingerprints(existing, matches).select(*dedup_columns),
            dedup_columns,
            "left_anti",
            nulls_match=True,
        )
        write_batch(store, DISTINCT_RECORDS, new_records, batch_name)

    process_available(raw, store, DISTINCT_RECORDS.name, process_batch)
