"""Registry of streaming jobs that read a directory of Parquet files, keyed by target table name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmetrics.schemas import RAW_TRIPS, TRIPS, ZONES, Table
from tripmetrics.sources.store import Store
from tripmetrics.streaming import feed, live_tables
from tripmetrics.streaming.batches import read_file_stream


def _update_zone_metrics(trips: DataFrame, store: Store) -> None:
    live_tables.update_daily_zone_metrics(trips, store.read(ZONES), store)


def _update_fare_alerts(raw: DataFrame, store: Store) -> None:
    feed.write_fare_alerts(raw, feed.precompute_baselines(store.read(TRIPS)), store)


# Target table name -> (table that defines the input schema, streaming job).
STREAMS: dict[str, tuple[Table, Callable[[DataFrame, Store], None]]] = {
    live_tables.LIVE_HOURLY_TRENDS.name: (TRIPS, live_tables.update_hourly_trends),
    live_tables.LIVE_DAILY_ZONE_METRICS.name: (TRIPS, _update_zone_metrics),
    live_tables.LIVE_ROLLING_KPIS.name: (TRIPS, live_tables.update_rolling_kpis),
    live_tables.LIVE_FEED_QUALITY.name: (RAW_TRIPS, live_tables.update_feed_quality),
    feed.FARE_ALERTS.name: (RAW_TRIPS, _update_fare_alerts),
    feed.DISTINCT_RECORDS.name: (RAW_TRIPS, feed.drop_repeats),
}


def run_file_stream(
    store: Store, input_dir: str, table_name: str, files_per_batch: int | None = None
) -> None:
    """Update the table ``table_name`` from the new files in ``input_dir``.

    Zone names and the trip history used for alert baselines are read from the store.
    """
    source_table, job = STREAMS[table_name]
    job(read_file_stream(store.spark, input_dir, source_table, files_per_batch), store)
