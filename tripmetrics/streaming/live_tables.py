"""Summary tables updated incrementally from a stream of trips.

Spark's state store holds exact totals per key, and each micro-batch upserts the keys that it changed. There is
no watermark, so late trips are never dropped. State size grows with time periods and zones, not with trip count.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import to_epoch_hour, month_label, from_epoch_hour
from tripmetrics.months import next_month, previous_month
from tripmetrics.operators.quality import QUALITY_CHECKS, feed_quality
from tripmetrics.operators.summaries import daily_zone_metrics, hourly_trend_rows
from tripmetrics.operators.totals import (
    TOTAL_COLUMNS,
    merge_totals,
    mean,
    revenue,
    aggregate_trips,
)
from tripmetrics.schemas import (
    AMOUNT,
    DAILY_ZONE_METRICS,
    HOURLY_TRENDS,
    MONTH_COLUMN,
    REVENUE,
    TIMESTAMP,
    Table,
)
from tripmetrics.sources.store import Store, nothing_else
from tripmetrics.streaming.batches import process_changes, upsert

LIVE_HOURLY_TRENDS = replace(HOURLY_TRENDS, name="live_hourly_trends")
LIVE_DAILY_ZONE_METRICS = replace(DAILY_ZONE_METRICS, name="live_daily_zone_metrics")
LIVE_HOUR_TOTALS = Table(
    "live_hour_totals",
    {"hour": "bigint", **TOTAL_COLUMNS, "last_updated": TIMESTAMP},
    (MONTH_COLUMN,),
)
LIVE_ROLLING_KPIS = Table(
    "live_rolling_kpis",
    {
        "period_end": TIMESTAMP,
        "total_trips": "bigint",
        "total_revenue": REVENUE,
        "avg_fare": AMOUNT,
        "avg_duration": "decimal(15,2)",
    },
    partitioned_by=(MONTH_COLUMN,),
)
LIVE_FEED_QUALITY = Table(
    "live_feed_quality",
    {
        "check_date": "date",
        **dict.fromkeys(("total_records", *QUALITY_CHECKS, "wrong_month"), "bigint"),
        "last_updated": TIMESTAMP,
    },
    partitioned_by=("pickup_decade",),
)


def update_hourly_trends(trips: DataFrame, store: Store) -> None:
    """Update ``live_hourly_trends``. Each hour's set of zone ids is kept in state, so the distinct count is exact."""
    keys = ("trip_date", "trip_hour")
    hourly_totals = aggregate_trips(
        trips, *keys, unique_zones=F.size(F.collect_set("pickup_location_id"))
    )

    def upsert_batch(changed_rows: DataFrame) -> None:
        upsert(store, LIVE_HOURLY_TRENDS, changed_rows, keys)

    process_changes(
        hourly_trend_rows(hourly_totals), store, LIVE_HOURLY_TRENDS.name, upsert_batch
    )


def update_daily_zone_metrics(trips: DataFrame, zones: DataFrame, store: Store) -> None:
    """Update ``live_daily_zone_metrics``, with zone names from the static ``zones`` lookup table."""
    keys = ("trip_date", "pickup_location_id")

    def upsert_batch(changed_rows: DataFrame) -> None:
        upsert(
            store,
            LIVE_DAILY_ZONE_METRICS,
            daily_zone_metrics(changed_rows, zones),
            keys,
        )

    process_changes(
        aggregate_trips(trips, *keys), store, LIVE_DAILY_ZONE_METRICS.name, upsert_batch
    )


def update_rolling_kpis(trips: DataFrame, store: Store) -> None:
    """Update ``live_rolling_kpis`` with metrics for the 24-hour window ending at each full hour.

    A sliding window would duplicate each trip 24 times. Instead, trips are pre-aggregated by hour, and only
    the hourly totals are exploded into their windows.
    """

    def upsert_batch(changed_rows: DataFrame) -> None:
        updated_months = upsert(store, LIVE_HOUR_TOTALS, changed_rows, ["hour"])
        # Rolling windows can span month boundaries.
        stale_months = {*updated_months, *map(next_month, updated_months)}
        stored_totals = store.read(LIVE_HOUR_TOTALS).filter(
            F.col(MONTH_COLUMN).isin(*stale_months, *map(previous_month, stale_months))
        )
        store.replace(
            LIVE_ROLLING_KPIS,
            _compute_rolling_kpis(stored_totals).filter(
                F.col(MONTH_COLUMN).isin(stale_months)
            ),
            nothing_else,
        )

    hourly_totals = aggregate_trips(
        trips, to_epoch_hour("pickup_datetime").alias("hour")
    )
    totals_with_month = hourly_totals.withColumn(
        MONTH_COLUMN, month_label(from_epoch_hour("hour"))
    )
    process_changes(totals_with_month, store, LIVE_ROLLING_KPIS.name, upsert_batch)


def update_feed_quality(raw: DataFrame, store: Store) -> None:
    """Update ``live_feed_quality`` with counts of data quality failures in the raw rows per pickup date.

    Incorrect meter clocks spread a few rows over many years, so the table is partitioned by decade.
    """
    decade = F.coalesce(
        (F.floor(F.year("check_date") / 10) * 10).cast("string"), F.lit("undated")
    )

    def upsert_batch(changed_rows: DataFrame) -> None:
        upsert(
            store,
            LIVE_FEED_QUALITY,
            changed_rows.withColumn("pickup_decade", decade),
            ["check_date"],
        )

    process_changes(feed_quality(raw), store, LIVE_FEED_QUALITY.name, upsert_batch)


def _compute_rolling_kpis(hourly_totals: DataFrame) -> DataFrame:
    window_end_hour = F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + 24))
    period_end = from_epoch_hour("end")
    return merge_totals(hourly_totals.withColumn("end", window_end_hour), "end").select(
        period_end.alias("period_end"),
        F.col("trips").alias("total_trips"),
        revenue().alias("total_revenue"),
        mean("fare").alias("avg_fare"),
        mean("duration", 15).alias("avg_duration"),
        month_label(period_end).alias(MONTH_COLUMN),
    )
