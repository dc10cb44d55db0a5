"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replayed micro-batches."""

import math
import random
import shutil
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted_rows
from tests.faults import crash_after_writing
from tests.rows import (
    list_partition_files,
    make_df,
    make_raw_trip,
    make_raw_trips_df,
    trip,
    make_trips_df,
    write_rows,
)
from tripmetrics import schemas
from tripmetrics.operators.quality import feed_quality
from tripmetrics.operators.summaries import summarise
from tripmetrics.schemas import MONTH_COLUMN, RAW_TRIPS, RUN_LOGS, TRIPS, ZONES, Table
from tripmetrics.sources.store import Store
from tripmetrics.streaming import feed, live_tables
from tripmetrics.streaming.batch_tables import BATCHES_PER_MERGE
from tripmetrics.streaming.batches import STATE_PARTITIONS, read_file_stream
from tripmetrics.streaming.landing import LANDED_FILES

_file_numbers = count()


@dataclass
class StreamSourceDir:
    """A source directory watched by a streaming job."""

    store: Store
    folder: str
    table: Table
    job: Callable[[DataFrame, Store], None]

    def deliver(self, *batches: list[dict]) -> None:
        """Write each batch to a file, then run the job from its checkpoint with one micro-batch per file."""
        for rows in batches:
            write_rows(
                Path(self.folder, f"{next(_file_numbers)}.parquet"),
                self.table.columns,
                rows,
            )
        self.job(
            read_file_stream(
                self.store.spark, self.folder, self.table, files_per_batch=1
            ),
            self.store,
        )

    def deliver_twice(self, rows: list[dict], target: Table) -> None:
        """Add a file and force a replay of its micro-batch by crashing the job right after it writes to ``target``."""
        with crash_after_writing(target), pytest.raises(StreamingQueryException):
            self.deliver(rows)
        self.deliver()

    def deliver_unevenly(self, rows: list[dict], target: Table) -> None:
        """Process ``rows`` in four micro-batches, including one empty and one replayed batch."""
        self.deliver(rows[:1], [], rows[1 : len(rows) // 2])
        self.deliver_twice(rows[len(rows) // 2 :], target)


@pytest.fixture
def trips() -> list[dict]:
    """Return out-of-order trips covering a year boundary and a DST gap in the session time zone."""
    rng = random.Random(3)
    return [
        trip(
            rng.choice(
                (
                    "2023-12-31 23:59:59",
                    "2024-01-01 00:00",
                    "2024-01-31 09:30",
                    "2024-03-10 02:30",
                )
            ),
            pickup_location_id=rng.choice((1, 2, 300, None)),
            payment_type=rng.choice((1, 2, 3)),
            fare_amount=rng.choice((-4, 10.05, 10.06)),
            tip_amount=rng.choice((None, 1)),
        )
        for _ in range(40)
    ]


def test_live_hourly_trends_match_batch_summary(spark, store, landing, trips):
    table = live_tables.LIVE_HOURLY_TRENDS
    StreamSourceDir(
        store, landing, TRIPS, live_tables.update_hourly_trends
    ).deliver_unevenly(trips, table)
    expected_df = summarise(schemas.HOURLY_TRENDS, make_trips_df(spark, trips))
    assert collect_sorted_rows(
        store.read(table).drop("last_updated")
    ) == collect_sorted_rows(expected_df)


def test_live_zone_metrics_match_batch_summary(spark, store, landing, trips):
    table = live_tables.LIVE_DAILY_ZONE_METRICS
    zones_df = make_df(spark, ZONES, [{"location_id": 1, "zone": "Old Quay"}])
    source = StreamSourceDir(
        store,
        landing,
        TRIPS,
        lambda df, target_store: live_tables.update_daily_zone_metrics(
            df, zones_df, target_store
        ),
    )
    source.deliver_unevenly(trips, table)
    expected_df = summarise(
        schemas.DAILY_ZONE_METRICS, make_trips_df(spark, trips), zones_df
    )
    assert collect_sorted_rows(
        store.read(table).drop("last_updated")
    ) == collect_sorted_rows(expected_df)


def test_late_trip_updates_only_its_row_timestamp_and_month_partition(store, landing):
    table = live_tables.LIVE_HOURLY_TRENDS
    source = StreamSourceDir(store, landing, TRIPS, live_tables.update_hourly_trends)
    source.deliver(
        [trip("2019-05-01 08:00"), trip("2019-05-01 09:00"), trip("2024-01-10 10:00")]
    )
    before = dict(collect_sorted_rows(store.read(table), "trip_hour", "last_updated"))
    january_files = list_partition_files(store, table, "2024-01")
    source.deliver([trip("2019-05-01 09:59")])
    after = dict(collect_sorted_rows(store.read(table), "trip_hour", "last_updated"))
    assert [hour for hour in after if after[hour] != before[hour]] == [9]
    assert list_partition_files(store, table, "2024-01") == january_files


def test_aggregation_uses_configured_state_partitions_and_preserves_session_conf(
    spark, store, landing, configure
):
    configure(STATE_PARTITIONS, 2)
    StreamSourceDir(store, landing, TRIPS, live_tables.update_hourly_trends).deliver(
        [trip()]
    )
    state_dir = Path(
        urlparse(store.root).path, "_checkpoints", "live_hourly_trends", "state", "0"
    )
    assert {partition.name for partition in state_dir.glob("[0-9]*")} == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rolling_kpis_count_each_trip_in_24_sliding_windows(store, landing, trips):
    source = StreamSourceDir(store, landing, TRIPS, live_tables.update_rolling_kpis)
    source.deliver_unevenly(trips, live_tables.LIVE_HOUR_TOTALS)
    late_trips = [trip("2023-12-31 05:00"), trip("2024-02-01 03:00")]
    source.deliver(late_trips[:1], late_trips[1:])

    pickups = [row["pickup_datetime"] for row in trips + late_trips]
    window_ends = {
        pickup.replace(minute=0, second=0) + timedelta(hours=n)
        for pickup in pickups
        for n in range(1, 25)
    }
    expected_counts = {
        end: sum(end - timedelta(days=1) <= pickup < end for pickup in pickups)
        for end in sorted(window_ends)
    }
    actual = collect_sorted_rows(
        store.read(live_tables.LIVE_ROLLING_KPIS),
        "period_end",
        "total_trips",
        "total_revenue",
    )
    assert actual == [
        (end, trip_count, 12 * trip_count)
        for end, trip_count in expected_counts.items()
    ]


def test_live_feed_quality_counts_each_row_exactly_once(spark, store, landing):
    rows = [
        make_raw_trip(fare_amount=-math.inf, tip_amount=math.nan),
        make_raw_trip("2008-12-31", file_month="2024-01"),
        make_raw_trip(tpep_pickup_datetime=None, pulocationid=None),
        make_raw_trip(minutes=0.5),
    ] * 2
    table = live_tables.LIVE_FEED_QUALITY
    StreamSourceDir(
        store, landing, RAW_TRIPS, live_tables.update_feed_quality
    ).deliver_unevenly(rows, table)
    expected_df = feed_quality(make_raw_trips_df(spark, rows))
    assert collect_sorted_rows(
        store.read(table), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_alerts_once_per_valid_row_beyond_three_standard_deviations(
    spark, store, landing
):
    history = [
        trip(total_amount=10),
        trip(total_amount=20),
        trip(pickup_location_id=2),
        trip(pickup_location_id=None),
    ]
    baselines = feed.precompute_baselines(make_trips_df(spark, history))
    non_alerting_rows = [
        make_raw_trip(total_amount=30),
        make_raw_trip(total_amount=99, vendorid=None),
    ]
    non_alerting_rows += [
        make_raw_trip(total_amount=99, pulocationid=zone_id) for zone_id in (2, 3, None)
    ]
    rows = [
        make_raw_trip(total_amount=900),
        *non_alerting_rows,
        make_raw_trip(total_amount=31),
        make_raw_trip(total_amount=31),
    ]

    source = StreamSourceDir(
        store,
        landing,
        RAW_TRIPS,
        lambda df, target_store: feed.write_fare_alerts(df, baselines, target_store),
    )
    source.deliver_unevenly(rows, feed.FARE_ALERTS)
    assert collect_sorted_rows(
        store.read(feed.FARE_ALERTS), "total_amount", "z_score"
    ) == [(31, 3.2), (31, 3.2), (500, 97)]


def test_deduplicates_records_regardless_of_arrival_delay(store, landing):
    records = [
        make_raw_trip(extra=0.0),
        make_raw_trip(extra=math.nan),
        make_raw_trip(tpep_pickup_datetime=None),
        make_raw_trip(store_and_fwd_flag="Y"),
    ]
    late_duplicates = [record | {"file_month": "2024-02"} for record in records]
    source = StreamSourceDir(store, landing, RAW_TRIPS, feed.drop_repeats)
    source.deliver(records * 2)
    source.deliver_twice(
        [
            *late_duplicates,
            make_raw_trip(extra=-0.0),
            make_raw_trip(store_and_fwd_flag="y"),
        ],
        feed.DISTINCT_RECORDS,
    )
    actual = collect_sorted_rows(
        store.read(feed.DISTINCT_RECORDS), "file_month", "store_and_fwd_flag"
    )
    assert actual == [("2024-01", flag) for flag in (None, None, None, "Y", "y")]


def test_deduplicates_against_merged_batches(store, landing, configure):
    configure(BATCHES_PER_MERGE, 2)
    source = StreamSourceDir(store, landing, RAW_TRIPS, feed.drop_repeats)
    source.deliver(*([make_raw_trip(extra=extra)] for extra in (1.0, 2.0, 3.0)))
    assert len(store.partitions(feed.DISTINCT_RECORDS)) == 2
    source.deliver([make_raw_trip(extra=extra) for extra in (1.0, 2.0, 3.0, 4.0)])
    assert collect_sorted_rows(store.read(feed.DISTINCT_RECORDS), "extra") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def copy_store_without_checkpoints(store: Store, target_dir: Path) -> Store:
    copy_path = shutil.copytree(
        urlparse(store.root).path,
        target_dir / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    return Store(store.spark, str(copy_path))


def test_stream_with_new_checkpoint_preserves_existing_batches(
    store, landing, tmp_path
):
    StreamSourceDir(store, landing, RAW_TRIPS, feed.drop_repeats).deliver(
        [make_raw_trip(extra=1.0)]
    )
    restored_store = copy_store_without_checkpoints(store, tmp_path)
    new_source_dir = tmp_path / "later"
    new_source_dir.mkdir()
    StreamSourceDir(
        restored_store, str(new_source_dir), RAW_TRIPS, feed.drop_repeats
    ).deliver([make_raw_trip(extra=2.0)])
    assert collect_sorted_rows(restored_store.read(feed.DISTINCT_RECORDS), "extra") == [
        (1,),
        (2,),
    ]
