"""Tests for upserting resent trips and deduplicating trips that were loaded more than once."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.comparing import with_read_counter, get_physical_plan, collect_sorted_rows
from tests.faults import crash_after_writing, fail_first_task_attempt
from tests.rows import (
    at,
    list_partition_files,
    make_raw_trip,
    make_raw_trips_df,
    reopen_store,
    trip,
    make_trips_df,
    count_trips_by_month,
)
from tripmetrics.jobs import repairs
from tripmetrics.jobs.repairs import (
    REMOVED_TRIPS,
    merge_resent_trips,
    remove_repeated_trips,
)
from tripmetrics.jobs.setup import import_trips
from tripmetrics.operators import rides
from tripmetrics.operators.joins import ROWS_PER_KEY
from tripmetrics.operators.repeats import (
    find_duplicate_fingerprints,
    running_counts,
    with_copies,
)
from tripmetrics.schemas import TRIPS


def test_merge_upserts_trips_idempotently(spark, store):
    existing_trips = [
        trip("2023-12-10", trip_id=1),
        trip("2024-01-10", trip_id=2, pickup_location_id=None, tip_amount=None),
        trip(
            "2024-01-10",
            trip_id=3,
            pickup_location_id=None,
            tip_amount=3,
            total_amount=15,
        ),
    ]
    import_trips(store, make_trips_df(spark, existing_trips))
    december_files = list_partition_files(store, TRIPS, "2023-12")
    amounts = [(14, 9), (15, 1), (15, 3)]
    versions = [
        make_raw_trip(
            "2024-01-10", pulocationid=None, total_amount=total, tip_amount=tip
        )
        for total, tip in amounts
    ]
    resent_df = make_raw_trips_df(
        spark,
        [
            make_raw_trip("2023-12-10"),
            *versions,
            make_raw_trip("2024-02-10"),
            make_raw_trip("2024-02-10"),
        ],
    )

    assert merge_resent_trips(store, resent_df).counts == {
        "updated_rows": 1,
        "loaded_rows": 1,
    }
    merged_rows = store.read(TRIPS).orderBy("trip_id").collect()
    assert [(row.tip_amount, row.total_amount) for row in merged_rows] == [
        (2, 12),
        (3, 15),
        (3, 15),
        (2, 12),
    ]
    assert [row.created_at == at("2024-02-01") for row in merged_rows] == [
        True,
        True,
        True,
        False,
    ]
    assert [row.updated_at == at("2024-02-01") for row in merged_rows] == [
        True,
        False,
        True,
        False,
    ]
    assert list_partition_files(store, TRIPS, "2023-12") == december_files

    assert merge_resent_trips(store, resent_df).counts == {
        "updated_rows": 0,
        "loaded_rows": 0,
    }
    assert store.read(TRIPS).orderBy("trip_id").collect() == merged_rows


def test_restarted_merge_preserves_inserted_trips(spark, store):
    resent_df = make_raw_trips_df(spark, [make_raw_trip("2024-02-10")])
    with crash_after_writing(TRIPS):
        assert not merge_resent_trips(store, resent_df, "resent").succeeded
    merge_resent_trips(store, resent_df, "resent").raise_on_failure()
    assert count_trips_by_month(store) == {"2024-02": 1}


def test_merge_does_not_recompute_joins_for_range_partitioning(
    spark, store, no_broadcasts
):
    import_trips(
        store,
        make_trips_df(
            spark,
            [trip(trip_id=trip_id, pickup_location_id=None) for trip_id in (1, 1, 2)],
        ),
    )
    resent_df = make_raw_trips_df(
        spark,
        [
            make_raw_trip(pulocationid=None, total_amount=20),
            make_raw_trip(dolocationid=None),
            make_raw_trip(vendorid=None),
        ]
        * 2,
    )

    with patch.object(rides, "checkpoint", wraps=rides.checkpoint) as checkpoint_spy:
        assert merge_resent_trips(store, resent_df).counts == {
            "updated_rows": 2,
            "loaded_rows": 1,
        }

    merged_rows = collect_sorted_rows(
        store.read(TRIPS), "pickup_location_id", "dropoff_location_id", "total_amount"
    )
    assert merged_rows == [(None, 2, 20), (None, 2, 20), (1, None, 12)]
    (plan,) = (get_physical_plan(*call.args) for call in checkpoint_spy.call_args_list)
    assert "LeftAnti" in plan
    assert "rangepartitioning" not in plan


def test_inserted_trips_get_unique_ids_when_tasks_are_retried(spark, store, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    import_trips(store, make_trips_df(spark, [trip()]))
    resent_df = make_raw_trips_df(
        spark, [make_raw_trip(f"2024-02-{day}") for day in range(10, 30)]
    )
    with patch.object(
        repairs,
        "unknown_rides",
        lambda *args: fail_first_task_attempt(rides.unknown_rides(*args)),
    ):
        assert merge_resent_trips(store, resent_df).counts == {
            "updated_rows": 0,
            "loaded_rows": 20,
        }
    trip_ids, pickup_times = zip(
        *collect_sorted_rows(store.read(TRIPS), "trip_id", "pickup_datetime")
    )
    assert len(trip_ids) == len(set(trip_ids)) == len(set(pickup_times)) == 21


def test_merge_with_empty_input_is_noop(spark, store):
    assert merge_resent_trips(store, make_raw_trips_df(spark, [])).counts == {
        "updated_rows": 0,
        "loaded_rows": 0,
    }


def test_deduplication_keeps_lowest_trip_id(spark, store):
    originals = [
        trip("2023-12-10", trip_id=1),
        trip(trip_id=2, extra=None, mta_tax=1),
        trip(trip_id=3, extra=1, mta_tax=None),
        trip(trip_id=4, store_and_fwd_flag="Y"),
        trip(trip_id=5, store_and_fwd_flag="y"),
    ]
    import_trips(
        store, make_trips_df(spark, [*originals, originals[1] | {"trip_id": 6}])
    )
    import_trips(
        store, make_trips_df(spark, [originals[1] | {"trip_id": 7, "created_at": None}])
    )
    december_files = list_partition_files(store, TRIPS, "2023-12")

    assert remove_repeated_trips(store, ["2023-12"]).counts == {"removed_rows": 0}
    assert [remove_repeated_trips(store).counts for _ in range(2)] == [
        {"removed_rows": 2},
        {"removed_rows": 0},
    ]
    assert collect_sorted_rows(
        store.read(REMOVED_TRIPS), "trip_id", "kept_trip_id", "copies"
    ) == [(6, 2, 3), (7, 2, 3)]
    assert list_partition_files(store, TRIPS, "2023-12") == december_files
    assert collect_sorted_rows(reopen_store(store).read(TRIPS), "trip_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_repairs_without_broadcasts_limit_file_count_and_preserve_other_loads(
    spark, store, no_broadcasts, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    days = [
        f"2023-{month}-{day}"
        for month in ("09", "10", "11", "12")
        for day in range(10, 28)
    ]
    import_trips(store, make_trips_df(spark, [trip("2023-12-01")]))
    unaffected_files = set(store.read(TRIPS).inputFiles())
    import_trips(
        store,
        make_trips_df(spark, [trip(day) for day in [*days, *days, *days[:1] * 30]]),
    )

    def assert_file_count_bounded() -> None:
        files = set(store.read(TRIPS).inputFiles())
        assert unaffected_files < files
        assert (
            len(files - unaffected_files)
            < int(spark.conf.get("spark.sql.shuffle.partitions")) + 4
        )

    assert remove_repeated_trips(store).counts == {"removed_rows": len(days) + 30}
    assert_file_count_bounded()
    resent_df = make_raw_trips_df(
        spark, [make_raw_trip(day, total_amount=20) for day in days]
    )
    assert merge_resent_trips(store, resent_df).counts == {
        "updated_rows": len(days),
        "loaded_rows": 0,
    }
    assert_file_count_bounded()


def test_deduplication_scans_trips_at_most_twice(spark, store):
    null_fields = {
        "pickup_location_id": None,
        "tip_amount": None,
        "store_and_fwd_flag": None,
    }
    pickup_times = ["1969-12-31 23:59:59", "2023-03-12 02:30", "2023-11-30 23:59:59"]
    duplicates = [
        trip(pickup_time, trip_id=trip_id, **null_fields)
        for trip_id, pickup_time in enumerate(pickup_times * 2)
    ]
    import_trips(
        store,
        make_trips_df(
            spark,
            [
                *duplicates,
                duplicates[0],
                trip(trip_id=None),
                trip("2023-12-01", trip_id=9),
            ],
        ),
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = store.read

    with patch.object(
        store,
        "read",
        lambda table: (
            with_read_counter(original_read(table), rows_read)
            if table is TRIPS
            else original_read(table)
        ),
    ):
        assert remove_repeated_trips(store).counts == {"removed_rows": 3}

    assert collect_sorted_rows(
        store.read(REMOVED_TRIPS), "trip_id", "kept_trip_id", "copies"
    ) == [(3, 0, 2), (4, 1, 2), (5, 2, 2)]
    assert collect_sorted_rows(store.read(TRIPS), "trip_id") == [(0,), (1,), (2,), (9,)]
    assert rows_read.value <= 2 * 7


def test_deduplication_of_empty_store_is_noop(store):
    assert remove_repeated_trips(store).counts == {"removed_rows": 0}


def test_deduplication_aborts_when_row_counts_do_not_reconcile(spark, store):
    import_trips(
        store,
        make_trips_df(
            spark, [trip(trip_id=1), trip(trip_id=2), trip(trip_id=3, minutes=5)]
        ),
    )
    with patch.object(
        repairs, "with_copies", lambda *args: with_copies(*args).filter("trip_id != 3")
    ):
        assert (
            "1 kept and 1 removed trips are not 3" in remove_repeated_trips(store).error
        )
    assert count_trips_by_month(store) == {"2024-01": 3}


@pytest.mark.parametrize(
    "fares", [1, 400], ids=["one trip many times", "many trips at one time"]
)
def test_skewed_trips_are_partitioned_evenly_by_pickup_time_in_one_shuffle(
    spark, configure, fares
):
    configure(ROWS_PER_KEY, 20)
    evenly_spaced_trips = [
        trip(at("2024-01-01") + timedelta(minutes=9 * n)) for n in range(400)
    ]
    trips_df = make_trips_df(
        spark, evenly_spaced_trips + [trip(fare_amount=n % fares) for n in range(400)]
    )

    duplicate_fingerprints, hourly_counts = find_duplicate_fingerprints(trips_df)
    annotated_df = with_copies(
        trips_df, duplicate_fingerprints, *running_counts(hourly_counts)
    )

    assert "Exchange hashpartitioning" not in get_physical_plan(annotated_df)
    aggregations = (
        F.min("pickup_datetime"),
        F.max("pickup_datetime"),
        F.count("*"),
        F.max("copies"),
    )
    _, min_pickups, max_pickups, partition_sizes, copy_counts = zip(
        *collect_sorted_rows(
            annotated_df.groupBy(F.spark_partition_id()).agg(*aggregations)
        )
    )
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_pickups, min_pickups[1:])
    )
    assert max(partition_sizes) < 150
    assert max(copy_counts) == 400 // fares
