"""Tests for creating a store's tables, populating its lookup tables and publishing its views."""

import pytest

from tests.comparing import collect_sorted_rows
from tests.faults import crash_after_writing
from tests.rows import at, make_df, trip, make_trips_df
from tripmetrics.jobs import setup
from tripmetrics.operators.views import VIEWS, query_view
from tripmetrics.plans.views import daily_revenue
from tripmetrics.schemas import PAYMENT_TYPES, TRIPS, ZONE_FEED, ZONES

STORED_ZONES = [
    {"location_id": 1, "zone": "Old Quay", "created_at": at("2020-01-01")},
    {"location_id": 2, "zone": "Hill", "created_at": at("2020-01-01")},
]
ZONE_FEED_ROWS = [
    {"line_no": 1, "location_id": 2, "zone": "Low Hill"},
    {"line_no": 2, "location_id": 2, "zone": None},
    {"line_no": 3, "location_id": 2, "zone": "z" * 101},
    {"line_no": 4, "location_id": 263, "zone": " Edge "},
    {"line_no": 5, "location_id": 264, "zone": "Beyond"},
]


def test_create_tables_is_idempotent_and_preserves_existing_rows(spark, store):
    store.append(
        PAYMENT_TYPES,
        make_df(spark, PAYMENT_TYPES, [{"payment_type_id": 1}, {"payment_type_id": 9}]),
    )
    assert [setup.create_tables(store) for _ in range(2)] == [5, 0]

    names_by_id = dict(
        collect_sorted_rows(
            store.read(PAYMENT_TYPES), "payment_type_id", "payment_type_name"
        )
    )
    assert names_by_id == setup.STANDARD_PAYMENT_TYPES | {1: None, 9: None}
    assert store.read(PAYMENT_TYPES).filter("created_at IS NOT NULL").count() == 5
    assert len(setup.CORE_TABLES) == 11
    for table in setup.CORE_TABLES:
        assert (
            dict(spark.table(f"{store.database}.{table.name}").dtypes)
            == table.stored_columns
        )


def test_load_zones_upserts_latest_valid_row_idempotently(spark, store):
    store.append(ZONES, make_df(spark, ZONES, STORED_ZONES))
    first_run_df, rerun_df = (
        setup.load_zones(store, make_df(spark, ZONE_FEED, ZONE_FEED_ROWS))
        for _ in range(2)
    )

    assert collect_sorted_rows(first_run_df, "location_id", "action") == [
        (1, "unchanged"),
        (2, "updated"),
        (263, "inserted"),
    ]
    assert collect_sorted_rows(rerun_df, "action") == [("unchanged",)] * 3
    assert collect_sorted_rows(store.read(ZONES), "location_id", "zone") == [
        (1, "Old Quay"),
        (2, None),
        (263, " Edge "),
    ]
    assert store.read(ZONES).filter("created_at = '2020-01-01'").count() == 2
    rejected_rows = collect_sorted_rows(
        store.read(setup.REJECTED_ZONES), "line_no", "reason"
    )
    assert rejected_rows == [
        (3, "zone is too long"),
        (5, "location_id is out of range"),
    ]


def test_load_zones_recovers_after_failed_overwrite_empties_table(spark, store):
    store.append(ZONES, make_df(spark, ZONES, STORED_ZONES))
    feed_df = make_df(spark, ZONE_FEED, ZONE_FEED_ROWS)
    with crash_after_writing(
        ZONES, written=lambda df: df.filter("location_id < 0")
    ), pytest.raises(OSError):
        setup.load_zones(store, feed_df)
    assert store.read(ZONES).isEmpty()
    setup.load_zones(store, feed_df)
    assert collect_sorted_rows(store.read(ZONES), "location_id") == [(1,), (2,), (263,)]


def test_import_rejects_duplicate_ids_and_null_required_columns(spark, store):
    updated_trip = trip(trip_id=1, fare_amount=-5, updated_at=at("2024-03-01"))
    incomplete_trips = [
        trip(trip_id=2, total_amount=None),
        trip(trip_id=3, passenger_count=None),
        trip(trip_id=None),
    ]
    source_df = make_trips_df(
        spark,
        [
            trip(trip_id=1),
            updated_trip,
            updated_trip,
            trip(trip_id=2),
            *incomplete_trips,
        ],
    )

    assert setup.import_trips(store, source_df) == {"loaded_rows": 2, "refused_rows": 5}
    expected_rejects = [
        (None, "required"),
        (1, "id_repeated"),
        (1, "id_repeated"),
        (2, "required"),
        (3, "required"),
    ]
    assert (
        collect_sorted_rows(store.read(setup.REJECTED_IMPORTS), "trip_id", "reason")
        == expected_rejects
    )
    assert setup.import_trips(store, source_df) == {"loaded_rows": 0, "refused_rows": 7}
    assert (
        store.read(setup.REJECTED_IMPORTS).filter("reason = 'id_in_use'").count() == 4
    )
    assert collect_sorted_rows(store.read(TRIPS), "trip_id", "fare_amount") == [
        (1, -5),
        (2, 10),
    ]


def test_view_published_by_query_reflects_later_load(spark, store):
    setup.import_trips(store, make_trips_df(spark, [trip()]))
    assert daily_revenue(spark, store.root).first().trips == 1
    setup.import_trips(store, make_trips_df(spark, [trip()]))
    assert spark.table("daily_revenue").first().trips == 2


def test_views_reflect_later_loads_without_republishing(spark, store):
    for _ in range(2):
        setup.publish_views(store)
    assert spark.table(f"{store.database}.daily_revenue").isEmpty()

    setup.import_trips(
        store,
        make_trips_df(spark, [trip() for _ in range(12)] + [trip(total_amount=300)]),
    )
    for name in VIEWS:
        assert (
            collect_sorted_rows(spark.table(f"{store.database}.{name}"))
            == collect_sorted_rows(query_view(store.read(TRIPS), name))
            != []
        )
