"""Tests for validating raw trip rows and cleaning their values."""

import math
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import make_raw_trip, make_raw_trips_df
from tripmetrics.operators.cleaning import (
    clean_raw,
    get_rejected_raw_rows,
    stage_counts,
)
from tripmetrics.schemas import RAW_TRIPS
from tripmetrics.sources.dataset import read_table


@pytest.mark.parametrize(
    ("row", "reason", "rules_broken"),
    [
        (make_raw_trip(total_amount=0), "total", 1),
        (make_raw_trip(fare_amount=math.nan), "fare", 1),
        (make_raw_trip(trip_distance=math.inf), "distance", 1),
        (make_raw_trip(passenger_count=None), "passengers", 1),
        (make_raw_trip("2024-01-01 00:00", file_month="2023-12"), "month", 1),
        (make_raw_trip(tpep_pickup_datetime=None), "month", 2),
        (make_raw_trip("2024-01-10 10:00:05", minutes=0.8), "duration", 1),
        (make_raw_trip(minutes=301), "duration", 1),
        (make_raw_trip(tpep_dropoff_datetime=None), "duration", 1),
        (make_raw_trip(vendorid=None), "required", 1),
        (
            make_raw_trip(total_amount=-12, fare_amount=-10, payment_type=None),
            "total",
            3,
        ),
    ],
)
def test_rejection_reason_is_first_failed_rule(spark, row, reason, rules_broken):
    raw_df = make_raw_trips_df(spark, [row])
    assert collect_sorted_rows(
        get_rejected_raw_rows(raw_df), "reason", "rules_broken"
    ) == [(reason, rules_broken)]
    assert clean_raw(raw_df).isEmpty()


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        (
            make_raw_trip("2023-12-31 23:59:59", minutes=0.1),
            {"trip_duration_minutes": 1},
        ),
        (make_raw_trip(minutes=300.9), {"trip_duration_minutes": 300}),
        (make_raw_trip(trip_distance=0.004), {"trip_distance": 0}),
        (
            make_raw_trip(fare_amount=600, total_amount=650),
            {"fare_amount": 500, "total_amount": 500, "revenue_per_minute": 60},
        ),
        (
            make_raw_trip(fare_amount=3e7, trip_distance=1e8),
            {"revenue_per_minute": None, "trip_distance": None},
        ),
        (make_raw_trip(minutes=3), {"revenue_per_minute": Decimal("3.3333")}),
        (
            make_raw_trip(tip_amount=-1, extra=-0.5),
            {"tip_amount": 0, "extra": Decimal("-0.5")},
        ),
        (make_raw_trip(tip_amount=250), {"tip_amount": 200}),
        (
            make_raw_trip(tip_amount=math.inf, mta_tax=math.nan),
            {"tip_amount": 0, "mta_tax": 0, "airport_fee": 0},
        ),
        (make_raw_trip(passenger_count=2.5), {"passenger_count": 2}),
        (
            make_raw_trip(passenger_count=1.5, pulocationid=None),
            {"passenger_count": 2, "pickup_location_id": None},
        ),
    ],
)
def test_values_are_validated_before_rounding_and_clamping(spark, row, expected):
    assert (
        clean_raw(make_raw_trips_df(spark, [row])).select(*expected).first().asDict()
        == expected
    )


def test_every_raw_row_is_either_accepted_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, RAW_TRIPS)
    valid_count = clean_raw(raw_df).count()
    assert 0 < valid_count == raw_df.count() - get_rejected_raw_rows(raw_df).count()
    assert valid_count == sum(
        file_counts.loaded_rows for file_counts in stage_counts(raw_df).collect()
    )
