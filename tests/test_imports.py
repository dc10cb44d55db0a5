"""Tests for import validation: accepted and rejected rows, and the number of scans and shuffles required."""

from unittest.mock import patch

import pytest

from tests.comparing import with_read_counter, get_physical_plan, collect_sorted_rows
from tests.rows import at, trip, make_trips_df
from tripmetrics.operators import joins
from tripmetrics.operators.imports import validate_import


@pytest.mark.parametrize(
    ("spacing", "in_use", "shuffles"),
    [(16, slice(260), 0), (2**40, slice(590), 0), (16, slice(None, None, 2), 1)],
    ids=["overlapping ids", "sparse ids sent again", "alternating ids"],
)
def test_validation_shuffles_rows_at_most_once(
    spark, configure, spacing, in_use, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(joins.BROADCAST_LIMIT, 2000)
    ids = [spacing * number for number in range(-128, 472)]
    existing_ids = ids[in_use]
    updated_trip = trip(trip_id=ids[-1], fare_amount=7, updated_at=at("2024-03-01"))
    extra_trips = [
        updated_trip,
        trip(trip_id=ids[0]),
        trip(trip_id=ids[0], vendor_id=None),
        trip(trip_id=None),
    ]
    incoming_df = make_trips_df(
        spark, [trip(trip_id=trip_id) for trip_id in ids] + extra_trips
    )

    with patch.object(joins, "join_spread", wraps=joins.join_spread) as join_spy:
        accepted_df, rejected_df = validate_import(
            incoming_df,
            make_trips_df(spark, [trip(trip_id=trip_id) for trip_id in existing_ids]),
        )

    new_ids = sorted(set(ids[:-1]) - set(existing_ids))
    assert collect_sorted_rows(accepted_df, "trip_id", "fare_amount") == [
        *((trip_id, 10) for trip_id in new_ids),
        (ids[-1], 7),
    ]
    reasons = [(trip_id, "id_in_use") for trip_id in (ids[0], *existing_ids)]
    reasons += [(ids[0], "required"), (ids[-1], "id_repeated")]
    assert collect_sorted_rows(rejected_df, "trip_id", "reason") == [
        (None, "required"),
        *sorted(reasons),
    ]
    assert join_spy.call_count == shuffles
    assert "SortMergeJoin" not in get_physical_plan(accepted_df) + get_physical_plan(
        rejected_df
    )


@pytest.mark.parametrize(
    ("ids", "free", "reasons", "passes"),
    [
        ([1, 2, 2], [], [(1, "id_in_use"), (2, "id_in_use"), (2, "id_in_use")], 2),
        ([None, 1], [], [(None, "required"), (1, "id_in_use")], 2),
        ([None, None], [], [(None, "required")] * 2, 2),
        ([3, 3, 3], [3], [(3, "id_repeated")] * 2, 2),
        ([None, 3], [3], [(None, "required")], 4),
        ([1, 3], [3], [(1, "id_in_use")], 4),
        (
            [None, 1, 3, 4, 4],
            [3, 4],
            [(None, "required"), (1, "id_in_use"), (4, "id_repeated")],
            5,
        ),
    ],
    ids=[
        "sent again",
        "sent again with a gap",
        "no ids",
        "only copies",
        "a gap",
        "overlapping",
        "every fault",
    ],
)
def test_validation_scans_input_only_for_outcomes_that_occur(
    spark, ids, free, reasons, passes
):
    rows_read = spark.sparkContext.accumulator(0)
    incoming_df = make_trips_df(
        spark, [trip(trip_id=trip_id) for trip_id in ids]
    ).coalesce(1)
    existing_df = make_trips_df(spark, [trip(trip_id=1), trip(trip_id=2)])

    accepted_df, rejected_df = validate_import(
        with_read_counter(incoming_df, rows_read), existing_df
    )

    assert sorted(row.trip_id for row in accepted_df.collect()) == free
    assert collect_sorted_rows(rejected_df, "trip_id", "reason") == reasons
    assert (accepted_df.columns, rejected_df.columns) == (
        incoming_df.columns,
        [*incoming_df.columns, "reason"],
    )
    assert rows_read.value <= passes * len(ids)


def test_empty_import_has_no_rejected_rows(spark):
    accepted_df, rejected_df = validate_import(
        make_trips_df(spark, []), make_trips_df(spark, [trip()])
    )
    assert accepted_df.isEmpty()
    assert rejected_df is None
