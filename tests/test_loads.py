"""Tests for loading monthly files, warehouse rows and CSV files into a store."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.faults import fail_first_task_attempt
from tests.rows import (
    make_df,
    make_raw_trip,
    make_raw_trips_df,
    trip,
    count_trips_by_month,
)
from tripmetrics.jobs import loads
from tripmetrics.jobs.journal import Load
from tripmetrics.jobs.loads import FULL, INCREMENTAL, load_month
from tripmetrics.jobs.setup import import_trips
from tripmetrics.operators.cleaning import clean_raw
from tripmetrics.schemas import RUN_LOGS, SOURCE_COLUMNS, TRIPS, WAREHOUSE_TRIPS
from tripmetrics.sources.csv_files import read_lines
from tripmetrics.sources.store import Store

JANUARY_ROWS = [
    make_raw_trip("2024-01-20 09:00"),
    make_raw_trip("2024-01-05 09:00"),
    make_raw_trip("2024-01-05 09:00"),
]
INVALID_ROWS = [make_raw_trip(fare_amount=0), make_raw_trip(vendorid=None)]

CSV_HEADER = ",".join(SOURCE_COLUMNS)
CSV_LINE = "1,2024-04-01 08:00:00,2024-04-01 08:10:00,1,2.5,7,8,1,{fare},,,2,,,,12"


def trip_ids(store: Store) -> list[int]:
    return [trip_id for (trip_id,) in collect_sorted_rows(store.read(TRIPS), "trip_id")]


def test_task_retries_write_and_count_each_trip_exactly_once(spark, store):
    cleaned_df = clean_raw(make_raw_trips_df(spark, JANUARY_ROWS * 20)).coalesce(2)
    assert Load(store).add(fail_first_task_attempt(cleaned_df)) == 60
    assert len(trip_ids(store)) == len(set(trip_ids(store))) == 60


def test_warehouse_backfill_is_idempotent_and_quarantines_unparseable_required_codes(
    spark, store
):
    codes = {
        "vendor_id": " 2 ",
        "payment_type": "1.0",
        "pickup_location_id": "007",
        "dropoff_location_id": "n/a",
    }
    rows = [
        trip(pickup, **codes)
        for pickup in ("2018-12-31 23:59:59", "2019-01-01", "2019-02-28 23:59:59")
    ]
    rows.append(trip("2019-01-05", **codes | {"payment_type": "card"}))
    make_df(spark, WAREHOUSE_TRIPS, rows).createOrReplaceTempView("archive")

    for _ in range(2):
        loads.backfill_from_warehouse(
            store, "archive", date(2019, 1, 1), date(2019, 2, 28)
        ).raise_on_failure()
    assert collect_sorted_rows(store.read(TRIPS), *codes) == [(2, 1, 7, None)] * 2
    assert count_trips_by_month(store) == {"2019-01": 1, "2019-02": 1}
    assert collect_sorted_rows(
        store.read(loads.REJECTED_WAREHOUSE_TRIPS), "payment_type", "reason"
    ) == [("card", "required")]


def test_csv_lines_are_loaded_or_quarantined_with_source_location(store, landing):
    # The truncated and malformed lines are synthetic test data.
    lines = [CSV_LINE.format(fare=fare) for fare in ("9.5", '"600"', "0", "NaN")] + [
        CSV_LINE[:30],
        "",
    ]
    Path(landing, "monday.csv").write_text("\r\n".join(["﻿" + CSV_HEADER, *lines, ""]))

    report = loads.load_csv(store, landing)
    assert report.counts == {
        "read_lines": 6,
        "malformed_lines": 3,
        "dropped_lines": 1,
        "loaded_rows": 2,
    }
    loaded_rows = collect_sorted_rows(
        store.read(TRIPS), "file_name", "line_no", "fare_amount"
    )
    assert loaded_rows == [("monday.csv", 2, 9.5), ("monday.csv", 3, 500)]
    assert collect_sorted_rows(
        store.read(loads.REJECTED_CSV_LINES), "line_no", "line_text", "reason"
    ) == [
        (4, lines[2], "fare"),
        (5, lines[3], "malformed"),
        (6, lines[4], "malformed"),
        (7, "", "malformed"),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, landing, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    expected = [
        (name, line_no, f"{name} {line_no}")
        for name in ("a.csv", "b.csv")
        for line_no in range(1, 400)
    ]
    for file_name in ("a.csv", "b.csv"):
        Path(landing, file_name).write_text(
            "\n".join(text for name, _, text in expected if name == file_name)
        )
    assert collect_sorted_rows(read_lines(spark, landing)) == expected
