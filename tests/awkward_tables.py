"""Edge-case dataset generator. All values, including the malformed CSV lines, are synthetic.

Values are sampled from short lists so that ties, rounding midpoints and duplicates are common. A third of the
trips and raw source rows are duplicates of a single trip.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import at, make_raw_trip, trip, write_rows
from tripmetrics import schemas
from tripmetrics.sources.dataset import table_path

# Month and reporting period boundaries, both DST transitions, a leap day, and outlier timestamps.
_BASE_TIMESTAMPS = (
    *(
        "2023-10-01",
        "2023-12-15",
        "2023-12-31 12:00",
        "2024-01-01",
        "2024-01-16",
        "2024-01-23 12:00",
    ),
    *(
        "2024-01-24",
        "2024-01-29 12:00",
        "2024-01-30 12:00",
        "2024-02-01",
        "2024-02-29 23:50",
    ),
    *(
        "2023-11-05 01:30",
        "2024-03-10 01:55",
        "2024-03-10 02:30",
        "1970-01-01",
        "2049-06-30 23:59",
    ),
)
_OFFSET_SECONDS = (0, 0, -1e-6, -1, -0.5, 50, 59.9, 600, 3599, 86_400, -7 * 86_400)
_ZONE_IDS = (1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, None, 0, -4, 264, 5_000_000_000)
_PAYMENT_CODES = (1, 1, 1, 2, 2, 3, 5, 6, 7, 8, 0, -1, 5_000_000_000)
_AMOUNTS = (
    0,
    0.01,
    -0.01,
    -0.5,
    2.5,
    4,
    8,
    10.05,
    10.06,
    -10.05,
    33.33,
    500,
    99_999_999.99,
)
_DOUBLES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -1,
    0.004,
    0.125,
    1.005,
    2.675,
    200.004,
    500.001,
    3e7,
    1e300,
)
_CODES = (
    "1",
    "2",
    "2",
    "2.0",
    " 2 ",
    "002",
    "",
    None,
    "n/a",
    "2.00",
    "-2",
    "٢",
    "2\n",
    "\t2",
    "9" * 18,
    "9" * 19,
)
_CSV_FIELDS = (
    "1",
    "2024-03-10 01:55:50",
    "2024-03-10 02:30:10",
    "2",
    "1.5",
    "7",
    "8",
    "1",
    "9.25",
)
_CSV_FIELDS += ("", "0.5", "1", "0", "", "0", "10.75")
_CSV_EDGE_CASES = (
    *(
        "",
        '""',
        '"',
        '"1',
        '1"',
        '"1"',
        '"1,5"',
        " 1",
        "-1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "NaN",
        "２",
        "0",
        "-0",
    ),
    *(
        "600",
        "99999999.99",
        "123456789",
        "1234567890",
        "1\r",
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
    ),
    *(
        "2024-03-10 02:00:60",
        "2024-03-10T02:00:00",
        "2024-3-10 02:00:00",
        '"2024-03-10 02:00:00"',
    ),
)

_ZONES = [
    (1, "Corvane", "Old Quay"),
    (2, "corvané ", "old quay "),
    (3, "Tessock", "ÓLD QUAY"),
    (4, " Corvane", " Old Quay"),
    (5, None, "Hill"),
    (6, "Tessock", None),
    (7, "", ""),
    (8, "Corvane", " "),
    (9, "Tessock", "Never Visited"),
]
_PAYMENT_TYPES = [
    (1, "Bank card"),
    (2, "Cash"),
    (3, "cásh  "),
    (7, "bank card "),
    (8, None),
    (11, "Unused"),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write deterministic edge-case tables to ``data_dir`` and return its path."""
    for table, rows in _generate_tables(random.Random(7)).items():
        write_rows(table_path(str(data_dir), table), table.columns, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write empty tables to ``data_dir`` and return its path."""
    for table in _generate_tables(random.Random(7)):
        write_rows(table_path(str(data_dir), table), table.columns, [])
    return str(data_dir)


def _generate_tables(rng: random.Random) -> dict[schemas.Table, list[dict]]:
    trips = [_random_trip(rng) for _ in range(1200)]
    redelivered = [
        _random_redelivered_trip(rng, stored_trip)
        for stored_trip in rng.choices(trips, k=300)
    ]
    return {
        schemas.TRIPS: trips + [trip("2024-01-30 08:00") for _ in range(600)],
        schemas.RAW_TRIPS: [_random_raw_trip(rng) for _ in range(900)]
        + redelivered
        + [make_raw_trip("2024-01-30 08:00", tip_amount=3)] * 600,
        schemas.WAREHOUSE_TRIPS: [_random_warehouse_trip(rng) for _ in range(800)],
        schemas.CSV_LINES: [
            _random_csv_line(rng, f"day-{n % 3}.csv", n // 3 + 1) for n in range(1500)
        ]
        + [{"file_name": "only-a-header.csv", "line_no": 1, "line_text": "﻿vendorid"}],
        schemas.ZONES: [
            dict(zip(("location_id", "borough", "zone"), row, strict=True))
            for row in _ZONES
        ],
        schemas.ZONE_FEED: [_random_zone_line(rng, line_no) for line_no in range(40)],
        schemas.PAYMENT_TYPES: [
            {"payment_type_id": code, "payment_type_name": name}
            for code, name in _PAYMENT_TYPES
        ],
        schemas.RUN_LOGS: [_run(rng, log_id) for log_id in range(60)],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return at(rng.choice(_BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )


def _random_trip(rng: random.Random) -> dict:
    return trip(
        _random_timestamp(rng),
        rng.choice((-3, 0, 1, 10, 10, 60, 1500, 600_000)),
        vendor_id=rng.choice((1, 2, 6)),
        passenger_count=rng.choice((0, 1, 2, 2**31 - 1)),
        trip_distance=rng.choice(
            (None, 0, -0.8, 0.04, 0.24, 0.25, 3, 100, 100.01, 99_999_999.99)
        ),
        store_and_fwd_flag=rng.choice((None, "Y", "n", "", "Y ")),
        pickup_location_id=rng.choice(_ZONE_IDS),
        dropoff_location_id=rng.choice(_ZONE_IDS),
        payment_type=rng.choice(_PAYMENT_CODES),
        fare_amount=rng.choice(_AMOUNTS),
        tip_amount=rng.choice((None, *_AMOUNTS)),
        total_amount=rng.choice(_AMOUNTS),
        trip_duration_minutes=rng.choice(
            (None, -3, 0, 4, 5, 5, 6, 30, 31, 120, 121, 2**31 - 1)
        ),
        created_at=rng.choice((None, _random_timestamp(rng))),
    )


def _random_raw_trip(rng: random.Random) -> dict:
    row = make_raw_trip(
        _random_timestamp(rng), rng.choice((-2, 0.1, 0.5, 3, 7, 7, 7, 70, 299.9, 300.5))
    )
    edge_values = {
        **dict.fromkeys((*schemas.MONEY_COLUMNS, "trip_distance"), _DOUBLES),
        "passenger_count": (None, math.nan, 0, 0.4, 0.5, 1.5, 2.5, 1e10),
        "file_month": ("2024-01", "2024-02", "2024-1", "2024-13", "", "a/b=c"),
        "pulocationid": _ZONE_IDS,
        **dict.fromkeys(
            (
                "vendorid",
                "payment_type",
                "tpep_pickup_datetime",
                "tpep_dropoff_datetime",
            ),
            (None,),
        ),
    }
    return row | {
        name: rng.choice(edge_values[name]) for name in rng.sample(list(edge_values), 2)
    }


def _random_redelivered_trip(rng: random.Random, stored_trip: dict) -> dict:
    source_fields = {
        source_name: stored_trip[name]
        for source_name, name in schemas.STORED_NAMES.items()
    }
    return make_raw_trip(
        stored_trip["pickup_datetime"],
        **source_fields,
        total_amount=rng.choice((stored_trip["total_amount"], 8)),
        tip_amount=rng.choice((stored_trip["tip_amount"], 1)),
    )


def _random_warehouse_trip(rng: random.Random) -> dict:
    pickup = at(
        rng.choice(("2019-01-01", "2019-03-10 02:30", "2019-10-01", "2020-01-01"))
    )
    amounts = (
        None,
        0,
        -1,
        0.0049,
        0.005,
        7.125,
        7.125,
        12.3456,
        200.005,
        500.0001,
        99_999_999.9999,
    )
    return trip(
        pickup + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
        rng.choice((0, 1, 8, 8, 300, 301)),
        **{
            name: rng.choice(_CODES)
            for name in ("pickup_location_id", "dropoff_location_id", "vendor_id")
        },
        payment_type=rng.choice(("1", "1", "2.0", "card")),
        **{
            name: rng.choice(amounts)
            for name in (*schemas.MONEY_COLUMNS, "trip_distance")
        },
    )


def _random_csv_line(rng: random.Random, file_name: str, line_no: int) -> dict:
    fields = (
        [f'"{field}"' for field in _CSV_FIELDS]
        if rng.random() < 0.2
        else list(_CSV_FIELDS)
    )
    fields[rng.randrange(16)] = rng.choice(_CSV_EDGE_CASES)
    text = ",".join(
        rng.choice((fields,) * 12 + ([], fields[:15], [*fields, ""], fields * 400))
    )
    return {"file_name": file_name, "line_no": line_no, "line_text": text}


def _random_zone_line(rng: random.Random, line_no: int) -> dict:
    return {
        "line_no": line_no,
        "location_id": rng.choice((None, 0, 1, 5, 6, 7, 40, 263, 264)),
        "borough": rng.choice((None, "", "Tessock", "é" * 50, "b" * 51)),
        "zone": rng.choice((None, "", "Hill", " Hill ", "🚕" * 100, "z" * 101)),
        "service_zone": rng.choice((None, None, "Airfield", "s" * 51)),
    }


def _run(rng: random.Random, log_id: int) -> dict:
    return {
        "log_id": log_id,
        "execution_date": at(rng.choice(_BASE_TIMESTAMPS[:4])),
        "records_loaded": rng.choice((None, 0, 1001)),
        "execution_time_seconds": rng.choice((None, 0, 8)),
        "status": rng.choice(
            ("SUCCESS", "success", "FAILED", "Fáiled  ", " FAILED", "FAILED\t", None)
        ),
        "error_message": rng.choice((None, "first line\nsecond line" * 2000)),
    }
