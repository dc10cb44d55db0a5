"""Tests against hand-calculated results, covering ties, nulls and boundary values."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted_rows
from tests.rows import (
    at,
    make_df,
    make_raw_trip,
    make_raw_trips_df,
    trip,
    make_trips_df,
)
from tripmetrics import schemas
from tripmetrics.operators import (
    accounts,
    dashboards,
    fleet,
    quality,
    reports,
    runs,
    zone_trends,
)
from tripmetrics.operators.rides import reconcile
from tripmetrics.operators.summaries import summarise
from tripmetrics.operators.views import query_view
from tripmetrics.sources.csv_files import check_files

JAN_10 = date(2024, 1, 10)
JAN_17 = date(2024, 1, 17)


def figures(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in collect_sorted_rows(df, *columns)
    ]


@pytest.fixture
def zones(spark) -> DataFrame:
    rows = [(1, "Quay", "West"), (2, "Hill", None), (3, "QUAY ", "East")]
    return make_df(
        spark,
        schemas.ZONES,
        [dict(zip(("location_id", "zone", "borough"), row)) for row in rows],
    )


@pytest.fixture
def trips(spark) -> DataFrame:
    """Return trips on two Wednesdays: three from the Quay zone, using both of its IDs, and a refund with no zone."""
    rows = [
        trip(
            "2024-01-10 08:00", 30, fare_amount=10.00, tip_amount=3, total_amount=13.00
        ),
        trip(
            "2024-01-10 08:59",
            31,
            fare_amount=10.01,
            tip_amount=None,
            total_amount=10.01,
            payment_type=2,
        ),
        trip(
            "2024-01-17 08:30",
            0,
            fare_amount=20,
            tip_amount=0,
            total_amount=23.01,
            pickup_location_id=3,
        ),
        trip(
            "2024-01-17 09:00",
            fare_amount=-0.5,
            tip_amount=None,
            total_amount=-0.5,
            pickup_location_id=None,
        )
        | {"trip_duration_minutes": None, "trip_distance": 0.99, "payment_type": 9},
    ]
    return make_trips_df(spark, rows)


def test_hourly_patterns_include_zero_durations_and_ignore_nulls(trips):
    patterns_df = query_view(trips, "hourly_patterns")
    assert figures(patterns_df) == [
        (8, "Wednesday", 3, 46.02, 20.3),
        (9, "Wednesday", 1, -0.5, None),
    ]


def test_daily_zone_metrics_round_half_up(trips, zones):
    summary_df = summarise(schemas.DAILY_ZONE_METRICS, trips, zones)
    columns = (
        "trip_date",
        "zone_name",
        "avg_fare",
        "avg_tip",
        "revenue_per_trip",
        "credit_card_trips",
        "cash_trips",
    )
    assert figures(summary_df, *columns) == [
        (JAN_10, "Quay", 10.01, 3, 11.51, 1, 1),
        (JAN_17, None, -0.5, None, -0.5, 0, 0),
        (JAN_17, "QUAY ", 20, 0, 23.01, 1, 0),
    ]


def test_payment_analysis_groups_name_variants_and_divides_unrounded_means(
    spark, trips
):
    payment_types = [
        {"payment_type_id": code, "payment_type_name": name}
        for code, name in ((1, "card"), (2, "Card "))
    ]
    summary_df = summarise(
        schemas.PAYMENT_ANALYSIS,
        trips,
        make_df(spark, schemas.PAYMENT_TYPES, payment_types),
    )
    actual = figures(
        summary_df,
        "trip_date",
        "payment_type_name",
        "transaction_count",
        "tip_percentage",
        "min_tip",
    )
    assert actual == [
        (JAN_10, "Card ", 2, 29.99, 3),
        (JAN_17, None, 1, None, None),
        (JAN_17, "Card ", 1, 0, 0),
    ]


def test_route_efficiency_groups_same_name_zones_under_first_borough(trips, zones):
    routes_df = summarise(schemas.ROUTE_EFFICIENCY, trips, zones)
    actual = figures(
        routes_df,
        "pickup_zone",
        "pickup_borough",
        "route_frequency",
        "revenue_per_minute",
        "days_active",
    )
    assert actual == [(None, None, 1, None, 1), ("QUAY ", "East", 3, 0.6559, 2)]


def test_top_routes_require_more_than_100_trips_within_duration_bounds(spark, zones):
    rows = [trip(minutes=5) for _ in range(100)] + [trip(minutes=120, fare_amount=111)]
    rows += [
        trip(minutes=minutes, pickup_location_id=2) for minutes in (4, 121, *[5] * 100)
    ]
    routes_df = reports.top_routes(
        make_trips_df(spark, rows), zones, more_than=100, rounded=False
    )
    actual = figures(
        routes_df, "pickup_zone", "route_frequency", "avg_fare", "revenue_per_minute"
    )
    assert actual == [("QUAY ", 101, 11, 1.79)]


def test_top_zones_break_ties_by_lowest_id(trips, zones):
    actual = figures(
        dashboards.top_zones(trips, zones, JAN_17),
        "period",
        "position",
        "location_id",
        "revenue",
    )
    assert actual == [
        ("all", 1, 1, 23.01),
        ("all", 2, 3, 23.01),
        ("today", 1, 3, 23.01),
    ]


def test_fare_scatter_labels_bins_by_lower_bound(trips):
    assert figures(
        dashboards.fare_scatter(trips), "axis", "x_from", "fare_from", "payment_type"
    ) == [
        *(
            ("distance", 0, -5, 9),
            ("distance", 2, 10, 1),
            ("distance", 2, 10, 2),
            ("distance", 2, 20, 1),
        ),
        *(("duration", 0, 20, 1), ("duration", 30, 10, 1), ("duration", 30, 10, 2)),
    ]


def test_gauges_compare_rounded_value_to_target(trips):
    assert figures(
        dashboards.target_gauges(trips, dashboards.KpiTargets(on_time_rate=66.67))
    ) == [
        ("on_time_rate", 66.67, 66.67, True),
        ("revenue_per_trip", 11.38, 25, False),
        ("tip_percentage", 15.19, 15, True),
    ]


def test_filter_totals_distinguish_null_borough_from_subtotal(trips, zones):
    cube_df = dashboards.dashboard_filter_totals(trips, zones).filter(
        "rolled_up IN (5, 7)"
    )
    actual = figures(
        cube_df, "rolled_up", "borough", "trips", "active_zones", "avg_fare"
    )
    assert actual == [
        (5, None, 1, 0, -0.5),
        (5, "East", 1, 1, 20),
        (5, "West", 2, 1, 10.01),
        (7, None, 4, 2, 9.88),
    ]


def test_reconciliation_counts_duplicate_rides_individually(spark):
    source_rows = [make_raw_trip(pulocationid=None)] * 3 + [
        make_raw_trip("2024-01-10 09:00"),
        make_raw_trip(fare_amount=0),
    ]
    stored_rows = [
        trip(pickup_location_id=None),
        trip("2024-01-10 09:00"),
        trip("2024-01-10 09:00"),
        trip("2023-01-01"),
    ]
    reconciliation_df = reconcile(
        make_raw_trips_df(spark, source_rows), make_trips_df(spark, stored_rows)
    )
    assert figures(reconciliation_df) == [
        (date(2023, 1, 1), 0, 1, 0, 0, 1),
        (JAN_10, 4, 3, 2, 2, 1),
    ]


def test_check_files_skips_header_and_counts_only_well_formed_duplicates(spark):
    # Synthetic CSV lines; February 30 is a deliberately invalid date.
    valid_line = "1,2024-02-01 08:00:00,2024-02-01 08:10:00,1,2.5,7,8,1,10,,,2,,,,12"
    lines = [
        "header",
        valid_line,
        valid_line,
        "",
        "",
        valid_line.replace("02-01", "02-30"),
        valid_line,
    ]
    rows = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]
    file_stats_df = check_files(
        make_df(spark, schemas.CSV_LINES, [*rows, rows[0] | {"file_name": "b"}])
    )
    assert figures(file_stats_df) == [("a", 6, 3, 4, 2), ("b", 0, 0, None, 0)]


def test_zone_balance_resets_at_midnight(spark):
    rows = [
        trip("2024-01-10 22:00"),
        trip("2024-01-10 23:00"),
        trip("2024-01-10 23:50"),
    ]
    balance_df = fleet.zone_hourly_balance(make_trips_df(spark, rows)).filter(
        "location_id = 2"
    )
    expected = [
        (at("2024-01-10 22:00"), 1, 1),
        (at("2024-01-10 23:00"), 1, 2),
        (at("2024-01-11"), 1, 1),
    ]
    assert figures(balance_df, "hour_start", "net", "day_net") == expected


def test_peak_concurrent_trips_has_microsecond_precision(spark):
    intervals = [
        ("00.000001", "00.000900"),
        ("00.000900", "02"),
        ("00.001500", "01.000002"),
        ("01.000001", "03"),
    ]
    rows = [
        trip(
            f"2024-01-10 08:00:{start}", dropoff_datetime=at(f"2024-01-10 08:00:{end}")
        )
        for start, end in intervals
    ]
    peaks_df = fleet.trips_in_progress(make_trips_df(spark, rows))
    assert figures(peaks_df) == [
        (at("2024-01-10 08:00"), 4, 3, at("2024-01-10 08:00:01.000001"))
    ]


def test_rolling_revenue_window_covers_current_and_six_preceding_days(spark):
    rows = [trip(f"2024-01-{day:02}", total_amount=day) for day in (3, 4, 10, 11, 17)]
    rows += [
        trip("2024-01-17", total_amount=total, pickup_location_id=total)
        for total in (27, 28)
    ]
    rolling_df = (
        zone_trends.zone_rolling_revenue(make_trips_df(spark, rows))
        .filter("day(trip_date) = 17")
        .drop("trip_date")
    )
    assert figures(rolling_df) == [
        (1, 17, 28, 14, 1),
        (27, 27, 27, 0, 3),
        (28, 28, 28, 0, 1),
    ]


def test_peak_hours_break_ties_by_earliest_hour_of_week_starting_monday(spark, zones):
    pickups = (
        "2024-01-07 01:00",
        "2024-01-08 23:00",
        "2024-01-09 00:00",
        "2024-01-06 12:00",
        "2024-01-13 12:59",
    )
    peak_hours_df = zone_trends.zone_peak_hours(
        make_trips_df(spark, map(trip, pickups)), zones
    )
    actual = figures(peak_hours_df, "position", "day_name", "hour", "share_pct")
    assert actual == [
        (1, "Saturday", 12, 40),
        (2, "Monday", 23, 20),
        (3, "Tuesday", 0, 20),
    ]


def test_archive_comparison_parses_location_ids_and_caps_fares(spark, trips, zones):
    fares = [("001", 900), (" 1.0 ", 0.01), ("2", 5), ("n/a", 5), ("2", 0)]
    archive_rows = [
        {
            "pickup_datetime": at("2019-01-01"),
            "pickup_location_id": code,
            "fare_amount": fare,
        }
        for code, fare in fares
    ]
    periods = (date(2019, 1, 1), date(2019, 1, 1)), (JAN_10, JAN_17)
    comparison_df = zone_trends.zone_change_since_archive(
        trips, make_df(spark, schemas.WAREHOUSE_TRIPS, archive_rows), zones, *periods
    )
    assert figures(comparison_df) == [
        (1, "Quay", 2, 2, 250.01, 10.01, 66.67, 66.67),
        (2, "Hill", 1, 0, 5, None, 33.33, 0),
        (3, "QUAY ", 0, 1, None, 20, 0, 33.33),
    ]


def test_revenue_components_sum_to_total_amount(trips):
    actual = figures(
        accounts.revenue_components(trips).filter("amount != 0"),
        "component",
        "amount",
        "share_pct",
    )
    assert actual == [
        ("fare_amount", 39.51, 86.8),
        ("tip_amount", 3, 6.59),
        ("unitemised", 3.01, 6.61),
    ]


def test_coverage_gaps_span_full_hours_without_pickups(trips):
    assert figures(quality.coverage_gaps(trips)) == [
        (at("2024-01-10 09:00"), at("2024-01-17 08:00"), 167)
    ]


def test_late_arrivals_measure_delay_in_calendar_days(spark):
    timestamps = (at("2024-01-11 23:59"), at("2024-01-12"), at("2024-02-10"), None)
    late_arrivals_df = quality.late_arrivals(
        make_trips_df(spark, [trip("2024-01-10", created_at=ts) for ts in timestamps])
    )
    assert figures(late_arrivals_df) == [("2024-01", 3, 33.33, 66.67, 66.67, 31)]


def test_source_profile_excludes_non_finite_values_from_min_and_max(spark):
    rows = [
        make_raw_trip(extra=extra)
        for extra in (None, math.nan, -math.inf, -1.5, 0.0, 4.0)
    ]
    profile_df = quality.source_profile(make_raw_trips_df(spark, rows)).filter(
        "field = 'extra'"
    )
    assert figures(profile_df) == [("2024-01", "extra", 6, 1, 2, 1, -1.5, 4)]


def test_run_health_throughput_uses_only_successful_runs_with_complete_metrics(spark):
    columns = ("status", "records_loaded", "execution_time_seconds")
    outcomes = [
        ("SUCCESS", 100, 3),
        ("success ", 50, None),
        ("Failed", 7, 90),
        (None, 1, 1),
    ]
    log_rows = [
        dict(zip(columns, outcome), execution_date=at("2024-01-10 02:00"))
        for outcome in outcomes
    ]
    assert figures(runs.run_health(make_df(spark, schemas.RUN_LOGS, log_rows))) == [
        (JAN_10, 4, 1, 25, 150, 33.33, 90)
    ]
