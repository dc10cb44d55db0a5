"""Check views, reports and dashboard datasets against hand-computed results, and verify their sort order."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import at, make_df, trip, make_trips_df
from tripmetrics.operators import accounts, dashboards, fleet, quality, reports
from tripmetrics.operators.dashboards import DashboardFilters
from tripmetrics.operators.views import query_view
from tripmetrics.plans.catalog import QUERIES
from tripmetrics.schemas import PAYMENT_TYPES, ZONES

NOON = at("2024-01-30 12:00")


@pytest.fixture
def zones(spark):
    rows = [
        (1, "Corvane", "old quay "),
        (2, "corvané", "Old Quay"),
        (3, "Tessock", "Hill"),
        (4, None, None),
    ]
    return make_df(
        spark,
        ZONES,
        [
            dict(zip(("location_id", "borough", "zone"), row, strict=True))
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("daily_revenue", "day", False),
        ("zone_summary", "trips", True),
        ("anomalies", "z_score", True),
        ("revenue_by_zone_time", "total_revenue", True),
        ("revenue_by_zone_time_exact", "total_revenue", True),
        ("tips_by_payment", "avg_tip", True),
        ("tips_by_payment_code", "avg_tip", True),
        ("peak_hours", "trip_volume", True),
        ("hourly_profile", "hour", False),
        ("top_routes", "revenue_per_minute", True),
        ("borough_comparison", "total_revenue", True),
        ("distance_revenue", "distance_bucket", False),
        ("monthly_trend", "year_month", True),
        ("daily_quality", "check_date", True),
        ("daily_quality_all", "date", True),
        ("recent_runs", "execution_date", True),
        ("failed_runs", "execution_date", True),
    ],
)
def test_rows_are_sorted_with_nulls_last(spark, sample_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, sample_dir).collect()]
    sorted_non_nulls = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert len(sorted_non_nulls) > 1
    assert values[: len(sorted_non_nulls)] == sorted_non_nulls


def test_tip_rate_is_mean_of_ratios_in_views_and_ratio_of_means_in_reports(spark):
    trips_df = make_trips_df(
        spark, [trip(fare_amount=10, tip_amount=5), trip(fare_amount=90, tip_amount=9)]
    )
    assert collect_sorted_rows(
        query_view(trips_df, "daily_revenue"), "avg_fare", "avg_tip_pct"
    ) == [(12, 30)]
    assert collect_sorted_rows(
        reports.tips_by_payment_code(trips_df), "tip_percentage"
    ) == [(14,)]


def test_payment_split_groups_unlabelled_codes_separately(spark):
    trips_df = make_trips_df(spark, [trip(payment_type=code) for code in (0, 5, 6, 6)])
    payment_split = collect_sorted_rows(
        query_view(trips_df, "payment_split"), "payment_label", "trips"
    )
    assert payment_split == [("App or digital", 1), ("Other", 1), ("Other", 2)]


def test_anomalies_must_strictly_exceed_three_population_stddevs(spark):
    totals_by_zone = {
        1: [10] * 9 + [110],
        2: [10] * 10 + [120],
        3: [10] * 20,
        4: [10],
        None: [10] * 20 + [400],
    }
    rows = [
        trip(pickup_location_id=zone_id, total_amount=total)
        for zone_id in totals_by_zone
        for total in totals_by_zone[zone_id]
    ]
    anomalies_df = query_view(make_trips_df(spark, rows), "anomalies")
    assert collect_sorted_rows(anomalies_df, "zone_id", "fare", "z_score") == [
        (2, 120, Decimal("3.16"))
    ]


def test_anomaly_limit_breaks_ties_by_lowest_id(spark):
    normal_trips = [
        trip(pickup_location_id=zone_id) for zone_id in range(1100) for _ in range(20)
    ]
    outlier_trips = [
        trip(trip_id=-n, pickup_location_id=n % 1100, total_amount=99)
        for n in range(2200)
    ]
    anomalies_df = query_view(
        make_trips_df(spark, normal_trips + outlier_trips), "anomalies"
    )
    assert [row.id for row in anomalies_df.collect()] == list(range(-2199, -1199))


def test_partial_first_day_is_included_by_timestamp_filter_but_excluded_by_date_filter(
    spark, zones
):
    trips_df = make_trips_df(
        spark,
        [
            trip("2023-12-31 11:59:59"),
            trip("2023-12-31 18:00"),
            trip("2024-06-01 07:00"),
        ],
    )
    assert collect_sorted_rows(
        reports.peak_hours(trips_df, NOON), "hour", "day_name"
    ) == [(7, "Saturday"), (18, "Sunday")]
    assert collect_sorted_rows(
        reports.borough_comparison(trips_df, zones, NOON), "trip_count"
    ) == [(1,)]
    assert collect_sorted_rows(
        reports.borough_comparison(trips_df, zones, at("2024-01-30")), "trip_count"
    ) == [(1,), (2,)]


def test_zones_are_grouped_by_name_with_one_group_for_null_names(spark, zones):
    trips_df = make_trips_df(
        spark,
        [trip(NOON, pickup_location_id=zone_id) for zone_id in (1, 1, 4, 99, None)],
    )
    assert collect_sorted_rows(
        reports.revenue_by_zone_time(trips_df, zones, NOON), "zone", "trips"
    ) == [(None, 3), ("Old Quay", 2)]


def test_top_routes_require_more_than_fifty_trips_with_valid_duration(spark, zones):
    within_old_quay = [
        trip(minutes=5 + 115 * (n % 2), pickup_location_id=1 + n % 2) for n in range(51)
    ]
    from_hill = [
        trip(minutes=minutes, pickup_location_id=3) for minutes in [10] * 50 + [4, 121]
    ]
    routes_df = reports.top_routes(
        make_trips_df(spark, within_old_quay + from_hill), zones
    )
    assert collect_sorted_rows(
        routes_df, "pickup_zone", "dropoff_zone", "route_frequency"
    ) == [("Old Quay", "Old Quay", 51)]


@pytest.mark.parametrize(
    ("selection", "trip_ids"),
    [
        (DashboardFilters(), [1, 2, 3, 4]),
        (DashboardFilters(first_day=date(2024, 1, 11)), [3, 4]),
        (DashboardFilters(last_day=date(2024, 1, 10)), [1, 2]),
        (DashboardFilters(payment_types=[2, 3]), [2]),
        (DashboardFilters(payment_types=[]), []),
        (DashboardFilters(borough="CORVANE "), [1, 2]),
        (DashboardFilters(zone="hill"), [3]),
        (DashboardFilters(borough="Corvane", zone="Hill"), []),
    ],
)
def test_each_dashboard_filter_is_optional(spark, zones, selection, trip_ids):
    rows = [
        trip("2024-01-10 00:00", trip_id=1),
        trip(
            "2024-01-10 23:59:59.999999",
            trip_id=2,
            pickup_location_id=2,
            payment_type=2,
        ),
        trip("2024-01-11 00:00", trip_id=3, pickup_location_id=3),
        trip("2024-01-11 00:00", trip_id=4, pickup_location_id=None),
    ]
    filtered_df = dashboards.filter_trips(make_trips_df(spark, rows), zones, selection)
    assert collect_sorted_rows(filtered_df, "trip_id") == [
        (trip_id,) for trip_id in trip_ids
    ]


def test_monthly_changes_compare_with_previous_calendar_month(spark):
    rows = [
        trip("2023-12-05", payment_type=9),
        trip("2023-12-06"),
        trip("2024-01-05"),
        trip("2024-03-05"),
    ]
    trips_df = make_trips_df(spark, rows)
    changes = collect_sorted_rows(
        dashboards.month_over_month(trips_df), "year_month", "trips_change_pct"
    )
    assert changes == [("2023-12", None), ("2024-01", -50), ("2024-03", None)]

    payment_types_df = make_df(
        spark, PAYMENT_TYPES, [{"payment_type_id": 1, "payment_type_name": "Card"}]
    )
    unmatched_df = dashboards.monthly_payment_shift(trips_df, payment_types_df).filter(
        "payment IS NULL"
    )
    shifts = collect_sorted_rows(unmatched_df, "year_month", "trips", "change_points")
    assert shifts == [("2023-12", 1, None), ("2024-01", 0, -50), ("2024-03", 0, None)]


def test_trips_in_progress_span_midnight_and_exclude_dropoff_time(spark):
    rows = [
        trip("2024-01-09 23:00", 600),
        trip("2024-01-10 08:00"),
        trip("2024-01-10 08:10"),
        trip(minutes=0),
    ]
    assert collect_sorted_rows(fleet.trips_in_progress(make_trips_df(spark, rows))) == [
        (at("2024-01-09 23:00"), 1, 1, at("2024-01-09 23:00")),
        (at("2024-01-10 08:00"), 2, 2, at("2024-01-10 08:00")),
    ]


def test_volume_alerts_flag_missing_and_doubled_days_but_not_following_days(spark):
    days = [at("2024-01-01") + timedelta(days=n) for n in range(50) if n != 30] + [
        at("2024-02-02")
    ]
    assert collect_sorted_rows(
        quality.volume_alerts(make_trips_df(spark, map(trip, days)))
    ) == [
        (date(2024, 1, 31), 0, 1, -100),
        (date(2024, 2, 2), 2, 1, 100),
    ]


def test_refunds_match_charges_by_ride_and_amount(spark):
    totals = (12, 12, -12, 30, -30, -30, -7)
    rows = [
        trip(trip_id=n, total_amount=total, dropoff_location_id=None)
        for n, total in enumerate(totals)
    ]
    matches_df = accounts.match_refunds(
        make_trips_df(spark, [*rows, trip(total_amount=7)])
    )
    assert collect_sorted_rows(matches_df, "trip_id", "charge_trip_id", "status") == [
        (2, 0, "matched"),
        (4, 3, "over_refunded"),
        (5, 3, "over_refunded"),
        (6, None, "no_charge"),
    ]
