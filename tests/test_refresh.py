"""Tests for incremental summary refresh, queries on pre-aggregated totals, and the nightly run."""

import inspect
import shutil
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import (
    make_df,
    make_raw_trip,
    make_raw_trips_df,
    reopen_store,
    trip,
    make_trips_df,
    count_trips_by_month,
)
from tripmetrics import schemas
from tripmetrics.jobs import loads
from tripmetrics.jobs.logs import log_quality
from tripmetrics.jobs.refresh import rebuild_summary, refresh_summaries
from tripmetrics.jobs.repairs import merge_resent_trips
from tripmetrics.jobs.setup import import_trips, load_zones
from tripmetrics.operators.dashboards import DashboardFilters
from tripmetrics.operators.summaries import SUMMARIES, summarise
from tripmetrics.plans.catalog import QUERIES
from tripmetrics.schemas import QUALITY_LOGS, RUN_LOGS, TRIPS, ZONE_FEED, ZONES
from tripmetrics.sources.store import Store

MONTH_PARTITIONED_SUMMARIES = [
    table for table in SUMMARIES if schemas.MONTH_COLUMN in table.partitioned_by
]
FROM_TOTALS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "from_totals" in inspect.signature(query).parameters
]


@pytest.fixture
def summarised(spark, store) -> Store:
    """Return a store with one trip in each of three months and up-to-date summaries."""
    import_trips(
        store,
        make_trips_df(
            spark, [trip("2023-11-30"), trip("2023-12-31"), trip("2024-01-10")]
        ),
    )
    assert refresh_summaries(store) == ["2023-11", "2023-12", "2024-01"]
    return store


def assert_summaries_match_rebuild(store: Store) -> None:
    for table, summary in SUMMARIES.items():
        rebuilt_df = summarise(
            table, store.read(TRIPS), *map(store.read, summary.lookups)
        )
        assert collect_sorted_rows(
            store.read(table).drop("last_updated")
        ) == collect_sorted_rows(rebuilt_df), table.name


def test_summaries_from_stored_totals_match_full_rebuild(awkward_store):
    assert_summaries_match_rebuild(awkward_store)


def test_refresh_reads_only_new_files_for_late_arriving_trip(spark, summarised):
    existing_files = summarised.read(TRIPS).inputFiles()
    import_trips(summarised, make_trips_df(spark, [trip("2023-12-01")]))
    # Deliberately corrupt the existing files so that the refresh fails if it reads any of them.
    for path in existing_files:
        Path(urlparse(path).path).write_text("not Parquet")
    assert refresh_summaries(summarised) == ["2023-12"]
    assert collect_sorted_rows(
        summarised.read(schemas.MONTHLY_METRICS), "month", "trip_volume"
    ) == [(1, 1), (11, 1), (12, 2)]


def test_refresh_after_repair_updates_only_affected_month(spark, summarised):
    merge_resent_trips(
        summarised,
        make_raw_trips_df(spark, [make_raw_trip("2023-12-31", total_amount=20)]),
    ).raise_on_failure()
    assert refresh_summaries(summarised) == ["2023-12"]
    assert collect_sorted_rows(
        summarised.read(schemas.ZONE_HEATMAP), "total_revenue"
    ) == [(44,)]


@pytest.mark.parametrize(
    "table",
    [schemas.ROUTE_EFFICIENCY, schemas.ZONE_HEATMAP],
    ids=lambda table: table.name,
)
def test_failed_write_preserves_existing_all_time_summary(spark, store, table):
    rebuild_summary(store, table, make_trips_df(spark, [trip()]), store.read(ZONES))
    failing_df = store.read(table).withColumn(
        "days_active", F.expr("1 div (days_active - 1)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(table, failing_df)
    assert collect_sorted_rows(reopen_store(store).read(table), "days_active") == [(1,)]


def test_copied_store_is_readable_and_needs_no_refresh(spark, summarised, tmp_path):
    copied_store = Store(
        spark, str(shutil.copytree(urlparse(summarised.root).path, tmp_path / "backup"))
    )
    assert count_trips_by_month(copied_store) == count_trips_by_month(summarised)
    assert refresh_summaries(copied_store) == []


def test_rebuild_writes_one_file_per_month_with_many_tasks(spark, store, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    trips = [
        trip(day, pickup_location_id=zone_id)
        for day in ("2023-12-05", "2024-01-05")
        for zone_id in range(40)
    ]
    assert (
        rebuild_summary(
            store,
            schemas.DAILY_ZONE_METRICS,
            make_trips_df(spark, trips),
            store.read(ZONES),
        )
        == 80
    )
    assert len(store.read(schemas.DAILY_ZONE_METRICS).inputFiles()) == 2


def test_zone_name_change_propagates_to_all_months(spark, summarised):
    payment_files = summarised.read(schemas.PAYMENT_ANALYSIS).inputFiles()
    load_zones(
        summarised,
        make_df(
            spark, ZONE_FEED, [{"line_no": 1, "location_id": 1, "zone": "Old Quay"}]
        ),
    )
    assert refresh_summaries(summarised) == []
    assert (
        collect_sorted_rows(summarised.read(schemas.DAILY_ZONE_METRICS), "zone_name")
        == [("Old Quay",)] * 3
    )
    assert collect_sorted_rows(
        summarised.read(schemas.ZONE_HEATMAP), "zone", "days_active"
    ) == [("Old Quay", 3)]
    assert summarised.read(schemas.PAYMENT_ANALYSIS).inputFiles() == payment_files


def test_refresh_fails_reconciliation_until_inconsistent_summary_is_rebuilt(
    spark, summarised
):
    rebuild_summary(
        summarised, schemas.HOURLY_TRENDS, make_trips_df(spark, [trip("2024-01-10")])
    )
    import_trips(summarised, make_trips_df(spark, [trip("2024-02-01")]))
    with pytest.raises(RuntimeError, match="of hourly_trends are not those stored"):
        refresh_summaries(summarised)
    assert len(refresh_summaries(summarised, rebuild=True)) == 4
    assert summarised.read(schemas.HOURLY_TRENDS).count() == 4


@pytest.mark.parametrize("name", FROM_TOTALS_QUERIES)
def test_query_from_hourly_totals_returns_same_rows_without_scanning_trips(
    spark, awkward_store, name
):
    from_totals_df = QUERIES[name](spark, awkward_store.root, from_totals=True)
    assert not any("/trips.parquet/" in path for path in from_totals_df.inputFiles())
    assert_same_rows(
        collect_sorted_rows(from_totals_df),
        collect_sorted_rows(QUERIES[name](spark, awkward_store.root)),
    )


def test_kpi_cards_from_hourly_totals_show_zero_for_day_without_trips(
    spark, awkward_store
):
    cards_df = QUERIES["kpi_cards"](
        spark, awkward_store.root, datetime(2031, 1, 1), from_totals=True
    )
    assert collect_sorted_rows(cards_df) == [(0, 0, None, None, 0, None)]


def test_hourly_totals_support_dashboard_filters_but_reject_partial_hours(
    spark, awkward_store, no_broadcasts
):
    filters = DashboardFilters(
        date(2023, 12, 31), date(2024, 1, 30), payment_types=(2, 3), borough="corvane"
    )
    share_dfs = [
        QUERIES["payment_share"](spark, awkward_store.root, filters, from_totals)
        for from_totals in (False, True)
    ]
    assert collect_sorted_rows(share_dfs[0]) == collect_sorted_rows(share_dfs[1]) != []
    with pytest.raises(ValueError, match="full hours"):
        QUERIES["kpi_cards"](
            spark, awkward_store.root, datetime(2024, 1, 30, 12, 5), from_totals=True
        )


def test_quality_log_appends_entries_with_unique_ids(spark, store):
    trips_df = make_trips_df(spark, [trip("2024-01-10"), trip("2024-01-11")])
    assert [log_quality(store, "trips", trips_df) for _ in range(2)] == [2, 2]
    assert store.read(QUALITY_LOGS).dropna().select("log_id").distinct().count() == 4
