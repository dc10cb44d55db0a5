"""Physical plan tests: no Cartesian joins, no Python UDFs, and scans that read only the required data."""

import inspect
import re
from datetime import date

import pytest

from tests.comparing import get_physical_plan
from tests.rows import trip, make_trips_df
from tripmetrics.jobs.setup import import_trips
from tripmetrics.operators.cleaning import clean_trips, in_month, with_stored_names
from tripmetrics.operators.periods import filter_by_pickup_date
from tripmetrics.operators.quality import daily_quality
from tripmetrics.plans import dashboards, reports, views
from tripmetrics.plans.catalog import QUERIES
from tripmetrics.schemas import CSV_LINES, RAW_TRIPS, TRIPS, WAREHOUSE_TRIPS
from tripmetrics.sources.csv_files import parse_lines
from tripmetrics.sources.dataset import read_table
from tripmetrics.sources.warehouse import with_numeric_codes

INTERACTIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) in (views, reports, dashboards)
]


@pytest.mark.parametrize("name", INTERACTIVE_QUERIES)
def test_reports_use_only_equi_joins_and_built_in_functions(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hour_weekday_matrix", {"pickup_datetime"}),
        ("month_over_month", {"pickup_datetime", "total_amount"}),
        ("tips_by_payment_code", {"payment_type", "fare_amount", "tip_amount"}),
        (
            "daily_revenue",
            {"pickup_datetime", "fare_amount", "tip_amount", "total_amount"},
        ),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(spark, awkward_dir, name, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(QUERIES[name](spark, awkward_dir), "formatted"),
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        (
            "revenue_by_zone_time",
            "GreaterThanOrEqual(pickup_datetime,2024-01-24T00:00)",
        ),
        ("kpi_cards", "LessThan(pickup_datetime,2024-01-30T12:00)"),
        ("top_routes", "LessThanOrEqual(trip_duration_minutes,120)"),
        ("trip_drilldown", "In(payment_type, [1,2])"),
        ("cleaned_trips", "GreaterThan(fare_amount,0.0)"),
    ],
)
def test_filters_are_pushed_down(spark, awkward_dir, name, condition):
    assert condition in get_physical_plan(
        QUERIES[name](spark, awkward_dir), "formatted"
    )


@pytest.mark.parametrize("name", ["cleaned_trips", "trip_drilldown"])
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        r"\bExchange\b", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("table", "prepare"),
    [
        (RAW_TRIPS, with_stored_names),
        (WAREHOUSE_TRIPS, with_numeric_codes),
        (CSV_LINES, lambda lines_df: with_stored_names(parse_lines(lines_df))),
    ],
    ids=["monthly", "warehouse", "csv"],
)
def test_cleaning_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, table, prepare
):
    """The JVM does not JIT-compile methods over 8,000 bytes; exceeding that makes cleaning ten times slower."""
    cleaned_df = clean_trips(
        prepare(read_table(spark, awkward_dir, table)), in_month("2024-01")
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(cleaned_df, "codegen")
                ),
            )
        )
        < 7500
    )


def test_anomalies_aggregate_trips_once_without_window_functions(spark, sample_dir):
    anomalies_df = views.anomalies(spark, sample_dir)
    anomalies_df.collect()
    final_plan = get_physical_plan(anomalies_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2
    assert "Window" not in final_plan


def test_date_range_filter_prunes_month_partitions(spark, store):
    import_trips(
        store,
        make_trips_df(
            spark, [trip("2023-12-31"), trip("2024-01-31"), trip("2024-02-01")]
        ),
    )
    january_df = filter_by_pickup_date(
        store.read(TRIPS), date(2024, 1, 1), date(2024, 1, 31)
    )
    (partition_filters,) = re.findall(
        "PartitionFilters: .*", get_physical_plan(january_df, "formatted")
    )
    assert re.findall(r"[<>]= [\d-]+", partition_filters) == [
        ">= 2024-01",
        "<= 2024-01",
    ]
    assert january_df.count() == 1


@pytest.mark.parametrize(
    ("days", "pruning"), [(2, [">= 2023-08"]), (3, [">= 2023-06"]), (9, [])]
)
def test_daily_quality_prunes_older_month_partitions(spark, store, days, pruning):
    trips_df = make_trips_df(
        spark, [trip(f"2023-0{month}-15") for month in range(1, 10)]
    )
    import_trips(store, trips_df)
    quality_df = daily_quality(store.read(TRIPS), days)
    assert (
        re.findall(r">= [\d-]+", get_physical_plan(quality_df, "formatted")) == pruning
    )
    assert quality_df.collect() == daily_quality(trips_df, days).collect()
