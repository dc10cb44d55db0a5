"""Check that each catalog query returns the same rows as its reference SQL, where one is defined."""

import inspect

import pytest

from tests.comparing import assert_matches_sql
from tripmetrics.plans.catalog import QUERIES

REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "trip_drilldown",
        "dictionary_checks",
        "refund_matches",
        "merge_resent_trips",
        "remove_repeated_trips",
    ],
)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "revenue_by_zone_time",
            "peak_hours",
            "borough_comparison",
            "daily_quality",
            "anomalies",
        ),
        *(
            "kpi_cards",
            "daily_volume_by_payment",
            "trip_drilldown",
            "zone_trip_counts",
            "hourly_revenue",
        ),
    ],
)
def test_query_matches_sql_with_partition_pruning(
    spark, awkward_dir, awkward_store, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_store.root), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not REFERENCE_SQL[name]])
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
