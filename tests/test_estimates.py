"""Tests that compare approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.comparing import fetch_sql_rows
from tripmetrics.plans import analyses
from tripmetrics.schemas import TRIPS


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        """SELECT strftime(pickup_datetime, '%Y-%m'), pickup_location_id, list_sort(list(total_amount))
           FROM trips GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in analyses.approx_fare_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for month, zone_id, totals in groups:
        trip_count, *percentiles = estimates[month, zone_id]
        assert trip_count == len(totals)
        assert percentiles == sorted(percentiles)
        for quantile, total in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(totals, total) + 1
            max_rank = bisect_right(totals, total)
            tolerance = 0.002 * trip_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * trip_count <= max_rank + tolerance


def test_approx_distinct_routes_are_within_five_percent_for_each_period(
    spark, data_dir
):
    exact_counts = fetch_sql_rows(
        data_dir,
        """SELECT period, count(*), count(DISTINCT (pickup_location_id, dropoff_location_id))
           FROM (SELECT *, unnest([pickup_datetime::DATE::TEXT, strftime(pickup_datetime, '%Y-%m'), 'all']) AS period
                 FROM trips WHERE pickup_location_id NOTNULL AND dropoff_location_id NOTNULL)
           GROUP BY ALL""",
    )
    estimates = {
        row.period: row
        for row in analyses.approx_distinct_routes(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period, trip_count, route_count in exact_counts:
        assert estimates[period].trips == trip_count
        assert estimates[period].routes == pytest.approx(route_count, rel=0.05, abs=2)


def test_stratified_sample_has_expected_size_weight_and_distribution_per_payment_type(
    spark, data_dir
):
    strata = fetch_sql_rows(
        data_dir,
        """SELECT payment_type, list((trip_id, payment_type, pickup_datetime, trip_distance, fare_amount))
           FROM trips WHERE trip_distance NOTNULL GROUP BY ALL""",
    )
    sample = analyses.scatter_sample(spark, data_dir).collect()
    for payment_type, trips in strata:
        sampled_rows = [row for row in sample if row.payment_type == payment_type]
        assert (
            len({row[:5] for row in sampled_rows} & set(trips))
            == len(sampled_rows)
            == min(len(trips), 1000)
        )
        assert sum(row.weight for row in sampled_rows) == pytest.approx(len(trips))
        for column_index in (2, 3, 4):
            population_values, sample_values = sorted(
                row[column_index] for row in trips
            ), sorted(row[column_index] for row in sampled_rows)
            cdfs = [
                np.searchsorted(values, population_values, side="right") / len(values)
                for values in (population_values, sample_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.08
