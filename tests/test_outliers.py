"""Compare trimmed zone baselines with reference sigma clipping over the individual trip totals."""

from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.rows import trip, make_trips_df
from tripmetrics.operators.outliers import trimmed_zone_baselines
from tripmetrics.plans import analyses

TOTALS_BY_ZONE = {
    1: [10] * 9 + [110],
    2: [10, 11] * 10 + [-40, 300, 99_999_999],
    3: [7] * 30 + [8],
    4: [5],
}


def sigma_clipped_stats(zone_id: int, totals: list) -> tuple:
    values, iterations = [Fraction(total) for total in totals], 0
    while True:
        avg, variance = mean(values), pvariance(values)
        inliers = [total for total in values if (total - avg) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                zone_id,
                len(totals),
                len(values),
                iterations,
                float(avg),
                float(variance) ** 0.5,
                min(values),
                max(values),
            )
        values, iterations = inliers, iterations + 1


def test_baselines_match_reference_sigma_clipping(spark, data_dir):
    zone_totals = fetch_sql_rows(
        data_dir,
        "SELECT pickup_location_id AS id, list(total_amount) FROM trips WHERE id NOTNULL GROUP BY id",
    )
    assert_same_rows(
        collect_sorted_rows(analyses.trimmed_zone_baselines(spark, data_dir)),
        [sigma_clipped_stats(*zone) for zone in zone_totals],
    )


@pytest.mark.parametrize("amounts_per_task", [0, 2, 100])
def test_baselines_match_reference_when_zones_exceed_task_limit(
    spark, amounts_per_task
):
    rows = [
        trip(pickup_location_id=zone_id, total_amount=total)
        for zone_id in TOTALS_BY_ZONE
        for total in TOTALS_BY_ZONE[zone_id]
    ]
    baselines = collect_sorted_rows(
        trimmed_zone_baselines(
            make_trips_df(spark, rows), amounts_per_task=amounts_per_task
        )
    )
    assert_same_rows(
        baselines, [sigma_clipped_stats(*zone) for zone in TOTALS_BY_ZONE.items()]
    )
    assert [row[3] for row in baselines] == [0, 3, 1, 0]
