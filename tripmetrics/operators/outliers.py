"""Outlier detection on total amounts per pickup zone.

The absolute z-score uses the population standard deviation. Given n trips and the sum and sum of squares
of their totals in integer cents, the z-score of x is |n x - sum| / sqrt(n sum_squares - sum^2). Everything
except the square root is exact, so rounding never flags a total that is exactly at the threshold.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import (
    from_hundredths,
    to_hundredths,
    widen_to_decimal,
)
from tripmetrics.operators.joins import join_lookup
from tripmetrics.operators.views import ANOMALY_DEVIATIONS
from tripmetrics.session import checkpoint

_ZONE = "pickup_location_id"


def zone_baselines(trips: DataFrame) -> DataFrame:
    """Compute the baseline statistics per pickup location used by :func:`find_total_outliers`."""
    return _moments(_amount_histogram(trips), _ZONE).select(
        _ZONE, "n", "cents_sum", "spread"
    )


def find_total_outliers(
    trips: DataFrame, baselines: DataFrame, deviations: int = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return trips whose total has a ``z_score`` above ``deviations`` against their zone's baseline.

    Zones with no history or zero variance produce no outliers.
    """
    return (
        join_lookup(trips, baselines, [_ZONE], "inner", spread_by="pickup_datetime")
        .select(
            *trips.columns, _z_score(to_hundredths("total_amount")).alias("z_score")
        )
        .where(F.col("z_score") > deviations)
    )


def trimmed_zone_baselines(
    trips: DataFrame,
    deviations: int = ANOMALY_DEVIATIONS,
    amounts_per_task: int = 200_000,
) -> DataFrame:
    """Compute statistics of totals per pickup location after iteratively removing outliers (sigma clipping).

    An extreme total inflates the standard deviation and masks smaller outliers until a later iteration.
    Trimming runs on each zone's distinct amounts (at most 50,001 for cleaned trips) and always leaves one
    contiguous range. Zones with up to ``amounts_per_task`` distinct amounts are trimmed in a single task.
    Larger zones need one distributed aggregation per iteration.
    """
    histogram = checkpoint(_amount_histogram(trips))
    large_zones = checkpoint(
        histogram.groupBy(_ZONE)
        .count()
        .where(F.col("count") > amounts_per_task)
        .select(_ZONE)
    )
    if large_zones.isEmpty():
        ranges = _trim_within_tasks(histogram, deviations)
    else:
        small_hist = join_lookup(
            histogram, large_zones, [_ZONE], "left_anti", spread_by="cents"
        )
        large_hist = join_lookup(
            histogram, large_zones, [_ZONE], "left_semi", spread_by="cents"
        )
        ranges = _trim_within_tasks(small_hist, deviations).union(
            _trim_across_tasks(large_hist, deviations)
        )

    n = F.col("n")
    return _moments_in_range(histogram, checkpoint(ranges)).select(
        F.col(_ZONE).alias("zone_id"),
        F.col("all_trips").alias("trips"),
        n.alias("kept_trips"),
        "rounds",
        (F.col("cents_sum") / n / 100).alias("mean_total"),
        (F.col("spread") / n / 100).alias("stddev_total"),
        from_hundredths(F.col("low"), 10).alias("min_total"),
        from_hundredths(F.col("high"), 10).alias("max_total"),
    )


def _amount_histogram(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by pickup location and total amount in ``cents``."""
    trips_with_zone = trips.where(F.isnotnull(_ZONE))
    return trips_with_zone.groupBy(
        _ZONE, to_hundredths("total_amount").alias("cents")
    ).agg(F.count("*").alias("trips"))


def _moments(
    histogram: DataFrame, *keys: str, counted: Column | None = None
) -> DataFrame:
    """Compute ``n``, ``cents_sum`` and ``spread`` (n times the standard deviation) of rows matching ``counted``."""
    trip_count = F.col("trips") if counted is None else F.when(counted, F.col("trips"))
    n = F.sum(trip_count)
    cents_sum = F.sum(trip_count * F.col("cents"))
    sum_squares = F.sum(widen_to_decimal(trip_count * F.col("cents")) * F.col("cents"))
    return histogram.groupBy(*keys).agg(
        F.sum("trips").alias("all_trips"),
        n.alias("n"),
        cents_sum.alias("cents_sum"),
        F.sqrt(sum_squares * n - widen_to_decimal(cents_sum) * cents_sum).alias(
            "spread"
        ),
    )


def _moments_in_range(histogram: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each zone's range with the moments of its amounts between ``low`` and ``high``, inclusive."""
    joined = join_lookup(histogram, ranges, [_ZONE], "inner", spread_by="cents")
    return _moments(joined, *ranges.columns, counted=_in_range())


def _in_range() -> Column:
    return F.col("cents").between(F.col("low"), F.col("high"))


def _z_score(cents: Column) -> Column:
    return F.try_divide(
        F.abs(widen_to_decimal(F.col("n")) * cents - F.col("cents_sum")),
        F.col("spread"),
    )


def _trim_within_tasks(histogram: DataFrame, deviations: int) -> DataFrame:
    def trim_zone(key, pdf):
        pdf = pdf.sort_values("cents")
        # Use Python integers because the sums of squares overflow 64 bits.
        cents = pdf["cents"].to_numpy(object)
        counts = pdf["trips"].to_numpy(object)
        rounds = 0
        while True:
            n = counts.sum()
            cents_sum = counts @ cents
            sum_squares = counts @ cents**2
            is_inlier = (n * cents - cents_sum) ** 2 <= deviations**2 * (
                n * sum_squares - cents_sum**2
            )
            if is_inlier.all():
                return pd.DataFrame([(key[0], rounds, cents[0], cents[-1])])
            cents = cents[is_inlier]
            counts = counts[is_inlier]
            rounds = rounds + 1

    return histogram.groupBy(_ZONE).applyInPandas(
        trim_zone, f"{_ZONE} bigint, rounds int, low bigint, high bigint"
    )


def _trim_across_tasks(histogram: DataFrame, deviations: int) -> DataFrame:
    def min_max_aggs(cents: Column) -> list[Column]:
        return [F.min(cents).alias("low"), F.max(cents).alias("high")]

    ranges = checkpoint(
        histogram.groupBy(_ZONE).agg(
            F.lit(0).alias("rounds"), *min_max_aggs(F.col("cents"))
        )
    )
    iteration = 0
    while ranges.agg(F.max("rounds")).first()[0] == iteration:
        baselines = checkpoint(_moments_in_range(histogram, ranges))
        is_outlier = F.coalesce(_z_score(F.col("cents")) > deviations, F.lit(False))
        ranges = checkpoint(
            join_lookup(histogram, baselines, [_ZONE], "inner", spread_by="cents")
            .where(_in_range())
            .groupBy(_ZONE)
            .agg(
                F.max(F.col("rounds") + is_outlier.cast("int")).alias("rounds"),
                *min_max_aggs(F.when(~is_outlier, F.col("cents"))),
            )
        )
        iteration += 1
    return ranges
