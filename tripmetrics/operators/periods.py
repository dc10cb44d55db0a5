"""Pickup time filters that allow partition pruning and Parquet row group skipping."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.months import month_of
from tripmetrics.operators.totals import is_aggregated
from tripmetrics.schemas import MONTH_COLUMN


def filter_by_pickup_time(
    trips: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return trips picked up in ``[start, end)``. Each bound is a date, a datetime or None (unbounded).

    Spark cannot infer partitions from a time range, so month-partitioned tables also get a partition filter.
    """
    if is_aggregated(trips) and (_is_mid_hour(start) or _is_mid_hour(end)):
        raise ValueError("hourly totals can only be selected by full hours")
    is_partitioned = MONTH_COLUMN in trips.columns
    if start is not None:
        trips = trips.filter(F.col("pickup_datetime") >= timestamp_ntz_literal(start))
        if is_partitioned:
            trips = trips.filter(F.col(MONTH_COLUMN) >= month_of(start))
    if end is not None:
        trips = trips.filter(F.col("pickup_datetime") < timestamp_ntz_literal(end))
        if is_partitioned:
            trips = trips.filter(F.col(MONTH_COLUMN) <= month_of(end - end.resolution))
    return trips


def filter_by_pickup_date(
    trips: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return trips picked up between ``first_day`` and ``last_day``, inclusive."""
    return filter_by_pickup_time(
        trips, first_day, last_day and last_day + timedelta(days=1)
    )


def filter_recent_days(trips: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return trips on dates that start at most ``days`` days before ``as_of``, with no upper bound.

    The cutoff date is excluded unless the cutoff falls exactly at midnight.
    """
    cutoff = as_of - timedelta(days=days)
    first_day = (
        cutoff.date()
        if cutoff.time() == time.min
        else cutoff.date() + timedelta(days=1)
    )
    return filter_by_pickup_time(trips, first_day)


def prune_to_latest_months(trips: DataFrame, num_dates: int) -> DataFrame:
    """Keep enough recent month partitions to cover the latest ``num_dates`` distinct pickup dates.

    Starts with the number of months that many consecutive dates can span, and doubles it while gaps in the
    data leave too few dates. Unpartitioned input is returned unchanged.
    """
    months = (
        distinct_periods(trips, MONTH_COLUMN) if MONTH_COLUMN in trips.columns else []
    )
    num_months = num_dates // 28 + 2
    while num_months < len(months):
        recent_trips = trips.filter(F.col(MONTH_COLUMN) >= months[-num_months])
        if (
            len(distinct_periods(recent_trips, F.to_date("pickup_datetime")))
            >= num_dates
        ):
            return recent_trips
        num_months *= 2
    return trips


def distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Return the sorted distinct dates or months in ``df``, for pruning another table.

    Calendar periods have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(value for (value,) in df.select(period).dropna().distinct().collect())


def _is_mid_hour(bound: date | None) -> bool:
    return isinstance(bound, datetime) and bound.time() != time(bound.hour)
