"""Additive trip aggregates and the report metrics derived from them.

:func:`aggregate_trips` computes sums, counts, minimums and maximums per key. Partial aggregation runs
before the shuffle, so a zone with a third of all trips does not cause skew. :func:`merge_totals` rolls
totals up to a coarser grain without loss, so name lookups can be joined to a few thousand aggregated
rows instead of to every trip. Means and ratios are computed last, from the exact totals.

All aggregates are always declared. Spark prunes the ones a report does not use, along with their
source columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import (
    from_hundredths,
    to_hundredths_sql,
    rounded_ratio,
    widen_to_decimal,
)
from tripmetrics.functions.times import start_of_hour

CARD, CASH = 1, 2

_CALENDAR_EXPRESSIONS = {
    "trip_date": "to_date(pickup_datetime)",
    "trip_hour": "hour(pickup_datetime)",
    "weekday": "weekday(pickup_datetime)",
    "month_start": "trunc(to_date(pickup_datetime), 'month')",
}

_DECIMAL_MEASURES = {
    "fare": "fare_amount",
    "tip": "tip_amount",
    "total": "total_amount",
    "distance": "trip_distance",
}
_INTEGER_MEASURES = {
    "duration": "trip_duration_minutes",
    "passengers": "passenger_count",
}

_SUM_AGGREGATES = {
    "trips": "count(*)",
    **{
        f"{name}_sum": f"sum({to_hundredths_sql(column)})"
        for name, column in _DECIMAL_MEASURES.items()
    },
    **{f"{name}_sum": f"sum({column})" for name, column in _INTEGER_MEASURES.items()},
    **{
        f"{name}_count": f"count({column})"
        for name, column in (_DECIMAL_MEASURES | _INTEGER_MEASURES).items()
    },
    "credit_card_trips": f"count_if(payment_type = {CARD})",
    "cash_trips": f"count_if(payment_type = {CASH})",
}
_MIN_MAX_AGGREGATES = {
    "max_fare": ("max", "fare_amount"),
    "min_fare": ("min", "fare_amount"),
    "max_tip": ("max", "tip_amount"),
    "min_tip": ("min", "tip_amount"),
}

TOTAL_COLUMNS = dict.fromkeys(_SUM_AGGREGATES, "bigint") | dict.fromkeys(
    _MIN_MAX_AGGREGATES, "decimal(10,2)"
)


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the pickup's ``trip_date``, ``trip_hour``, ``weekday`` (Monday is 0) and ``month_start``."""
    return trips.withColumns(
        {name: F.expr(sql) for name, sql in _CALENDAR_EXPRESSIONS.items()}
    )


def totals_as_trips(hourly_totals: DataFrame) -> DataFrame:
    """Add ``pickup_datetime`` to hourly totals so they can be used in place of trip-level rows.

    Operators that filter and group only by date, hour, pickup zone or payment code get the same result from fewer rows.
    """
    return hourly_totals.withColumn(
        "pickup_datetime", start_of_hour("trip_date", "trip_hour")
    )


def is_aggregated(df: DataFrame) -> bool:
    """Return whether ``df`` contains pre-aggregated totals rather than individual trips."""
    return "total_sum" in df.columns


def aggregate_trips(
    trips: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute the standard totals and ``extra_aggs`` grouped by ``keys``, which may include calendar columns."""
    if is_aggregated(trips):
        return merge_totals(with_calendar(trips), *keys, **extra_aggs)
    sql_aggs = _SUM_AGGREGATES | {
        name: f"{func}({column})"
        for name, (func, column) in _MIN_MAX_AGGREGATES.items()
    }
    return (
        with_calendar(trips)
        .groupBy(*keys)
        .agg(*_build_aggregates(sql_aggs, extra_aggs))
    )


def merge_totals(
    totals: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Roll totals up to the grain of ``keys`` and compute ``extra_aggs`` for each group."""
    sql_aggs = {name: f"sum({name})" for name in _SUM_AGGREGATES}
    sql_aggs |= {
        name: f"{func}({name})" for name, (func, _) in _MIN_MAX_AGGREGATES.items()
    }
    return totals.groupBy(*keys).agg(*_build_aggregates(sql_aggs, extra_aggs))


def revenue(precision: int = 15) -> Column:
    """Return the sum of ``total_amount``, or 0 if there are no trips."""
    return from_hundredths(F.zeroifnull("total_sum"), precision)


def mean(quantity: str, precision: int = 10) -> Column:
    """Return the mean ``fare``, ``tip``, ``total``, ``distance``, ``duration`` or ``passengers`` to 2 decimals."""
    total, count, places = _mean_components(quantity)
    return rounded_ratio(total, count, precision, places=places)


def unrounded_mean(quantity: str) -> Column:
    """Return the mean of ``quantity`` as an unrounded double, for use in further calculations."""
    total, count, places = _mean_components(quantity)
    return F.try_divide(total, count * 10**places)


def tip_percentage(precision: int = 15) -> Column:
    """Return the mean tip as a percentage of the mean fare, which gives higher fares more weight."""
    return _ratio_of_means("tip", "fare", precision, scale=2, factor=100)


def fare_per_minute(scale: int = 2) -> Column:
    """Return the mean fare divided by the mean duration."""
    return _ratio_of_means("fare", "duration", precision=10, scale=scale)


def _mean_components(quantity: str) -> tuple[Column, Column, int]:
    """Return a measure's sum, its count and the number of implied decimal places in the sum."""
    return (
        F.col(f"{quantity}_sum"),
        F.col(f"{quantity}_count"),
        2 if quantity in _DECIMAL_MEASURES else 0,
    )


def _ratio_of_means(
    numer_measure: str, denom_measure: str, precision: int, scale: int, factor: int = 1
) -> Column:
    numer_sum, numer_count, numer_places = _mean_components(numer_measure)
    denom_sum, denom_count, denom_places = _mean_components(denom_measure)
    numerator = widen_to_decimal(numer_sum) * denom_count * factor
    denominator = widen_to_decimal(denom_sum) * numer_count
    return rounded_ratio(
        numerator, denominator, precision, scale, places=numer_places - denom_places
    )


def _build_aggregates(
    sql_aggs: dict[str, str], column_aggs: dict[str, Column]
) -> list[Column]:
    aliased_aggs = [F.expr(f"{sql} AS {name}") for name, sql in sql_aggs.items()]
    return aliased_aggs + [
        aggregate.alias(name) for name, aggregate in column_aggs.items()
    ]
