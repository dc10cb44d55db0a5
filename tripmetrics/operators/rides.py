"""Null-safe matching of source rows to stored trips on the ride key (vendor, pickup and dropoff times and zones).

Duplicates of a ride are combined before any shuffle, so heavily duplicated rides do not cause skew.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import to_hundredths
from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.operators.cleaning import MAX_TIP, clean_raw
from tripmetrics.operators.joins import fits_broadcast, join_lookup, join_on
from tripmetrics.schemas import CLEAN_COLUMNS, LOAD_ID_COLUMN, MONTH_COLUMN, RIDE_KEY
from tripmetrics.session import checkpoint

# Columns a resent ride may update, mapped to the aliases that distinguish resent values from stored ones.
_CORRECTED = {"total_amount": "resent_total", "tip_amount": "resent_tip"}


def deduplicate_resent_rides(resent: DataFrame) -> DataFrame:
    """Deduplicate cleaned rides by ride key, keeping the row with the highest total, then the highest tip.

    Cleaning bounds both amounts, so they can be packed into one integer with a tie-breaking hash. The aggregation
    buffer then holds only fixed-width values, which avoids a sort.
    """
    value_columns = [name for name in CLEAN_COLUMNS if name not in RIDE_KEY]
    packed_amounts = to_hundredths("total_amount") * (
        100 * MAX_TIP + 1
    ) + to_hundredths("tip_amount")
    ranked = resent.withColumn(
        "rank", F.shiftleft(packed_amounts, 32) + F.hash(*value_columns)
    )
    return ranked.groupBy(*RIDE_KEY).agg(
        *(F.max_by(name, "rank").alias(name) for name in value_columns)
    )


def match_resent_trips(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the id, ride key, partition columns and new amounts of each stored trip that was resent.

    ``differs`` is true if either amount changed.
    """
    target = stored.select(
        "trip_id", *RIDE_KEY, *_CORRECTED, MONTH_COLUMN, LOAD_ID_COLUMN
    )
    updates = incoming.select(*RIDE_KEY, *_CORRECTED).withColumnsRenamed(_CORRECTED)
    differs = F.expr(
        " OR ".join(
            f"NOT {name} <=> {resent_name}" for name, resent_name in _CORRECTED.items()
        )
    )
    return (
        join_lookup(target, updates, RIDE_KEY, "inner", nulls_match=True)
        .withColumn("differs", differs)
        .drop(*_CORRECTED)
    )


def unknown_rides(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rides with no stored match, range-partitioned by pickup time so each task covers few months.

    Range partitioning evaluates its input twice, first to sample the bounds, so the join is checkpointed.
    """
    new_rides = join_on(
        incoming,
        existing.select(*RIDE_KEY).distinct(),
        RIDE_KEY,
        "left_anti",
        nulls_match=True,
    )
    return checkpoint(new_rides).repartitionByRange(*RIDE_KEY)


def apply_corrections(
    stored: DataFrame, corrections: DataFrame, now: datetime
) -> DataFrame:
    """Update the trips in ``corrections`` with their resent amounts and set their ``updated_at`` to ``now``.

    Corrections too large to broadcast are unioned with the trips and range-partitioned by pickup time. A shuffle
    join would hash-partition the trips by id, so every task would write a file to every table partition.
    """
    join_keys = ["pickup_datetime", "trip_id"]
    updates = corrections.select(*join_keys, *_CORRECTED.values())
    if fits_broadcast(updates):
        merged = stored.join(F.broadcast(updates), join_keys, "left")
    else:
        merged = (
            stored.unionByName(updates, allowMissingColumns=True)
            .repartitionByRange(*join_keys)
            .withColumns(
                {
                    name: F.max(name).over(Window.partitionBy(*join_keys))
                    for name in _CORRECTED.values()
                }
            )
            .filter(F.isnotnull(LOAD_ID_COLUMN))
        )
    updated_at = F.nvl2("resent_total", timestamp_ntz_literal(now), "updated_at")
    values = {
        name: F.coalesce(resent_name, name) for name, resent_name in _CORRECTED.items()
    } | {"updated_at": updated_at}
    return merged.withColumns(values).select(*stored.columns)


def reconcile(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile valid source rows with stored trips, counting matched, missing and extra rows per pickup date.

    Stored trips outside the date range of the source files cannot match. They are counted by date alone,
    so most of a long history is never shuffled.
    """
    file_start = F.col("file_month").try_cast("date")
    first_day, last_day = (
        raw.select("file_month")
        .distinct()
        .agg(F.min(file_start), F.last_day(F.max(file_start)))
        .first()
    )
    pickup_date = F.to_date("pickup_datetime")
    in_source_range = pickup_date.between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    )
    combined = (
        clean_raw(raw)
        .select(
            pickup_date.alias("trip_date"), *RIDE_KEY, F.lit(True).alias("from_source")
        )
        .union(
            stored.select(
                pickup_date,
                *(F.when(in_source_range, F.col(name)) for name in RIDE_KEY),
                F.lit(False),
            )
        )
    )
    return (
        combined.groupBy("trip_date", *RIDE_KEY)
        .agg(
            F.count_if("from_source").alias("source"),
            F.count_if(~F.col("from_source")).alias("stored"),
        )
        .groupBy("trip_date")
        .agg(
            F.sum("source").alias("source_rows"),
            F.sum("stored").alias("stored_rows"),
            F.sum(F.least("source", "stored")).alias("matched_rows"),
        )
        .withColumn("missing_rows", F.col("source_rows") - F.col("matched_rows"))
        .withColumn("extra_rows", F.col("stored_rows") - F.col("matched_rows"))
    )
