"""Fleet activity metrics: net flow per zone and peak concurrent trips."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmetrics.functions.times import to_epoch_hour, to_epoch_minute, from_epoch_hour


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone id and hour. ``day_net`` is the running total since midnight."""

    def build_event(endpoint: str) -> Column:
        return F.struct(
            F.col(f"{endpoint}_location_id").alias("location_id"),
            to_epoch_hour(f"{endpoint}_datetime").alias("hour"),
            F.lit(endpoint == "pickup").alias("departs"),
        )

    daily_window = Window.partitionBy(
        "location_id", F.floor(F.col("hour") / 24)
    ).orderBy("hour")
    net = F.col("dropoffs") - F.col("pickups")
    return (
        trips.select(F.inline(F.array(build_event("pickup"), build_event("dropoff"))))
        .filter(F.isnotnull("location_id"))
        .groupBy("location_id", "hour")
        .agg(
            F.count_if("departs").alias("pickups"),
            F.count_if(~F.col("departs")).alias("dropoffs"),
        )
        .select(
            "location_id",
            from_epoch_hour("hour").alias("hour_start"),
            "pickups",
            "dropoffs",
            net.alias("net"),
            F.sum(net).over(daily_window).alias("day_net"),
        )
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """For each hour with pickups, return the peak concurrent trips at any pickup and when it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Concurrency is a global running sum, which
    a single window would compute in one task. Instead, peaks are computed relative to the start of each
    millisecond and rolled up into seconds and hours, so only the hourly rows need a global window.
    Events are pre-aggregated by timestamp, so no period has more than 3,600 rows regardless of trip volume.
    """

    def build_event(time_column: str, delta: int) -> Column:
        return F.struct(
            F.col(time_column).alias("instant"), F.lit(delta).alias("change")
        )

    millis_of_minute = (F.extract(F.lit("SECOND"), "instant") * 1000).cast("bigint")
    events = (
        trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .select(
            F.inline(
                F.array(
                    build_event("pickup_datetime", 1),
                    build_event("dropoff_datetime", -1),
                )
            )
        )
        .groupBy("instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("pickups"),
            F.sum("change").alias("change"),
        )
        .withColumns(
            {
                "millisecond": to_epoch_minute("instant") * 60_000 + millis_of_minute,
                "peak": F.col("change"),
            }
        )
    )
    peaks = _peak_per_period(events, period="millisecond", order="instant")
    peaks = _peak_per_period(
        peaks.withColumn("second", F.floor(F.col("millisecond") / 1000)),
        "second",
        "millisecond",
    )
    hourly_peaks = _peak_per_period(
        peaks.withColumn("hour", F.floor(F.col("second") / 3600)), "hour", "second"
    )
    # The unpartitioned window is safe: its input has one row per hour, fewer than 9,000 per year of history.
    return (
        hourly_peaks.withColumn(
            "peak_trips",
            F.col("peak") + _cumulative_change_before(Window.orderBy("hour")),
        )
        .filter(F.col("pickups") > 0)
        .select(
            from_epoch_hour("hour").alias("hour_start"),
            "pickups",
            "peak_trips",
            F.col("instant").alias("peak_at"),
        )
    )


def _peak_per_period(intervals: DataFrame, period: str, order: str) -> DataFrame:
    """Roll up intervals into coarser periods. In both input and output, ``peak`` is relative to the row's start."""
    window = Window.partitionBy(period).orderBy(order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        intervals.withColumn(
            "peak",
            F.when(
                F.col("pickups") > 0, F.col("peak") + _cumulative_change_before(window)
            ),
        )
        .withColumn("highest", F.max("peak").over(unbounded_window))
        .groupBy(period)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min(F.when(F.col("peak") == F.col("highest"), F.col("instant"))).alias(
                "instant"
            ),
        )
    )


def _cumulative_change_before(window: WindowSpec) -> Column:
    return F.sum("change").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("change")
