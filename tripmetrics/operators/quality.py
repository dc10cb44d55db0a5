"""Data quality checks on stored trips and on source rows."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import to_hundredths, is_finite, percentage
from tripmetrics.functions.times import to_epoch_hour, month_label, from_epoch_hour
from tripmetrics.operators.cleaning import duration, in_file_month, with_stored_names
from tripmetrics.operators.joins import join_lookup
from tripmetrics.operators.lookups import with_canonical_zone
from tripmetrics.operators.periods import prune_to_latest_months
from tripmetrics.operators.totals import aggregate_trips, with_calendar
from tripmetrics.schemas import EXTRA_CHARGE_COLUMNS, SOURCE_COLUMNS

# Predicates that flag invalid rows. Null or NaN amounts and null durations are unknown rather than invalid.
QUALITY_CHECKS = {
    "invalid_fares": "fare_amount < 0",
    "invalid_tips": "tip_amount < 0",
    "invalid_duration": "trip_duration_minutes <= 0",
    "null_zones": "pickup_location_id IS NULL",
}

# Values allowed by the data dictionary.
KNOWN_VENDORS = (1, 2)
KNOWN_FLAGS = ("Y", "y", "N", "n")


def prepare_raw_for_checks(raw: DataFrame) -> DataFrame:
    """Rename source columns and add the trip duration as the checks expect, without cleaning the rows."""
    return with_stored_names(raw).withColumn("trip_duration_minutes", duration())


def daily_quality(trips: DataFrame, days: int = 90) -> DataFrame:
    """Count violations and distinct pickup locations for the latest ``days`` dates with trips, newest first."""
    recent_trips = prune_to_latest_months(trips, days)
    return (
        _count_violations(
            recent_trips,
            _check_date(),
            unique_zones=F.count_distinct("pickup_location_id"),
        )
        .select("check_date", "total_records", "unique_zones", *QUALITY_CHECKS)
        .withColumnRenamed("null_zones", "null_pickup_zones")
        .orderBy(F.desc("check_date"))
        .limit(days)
    )


def daily_quality_all(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count violations and distinct zone names for every pickup date, newest first."""
    by_location = _count_violations(
        trips, F.to_date("pickup_datetime").alias("date"), "pickup_location_id"
    )
    return (
        with_canonical_zone(by_location, zones)
        .groupBy("date")
        .agg(
            F.sum("total_records").alias("total_records"),
            F.count_distinct("zone").alias("unique_zones"),
            *(
                F.sum(name).alias(name)
                for name in ("invalid_fares", "invalid_tips", "invalid_duration")
            ),
        )
        .orderBy(F.desc("date"))
    )


def daily_quality_status(trips: DataFrame) -> DataFrame:
    """Count violations per pickup date and set ``status`` to PASS if there are none, otherwise FAIL."""
    counts = _count_violations(
        trips.filter(F.isnotnull("pickup_datetime")), _check_date()
    )
    return counts.withColumn(
        "status", F.when(F.greatest(*QUALITY_CHECKS) == 0, "PASS").otherwise("FAIL")
    )


def feed_quality(raw: DataFrame) -> DataFrame:
    """Count violations in source rows per pickup date, including rows delivered in the wrong month's file.

    Rows without a pickup time are grouped under a null date. ``raw`` may be a streaming DataFrame.
    """
    return _count_violations(
        prepare_raw_for_checks(raw),
        _check_date(),
        wrong_month=F.count_if(~in_file_month()),
    )


def source_profile(raw: DataFrame) -> DataFrame:
    """Profile each double column per monthly file: null, non-finite and negative counts, and finite min and max.

    Comparing months reveals when a source stops sending a field or changes its unit.
    """

    def profile_field(field: str) -> Column:
        value = F.col(field)
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("source_rows"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(~is_finite(value)).alias("not_finite"),
            F.count_if(finite_value < 0).alias("negative"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )

    profiles = F.array(
        *(
            profile_field(field)
            for field, dtype in SOURCE_COLUMNS.items()
            if dtype == "double"
        )
    )
    return (
        raw.groupBy("file_month")
        .agg(profiles.alias("profiles"))
        .select("file_month", F.inline("profiles"))
    )


def dictionary_checks(
    trips: DataFrame, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Count violations per pickup month and data dictionary rule, with the lowest violating trip id."""
    lookup_ids = {
        "payment_type": payment_types.select("payment_type_id"),
        "pickup_location_id": zones.select("location_id"),
        "dropoff_location_id": zones.select("location_id"),
    }
    for column, ids in lookup_ids.items():
        trips = join_lookup(
            trips, ids.toDF(column).withColumn(f"known_{column}", F.lit(True)), [column]
        )

    def is_missing_from_lookup(column: str) -> Column:
        return F.isnotnull(column) & F.isnull(f"known_{column}")

    charges_sum = reduce(
        add,
        (
            F.zeroifnull(to_hundredths(name))
            for name in ("fare_amount", *EXTRA_CHARGE_COLUMNS)
        ),
    )
    violations = {
        "vendor": ~F.col("vendor_id").isin(*KNOWN_VENDORS),
        "payment": is_missing_from_lookup("payment_type"),
        "pickup_zone": is_missing_from_lookup("pickup_location_id"),
        "dropoff_zone": is_missing_from_lookup("dropoff_location_id"),
        "flag": ~F.col("store_and_fwd_flag").isin(*KNOWN_FLAGS),
        "total": to_hundredths("total_amount") != charges_sum,
    }
    findings = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("checked"),
            F.count_if(is_violated).alias("violations"),
            F.min(F.when(is_violated, F.col("trip_id"))).alias("first_trip_id"),
        )
        for rule, is_violated in violations.items()
    ]
    by_month = (
        with_calendar(trips)
        .groupBy("month_start")
        .agg(F.array(*findings).alias("findings"))
    )
    return by_month.select(
        month_label("month_start").alias("year_month"), F.inline("findings")
    )


def coverage_gaps(trips: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no pickups between the first and last trip.

    In a busy city, a gap indicates a feed outage or a missed load.
    """
    hours = trips.select(to_epoch_hour("pickup_datetime").alias("hour")).distinct()
    # The unpartitioned window is safe: one row per hour is under 9,000 rows per year of history.
    return (
        hours.withColumn("first_empty", F.lag("hour").over(Window.orderBy("hour")) + 1)
        .filter(F.col("first_empty") < F.col("hour"))
        .select(
            from_epoch_hour("first_empty").alias("gap_start"),
            from_epoch_hour("hour").alias("gap_end"),
            (F.col("hour") - F.col("first_empty")).alias("hours"),
        )
    )


def volume_alerts(
    trips: DataFrame, weeks: int = 4, threshold_pct: int = 25
) -> DataFrame:
    """Return dates whose trip count deviates from the weekday baseline by more than ``threshold_pct`` percent.

    The baseline is the median over the previous ``weeks`` weeks, so one anomalous day triggers no later alerts.
    Low volume suggests a partial load and high volume a duplicate load. Dates without trips count as 0.
    """
    day = F.col("trip_date")
    # The unpartitioned window is safe: there is only one row per date.
    next_active_day = F.coalesce(F.lead(day).over(Window.orderBy(day)), day + 1)
    daily_counts = (
        aggregate_trips(trips, "trip_date")
        .select(
            day.alias("busy_day"),
            "trips",
            F.sequence(day, next_active_day - 1).alias("until_next"),
        )
        .withColumn("trip_date", F.explode("until_next"))
        .select(
            "trip_date",
            F.when(day == F.col("busy_day"), F.col("trips"))
            .otherwise(0)
            .alias("trips"),
        )
    )
    prior_weeks = (
        Window.partitionBy(F.weekday(day)).orderBy(day).rowsBetween(-weeks, -1)
    )
    baseline = F.when(
        F.count("*").over(prior_weeks) == weeks,
        F.percentile("trips", 0.5).over(prior_weeks),
    )
    doubled_baseline = (F.col("usual_trips") * 2).cast("bigint")
    return (
        daily_counts.withColumn("usual_trips", baseline)
        .withColumn(
            "change_pct",
            percentage(F.col("trips") * 2 - doubled_baseline, doubled_baseline, 15),
        )
        .filter(F.abs("change_pct") > threshold_pct)
    )


def late_arrivals(
    trips: DataFrame, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute, per pickup month, the percentage of trips stored within each of ``within_days`` days of pickup.

    This shows how long a month's metrics keep changing. Trips with a null ``created_at`` are excluded.
    """
    delay = F.datediff("created_at", "trip_date")
    rates = {
        f"within_{days}d_pct": percentage(F.count_if(delay <= days), F.count("*"))
        for days in within_days
    }
    monthly = aggregate_trips(
        trips.filter(F.isnotnull("created_at")),
        "month_start",
        longest_days=F.max(delay),
        **rates,
    )
    return monthly.select(
        month_label("month_start").alias("year_month"), "trips", *rates, "longest_days"
    )


def _check_date() -> Column:
    return F.to_date("pickup_datetime").alias("check_date")


def _count_violations(
    trips: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count("*").alias("total_records"),
        *(
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in QUALITY_CHECKS.items()
        ),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
