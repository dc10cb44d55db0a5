"""Trip validation and cleaning rules shared by all load types.

Input rows use the stored column names, with amounts either all doubles or all decimals. Validation runs on
the original values, before rounding and capping.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import (
    is_finite,
    is_positive,
    round_decimal,
    round_double,
)
from tripmetrics.functions.times import (
    minutes_between,
    month_label,
    timestamp_ntz_literal,
)
from tripmetrics.months import month_bounds
from tripmetrics.schemas import (
    EXTRA_CHARGE_COLUMNS,
    CLEAN_COLUMNS,
    MONEY_COLUMNS,
    STORED_NAMES,
)

# Outlier thresholds. Out-of-range durations are rejected; amounts above the maximum are capped.
VALID_DURATION_MINUTES = (1, 300)
MAX_FARE = 500
MAX_TIP = 200


def with_stored_names(raw: DataFrame) -> DataFrame:
    """Rename source columns to their stored names."""
    return raw.withColumnsRenamed(STORED_NAMES)


def with_source_names(df: DataFrame) -> DataFrame:
    """Rename stored columns to their source names, reversing :func:`with_stored_names`."""
    return df.withColumnsRenamed(
        {stored: source for source, stored in STORED_NAMES.items()}
    )


def duration() -> Column:
    """Return the minutes from pickup to dropoff, with both timestamps truncated to the minute."""
    return minutes_between("pickup_datetime", "dropoff_datetime")


def in_month(month: str) -> Column:
    """Return a predicate for pickups in the given month."""
    start, end = month_bounds(month)
    return (F.col("pickup_datetime") >= timestamp_ntz_literal(start)) & (
        F.col("pickup_datetime") < timestamp_ntz_literal(end)
    )


def in_file_month() -> Column:
    """Return a predicate for pickups in the row's ``file_month``."""
    return month_label("pickup_datetime") == F.col("file_month")


def validation_rules(in_period: Column) -> dict[str, Column]:
    """Return the validation predicates by name, in failure reporting order. A null result counts as a failure."""
    return {
        "total": is_positive(F.col("total_amount")),
        "fare": is_positive(F.col("fare_amount")),
        "distance": is_positive(F.col("trip_distance")),
        "passengers": is_positive(F.col("passenger_count")),
        "month": in_period,
        "duration": duration().between(*VALID_DURATION_MINUTES),
        "required": F.isnotnull("vendor_id") & F.isnotnull("payment_type"),
    }


def clean_trips(
    df: DataFrame, in_period: Column, keep: Iterable[str] = ()
) -> DataFrame:
    """Drop invalid rows and return the ``keep`` columns followed by the 18 cleaned trip columns.

    Rows are not deduplicated, since two real trips can be identical. Missing surcharges and tips default to 0.
    Revenue per minute uses the original fare. Values that overflow their type become null.
    """
    round_fn = (
        round_double if dict(df.dtypes)["fare_amount"] == "double" else round_decimal
    )
    minutes = duration().cast("int")
    extra_charges = {
        name: F.when(is_finite(F.col(name)), F.col(name)).otherwise(0)
        for name in EXTRA_CHARGE_COLUMNS
    }
    cleaned_columns = extra_charges | {
        "fare_amount": F.least("fare_amount", F.lit(MAX_FARE)),
        "total_amount": F.least("total_amount", F.lit(MAX_FARE)),
        "tip_amount": F.least(
            F.greatest(extra_charges["tip_amount"], F.lit(0)), F.lit(MAX_TIP)
        ),
        "passenger_count": F.rint("passenger_count").try_cast("int"),
        "trip_duration_minutes": minutes,
        "revenue_per_minute": F.try_divide("fare_amount", minutes),
    }
    scales = dict.fromkeys((*MONEY_COLUMNS, "trip_distance"), 2) | {
        "revenue_per_minute": 4
    }
    return (
        df.filter(_all_of(validation_rules(in_period)))
        .withColumns(cleaned_columns)
        .withColumns(
            {name: round_fn(F.col(name), scale) for name, scale in scales.items()}
        )
        .select(*keep, *CLEAN_COLUMNS)
    )


def get_rejected_rows(df: DataFrame, in_period: Column) -> DataFrame:
    """Return the original rows that :func:`clean_trips` drops, with their first failed rule and failure count."""
    rules = validation_rules(in_period)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule, None).otherwise(name) for name, rule in rules.items()))
    )
    return (
        df.filter(~F.coalesce(_all_of(rules), F.lit(False)))
        .withColumns({"duration_minutes": duration(), "broken": failed_rules})
        .withColumns({"reason": F.get("broken", 0), "rules_broken": F.size("broken")})
        .drop("broken")
    )


def clean_raw(raw: DataFrame) -> DataFrame:
    """Clean rows from monthly source files, validating each against its own ``file_month``."""
    return clean_trips(with_stored_names(raw), in_file_month())


def get_rejected_raw_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_raw` drops, with their source column names."""
    return with_source_names(get_rejected_rows(with_stored_names(raw), in_file_month()))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Count the rows that pass each load stage and the amounts capped, per monthly source file.

    The extract stage validates values and timestamps. The load stage also checks the required codes.
    """
    extraction_rules = validation_rules(in_file_month())
    is_loaded = F.col("extracted") & extraction_rules.pop("required")
    tip = F.col("tip_amount")
    return (
        with_stored_names(raw)
        .withColumn("extracted", _all_of(extraction_rules))
        .groupBy("file_month")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if("extracted").alias("extracted_rows"),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(is_loaded & (F.col("fare_amount") > MAX_FARE)).alias(
                "fares_capped"
            ),
            F.count_if(is_loaded & (F.col("total_amount") > MAX_FARE)).alias(
                "totals_capped"
            ),
            F.count_if(is_loaded & is_finite(tip) & ~tip.between(0, MAX_TIP)).alias(
                "tips_clamped"
            ),
        )
    )


def _all_of(rules: dict[str, Column]) -> Column:
    return reduce(and_, rules.values())
