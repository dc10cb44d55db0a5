"""Pieces of DuckDB SQL from which the statements beside the queries are put together.

DuckDB divides and averages decimals as doubles, so rounded figures are worked out on whole numbers.
"""

from decimal import Decimal

DAY = "pickup_datetime::DATE"
HOUR = "hour(pickup_datetime)::INT"
DAY_NAME = "strftime(pickup_datetime, '%A')"
YEAR_MONTH = "strftime(pickup_datetime, '%Y-%m')"
REVENUE = "coalesce(sum(total_amount), 0)::DECIMAL(15,2)"
WIDE_REVENUE = "coalesce(sum(total_amount), 0)::DECIMAL(32,2)"


def count_where(condition: str) -> str:
    """How many rows meet a condition."""
    return f"count(*) FILTER ({condition})"


def ratio(numerator: str, denominator: str, precision: int = 10, scale: int = 2) -> str:
    """The quotient of two whole numbers, halves away from zero; null on a zero divisor or overflow."""
    upper = f"({numerator})::HUGEINT"
    lower = f"nullif({denominator}, 0)::HUGEINT"
    units = f"(2 * {10**scale} * abs({upper}) + abs({lower})) // (2 * abs({lower}))"
    signed = f"(sign({upper}) * sign({lower}) * ({units}))::DECIMAL(32,0)"
    return f"TRY_CAST({signed} * {Decimal(1).scaleb(-scale)} AS DECIMAL({precision},{scale}))"


def sum_in_hundredths(column: str) -> str:
    """A hundred times a column's sum, as a whole number."""
    return f"(sum({column}) * 100)::HUGEINT"


def mean(column: str, precision: int = 10, scale: int = 2) -> str:
    """A column's exactly rounded mean."""
    return ratio(sum_in_hundredths(column), f"100 * count({column})", precision, scale)


def ratio_of_means(
    upper: str, lower: str, precision: int = 10, scale: int = 2, factor: int = 1
) -> str:
    """One column's unrounded mean over another's, times ``factor``."""
    return ratio(
        f"{sum_in_hundredths(upper)} * count({lower}) * {factor}",
        f"{sum_in_hundredths(lower)} * count({upper})",
        precision,
        scale,
    )


def tip_percentage(precision: int = 15) -> str:
    """The mean tip as a percentage of the mean fare."""
    return ratio_of_means("tip_amount", "fare_amount", precision, factor=100)


def normalise_text(text: str) -> str:
    """A text without its case, accents and trailing spaces."""
    return f"lower(strip_accents(rtrim({text}, ' ')))"


def _canonical_name(name: str) -> str:
    return f"min({name}) OVER (PARTITION BY {normalise_text(name)})"


# The trips with merged zone and borough names, with both ends' names, and with merged payment names.
TRIPS_WITH_ZONE = f"""trips LEFT JOIN (
    SELECT location_id AS pickup_location_id, {_canonical_name("zone")} AS zone, {_canonical_name("borough")} AS borough
    FROM zones) USING (pickup_location_id)"""

TRIPS_WITH_ROUTE_NAMES = "trips" + "".join(f""" LEFT JOIN (
    SELECT location_id AS {end}_location_id, {_canonical_name("zone")} AS {end}_zone, borough AS {end}_borough
    FROM zones) USING ({end}_location_id)""" for end in ("pickup", "dropoff"))

TRIPS_WITH_PAYMENT_NAME = f"""trips LEFT JOIN (
    SELECT payment_type_id AS payment_type, {_canonical_name("payment_type_name")} AS payment_type_name
    FROM payment_types) USING (payment_type)"""


def minutes(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> str:
    """The minutes between two times that are both cut to the whole minute."""
    return f"date_diff('minute', date_trunc('minute', {start}), date_trunc('minute', {end}))"


def is_finite_positive(column: str) -> str:
    """Whether a double is finite and above zero."""
    return f"(isfinite({column}) AND {column} > 0)"


RAW_MINUTES = minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")

# The cleaning rules, on the columns of raw_trips.
RAW_RULES = {
    "total": is_finite_positive("total_amount"),
    "fare": is_finite_positive("fare_amount"),
    "distance": is_finite_positive("trip_distance"),
    "passengers": is_finite_positive("passenger_count"),
    "month": "strftime(tpep_pickup_datetime, '%Y-%m') = file_month",
    "duration": f"{RAW_MINUTES} BETWEEN 1 AND 300",
    "required": "(vendorid IS NOT NULL AND payment_type IS NOT NULL)",
}


def rounded_double(value: str, scale: int = 2) -> str:
    """A double scaled, taken to the nearest integer and scaled back; null if it does not fit."""
    units = f"TRY_CAST(round(({value}) * {10**scale}) AS DECIMAL(10,0))"
    return f"({units} * {Decimal(1).scaleb(-scale)})::DECIMAL(10,{scale})"


def _finite_or_zero(column: str) -> str:
    return f"if(isfinite({column}), {column}, 0)"


# The valid rows of raw_trips, cleaned.
CLEAN_TRIPS = f"""(
    SELECT file_month, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           TRY_CAST(round_even(passenger_count, 0) AS INT) AS passenger_count,
           {rounded_double("trip_distance")} AS trip_distance,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type,
           {rounded_double("least(fare_amount, 500)")} AS fare_amount,
           {rounded_double(_finite_or_zero("extra"))} AS extra,
           {rounded_double(_finite_or_zero("mta_tax"))} AS mta_tax,
           {rounded_double(f"least(greatest({_finite_or_zero('tip_amount')}, 0), 200)")} AS tip_amount,
           {rounded_double(_finite_or_zero("tolls_amount"))} AS tolls_amount,
           {rounded_double(_finite_or_zero("congestion_surcharge"))} AS congestion_surcharge,
           {rounded_double(_finite_or_zero("airport_fee"))} AS airport_fee,
           {rounded_double("least(total_amount, 500)")} AS total_amount,
           {RAW_MINUTES}::INT AS trip_duration_minutes,
           {rounded_double(f"fare_amount / {RAW_MINUTES}", 4)} AS revenue_per_minute
    FROM raw_trips WHERE {" AND ".join(RAW_RULES.values())})"""


def parse_warehouse_code(column: str) -> str:
    """The number in a warehouse code."""
    return rf"TRY_CAST(regexp_extract(trim({column}, ' '), '^([0-9]{{1,18}})(\.0)?$', 1) AS BIGINT)"
