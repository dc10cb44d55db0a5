"""Lookup joins that add zone and payment names to rows already aggregated by id.

Rows with unknown or null ids are kept and get a null name. Spark broadcasts a lookup when its files are
small; otherwise only aggregated rows are shuffled.

Reports that group by name use *canonical* names. Names that differ only in case, accents or trailing
spaces are treated as equal and mapped to the lookup spelling that sorts first by code point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.text import collation_key


def with_zone(
    df: DataFrame, zones: DataFrame, id_column: str = "pickup_location_id"
) -> DataFrame:
    """Add ``zone`` and ``borough`` for ``id_column``, using the lookup's original spelling."""
    names = zones.select(F.col("location_id").alias(id_column), "zone", "borough")
    return df.join(names, id_column, "left")


def with_canonical_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the canonical ``zone`` and ``borough`` of the pickup location."""
    return with_zone(
        df,
        zones.withColumns(
            {"zone": canonical_name("zone"), "borough": canonical_name("borough")}
        ),
    )


def with_route_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the canonical ``pickup_zone`` and ``dropoff_zone``, and both boroughs in their original spelling."""
    names = zones.select("location_id", canonical_name("zone"), "borough")
    for endpoint in ("pickup", "dropoff"):
        endpoint_names = names.toDF(
            f"{endpoint}_location_id", f"{endpoint}_zone", f"{endpoint}_borough"
        )
        df = df.join(endpoint_names, f"{endpoint}_location_id", "left")
    return df


def with_payment_name(df: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add the canonical ``payment_type_name``."""
    names = payment_types.select("payment_type_id", canonical_name("payment_type_name"))
    return df.join(
        names.toDF("payment_type", "payment_type_name"), "payment_type", "left"
    )


def canonical_name(column: str) -> Column:
    """Return the canonical spelling of each name in a lookup column."""
    return F.min(column).over(Window.partitionBy(collation_key(column)))
