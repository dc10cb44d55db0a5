"""Read the warehouse table of historical trips, which stores its code columns as strings."""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.functions.text import parse_code
from tripmetrics.schemas import WAREHOUSE_TRIPS

CODE_COLUMNS = (
    "vendor_id",
    "payment_type",
    "pickup_location_id",
    "dropoff_location_id",
)


def read_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Read the warehouse trips and cast them to the declared schema.

    ``source`` is a Parquet path if it contains a slash, and otherwise a table in any of the session's catalogs.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return df.select(
        *(
            df[name].cast(dtype).alias(name)
            for name, dtype in WAREHOUSE_TRIPS.columns.items()
        )
    )


def with_numeric_codes(rows: DataFrame) -> DataFrame:
    """Parse the code columns as numbers, or null if invalid. Keep each original string as ``<column>_text``."""
    text_columns = {f"{name}_text": rows[name] for name in CODE_COLUMNS}
    return rows.withColumns(text_columns).withColumns(
        {name: parse_code(name) for name in CODE_COLUMNS}
    )
