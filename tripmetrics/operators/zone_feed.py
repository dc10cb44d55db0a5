"""Validate a zone feed and upsert it into the zone lookup table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.schemas import ZONE_TEXT_COLUMNS

# Valid zone ID range (inclusive) and maximum length of each text column.
ZONE_ID_RANGE = (1, 263)
MAX_TEXT_LENGTHS = {"borough": 50, "zone": 100, "service_zone": 50}


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation failure, or null for valid rows."""
    checks = [
        F.when(F.isnull("location_id"), "location_id is missing"),
        F.when(
            ~F.col("location_id").between(*ZONE_ID_RANGE), "location_id is out of range"
        ),
        *(
            F.when(F.length(name) > limit, f"{name} is too long")
            for name, limit in MAX_TEXT_LENGTHS.items()
        ),
    ]
    return feed.withColumn("reason", F.coalesce(*checks))


def upsert_zones(zones: DataFrame, feed: DataFrame, now: datetime) -> DataFrame:
    """Return ``zones`` with ``feed`` upserted, plus an ``action`` column: inserted, updated or unchanged.

    The latest valid row for each ID overwrites all three text columns verbatim, including nulls.
    """
    text_struct = F.struct(*ZONE_TEXT_COLUMNS)
    valid_rows = with_rejection_reason(feed).filter(F.isnull("reason"))
    latest_rows = valid_rows.groupBy("location_id").agg(
        F.max_by(text_struct, "line_no").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return (
        zones.select("location_id", "created_at", text_struct.alias("old"))
        .join(latest_rows, "location_id", "full")
        .select(
            "location_id",
            *(F.coalesce(new, old)[name].alias(name) for name in ZONE_TEXT_COLUMNS),
            F.when(old.isNull(), timestamp_ntz_literal(now))
            .otherwise(F.col("created_at"))
            .alias("created_at"),
            F.when(old.isNull(), "inserted")
            .when(new != old, "updated")
            .otherwise("unchanged")
            .alias("action"),
        )
    )
