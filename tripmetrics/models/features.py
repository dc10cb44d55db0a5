"""Features shared by the trip models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances above this are treated as meter errors.
MAX_MILES = 100


def day_slot() -> Column:
    """Return the pickup hour, encoded as 0 to 23 on weekdays and 24 to 47 at weekends."""
    return F.hour("pickup_datetime") + F.when(
        F.weekday("pickup_datetime") >= 5, 24
    ).otherwise(0)
