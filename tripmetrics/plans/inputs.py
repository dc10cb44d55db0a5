"""Read trip data for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.jobs.refresh import HOURLY_TOTALS
from tripmetrics.operators.totals import totals_as_trips
from tripmetrics.schemas import TRIPS
from tripmetrics.sources.dataset import read_table


def read_trips_or_totals(
    spark: SparkSession, data_dir: str, from_totals: bool
) -> DataFrame:
    """Read the trips table, or the hourly totals from the store's last refresh if ``from_totals`` is set.

    The totals produce the same metrics, but their size scales with the date range and zones, not with trip volume.
    """
    if from_totals:
        return totals_as_trips(read_table(spark, data_dir, HOURLY_TOTALS))
    return read_table(spark, data_dir, TRIPS)
