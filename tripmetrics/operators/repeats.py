"""Detection of duplicate trips stored under different ids."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.times import to_epoch_hour, month_label, from_epoch_hour
from tripmetrics.operators.joins import join_lookup, max_rows_per_key
from tripmetrics.schemas import CLEAN_COLUMNS, METER_COLUMNS, MONTH_COLUMN
from tripmetrics.session import checkpoint, checkpoint_with_metrics

# Columns that describe the trip itself, excluding storage metadata.
CONTENT_COLUMNS = (*CLEAN_COLUMNS, *METER_COLUMNS)

# Fraction by which a pickup time range may exceed its target size so that it ends on an hour boundary.
_RANGE_SLACK = 0.1


def find_duplicate_fingerprints(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return trip counts per duplicated ``fingerprint`` (a 64-bit content hash) and per pickup ``hour``.

    Both DataFrames are computed in a single pass and include the month and ``count`` columns.
    """
    keys = trips.select(
        to_epoch_hour("pickup_datetime").alias("hour"),
        F.xxhash64(*CONTENT_COLUMNS).alias("fingerprint"),
    )
    counts = checkpoint(
        keys.groupingSets([["hour", "fingerprint"], ["hour"]], "hour", "fingerprint")
        .count()
        .filter("count > 1 OR fingerprint IS NULL")
        .withColumn(MONTH_COLUMN, month_label(from_epoch_hour("hour")))
    )
    return counts.filter("fingerprint IS NOT NULL").drop("hour"), counts.filter(
        "fingerprint IS NULL"
    ).drop("fingerprint")


def running_counts(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the hourly ``counts`` with the cumulative count of prior hours as ``earlier``, and the grand total."""
    offset = F.sum("count").over(Window.orderBy("hour")) - F.col("count")
    counts, metrics = checkpoint_with_metrics(
        counts.select("hour", "count", offset.alias("earlier")), total=F.sum("count")
    )
    return counts, metrics["total"]


def with_copies(
    trips: DataFrame, duplicates: DataFrame, hourly_counts: DataFrame, total: int
) -> DataFrame:
    """Add the lowest id in each trip's duplicate group as ``kept_trip_id`` and the group size as ``copies``.

    Duplicates match on all content columns using null-safe equality. They share a pickup time, so one range
    shuffle co-locates them and leaves the trips in storage order. Groups that ``duplicates`` shows to be too
    large for one task are pre-aggregated instead and salted by trip id.
    ``hourly_counts`` and ``total`` are the output of :func:`running_counts` for these ``trips``.
    """
    aggs = {"kept_trip_id": F.min("trip_id"), "copies": F.count("*")}
    df = trips.withColumn("fingerprint", F.xxhash64(*CONTENT_COLUMNS))
    skewed_keys = duplicates.filter(
        F.col("count") > max_rows_per_key(trips.sparkSession)
    ).select("fingerprint")
    if skewed_keys.isEmpty():
        df = df.withColumns(dict.fromkeys(aggs, F.lit(None).cast("bigint")))
    else:
        skewed_groups = join_lookup(
            df, skewed_keys, ["fingerprint"], "left_semi"
        ).groupBy(*CONTENT_COLUMNS)
        preaggregated = checkpoint(
            skewed_groups.agg(*(agg.alias(name) for name, agg in aggs.items()))
        )
        df = join_lookup(df, preaggregated, CONTENT_COLUMNS, nulls_match=True)

    df = df.withColumn("piece", F.when(F.isnotnull("copies"), F.col("trip_id")))
    repartitioned = _repartition_by_pickup_range(
        df, F.xxhash64("fingerprint", "piece"), hourly_counts, total
    )
    # The window sorts by its partition keys, so putting pickup time first leaves the trips in write order.
    duplicate_window = Window.partitionBy(
        *dict.fromkeys(("pickup_datetime", "task", "piece", *CONTENT_COLUMNS))
    )
    return repartitioned.select(
        *trips.columns,
        *(
            F.coalesce(name, agg.over(duplicate_window)).alias(name)
            for name, agg in aggs.items()
        )
    )


def _repartition_by_pickup_range(
    trips: DataFrame, row_hash: Column, hourly_counts: DataFrame, total: int
) -> DataFrame:
    """Repartition ``trips`` into pickup time ranges of roughly equal size, adding the partition id as ``task``.

    ``repartitionByRange`` would need an extra scan to sample its bounds. Here they come from ``hourly_counts``,
    which has only one row per hour. Ranges overlap only within a skewed hour, which is split by ``row_hash``.
    The partition count starts at one per core and grows with the data, up to ``spark.sql.shuffle.partitions``.
    """
    spark = trips.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(total / max_rows_per_key(spark))
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    is_skewed = F.col("count") > _RANGE_SLACK * total / num_partitions
    position = F.col("earlier") + F.when(
        is_skewed, F.pmod(row_hash, "count")
    ).otherwise(0)
    return (
        trips.withColumn("hour", to_epoch_hour("pickup_datetime"))
        .join(F.broadcast(hourly_counts), "hour", "left")
        .select(
            *trips.columns,
            (position * num_partitions / total).cast("int").alias("task")
        )
        .repartitionById(num_partitions, "task")
    )
