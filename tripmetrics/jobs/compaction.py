"""Compact the small files written by nightly loads into a few files per month."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import to_hundredths
from tripmetrics.jobs.journal import (
    COMPACTION,
    STARTED,
    WRITTEN,
    Journal,
    generate_load_id,
)
from tripmetrics.schemas import LOAD_ID_COLUMN, MONTH_COLUMN, TRIPS
from tripmetrics.sources.store import Store, nothing_else

ROWS_PER_FILE = 1_000_000


def compact_trips(
    store: Store,
    rows_per_file: int = ROWS_PER_FILE,
    months: Collection[str] | None = None,
) -> dict[str, tuple[int, int]]:
    """Rewrite months that need compaction, sorted by pickup time, and return their file counts before and after.

    A month is already compact if its files do not overlap in time, none exceeds twice ``rows_per_file`` rows, and
    there are at most twice as many as needed. Old files are deleted only once the trip count and revenue reconcile.
    After an interruption, the next job keeps either the old or the new files. Months with an unfinished load
    are skipped.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    journal = Journal(store)
    unfinished_months = {
        partition[MONTH_COLUMN]
        for unfinished_id in journal.unfinished
        for partition in store.partitions(TRIPS, {LOAD_ID_COLUMN: unfinished_id})
    }
    trips = store.read(TRIPS).filter(~F.col(MONTH_COLUMN).isin(unfinished_months))
    file_counts = {}
    for before in sorted(
        get_file_layout_stats(
            trips if months is None else trips.filter(F.col(MONTH_COLUMN).isin(*months))
        ).collect()
    ):
        month = before[MONTH_COLUMN]
        target_file_count = math.ceil(before.trips / rows_per_file)
        if (
            before.files <= 2 * target_file_count
            and before.largest <= 2 * rows_per_file
            and not before.overlaps
        ):
            continue
        load_id = generate_load_id("compacted")
        entry = {"source": COMPACTION, "first_month": month, "last_month": month}
        journal.record(load_id, STARTED, **entry)
        repartitioned_df = (
            store.read(TRIPS)
            .filter(F.col(MONTH_COLUMN) == month)
            .repartitionByRange(target_file_count, *TRIPS.sorted_by, "trip_id")
        )
        store.replace(
            TRIPS,
            repartitioned_df.withColumn(LOAD_ID_COLUMN, F.lit(load_id)),
            nothing_else,
        )

        after = get_file_layout_stats(
            store.read(TRIPS).filter(F.col(LOAD_ID_COLUMN) == load_id)
        ).first()
        is_complete = bool(after) and (after.trips, after.total_sum) == (
            before.trips,
            before.total_sum,
        )
        if is_complete:
            journal.record(load_id, WRITTEN, **entry)
        journal.settle_compaction(load_id, month, is_complete)
        if not is_complete:
            raise RuntimeError(
                f"the compacted trips of {month} are not those stored: {after} against {before}"
            )
        file_counts[month] = (before.files, after.files)
    return file_counts


def get_file_layout_stats(stored_trips: DataFrame) -> DataFrame:
    """Return per-month ``trips``, ``total_sum``, ``files``, ``largest`` (max rows per file) and ``overlaps``.

    ``overlaps`` counts the files whose pickup time range starts before that of an earlier file ends.
    """
    pickup = F.col("pickup_datetime")
    file_stats_df = stored_trips.groupBy(
        MONTH_COLUMN, F.col("_metadata.file_path")
    ).agg(
        F.count("*").alias("trips"),
        F.sum(to_hundredths("total_amount")).alias("total_sum"),
        F.min(pickup).alias("first"),
        F.max(pickup).alias("last"),
    )
    preceding_window = (
        Window.partitionBy(MONTH_COLUMN)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_stats_df.withColumn(
            "overlaps", F.col("first") < F.max("last").over(preceding_window)
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("total_sum").alias("total_sum"),
            F.count("*").alias("files"),
            F.max("trips").alias("largest"),
            F.count_if("overlaps").alias("overlaps"),
        )
    )
