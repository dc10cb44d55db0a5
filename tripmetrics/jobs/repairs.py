"""Idempotent jobs that correct stored trips, rewriting only the affected partitions."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import month_label
from tripmetrics.jobs.journal import (
    Journal,
    Load,
    generate_load_id,
    place,
    place_of,
    run_load,
)
from tripmetrics.jobs.logs import Counts, RunReport, run_with_logging
from tripmetrics.operators.cleaning import clean_raw
from tripmetrics.operators.periods import distinct_periods
from tripmetrics.operators.repeats import (
    find_duplicate_fingerprints,
    running_counts,
    with_copies,
)
from tripmetrics.operators.rides import (
    apply_corrections,
    match_resent_trips,
    unknown_rides,
    deduplicate_resent_rides,
)
from tripmetrics.schemas import MONTH_COLUMN, REMOVED_TRIPS, TRIPS
from tripmetrics.session import checkpoint, checkpoint_with_metrics
from tripmetrics.sources.store import Store, nothing_else


def merge_resent_trips(
    store: Store, raw_df: DataFrame, load_id: str | None = None
) -> RunReport:
    """Upsert rows from monthly files into the trips table: update matched rides and insert new ones once.

    An updated trip keeps its id and ``created_at``. The merge is idempotent.
    """

    def merge_trips(load: Load) -> Counts:
        incoming_df = checkpoint(deduplicate_resent_rides(clean_raw(raw_df)))
        existing_df = load.other_trips().filter(
            F.col(MONTH_COLUMN).isin(
                distinct_periods(incoming_df, month_label("pickup_datetime"))
            )
        )
        is_changed = F.col("differs")
        matched_df, metrics = checkpoint_with_metrics(
            match_resent_trips(existing_df, incoming_df),
            updated=F.count_if(is_changed),
            places=F.collect_set(F.when(is_changed, place())),
        )
        if affected_partitions := metrics["places"]:
            load.journal.record_repairs(affected_partitions)
            corrected_df = apply_corrections(
                existing_df.filter(place().isin(affected_partitions)),
                matched_df.filter(is_changed),
                datetime.now(),
            )
            store.replace(TRIPS, corrected_df, nothing_else)
        return {
            "updated_rows": metrics["updated"],
            "loaded_rows": load.add(unknown_rides(incoming_df, matched_df)),
        }

    return run_load(store, "merge", merge_trips, load_id)


def remove_repeated_trips(
    store: Store, months: Collection[str] | None = None
) -> RunReport:
    """Deduplicate trips, keeping the lowest id in each group and moving the rest to ``removed_trips``.

    The trips table is rewritten only after the removed rows are archived and the row counts reconcile.
    Duplicates share a pickup month, so a repair can be limited to the ``months`` that were reloaded.
    """

    def deduplicate_trips() -> Counts:
        journal = Journal(store)
        trips_df = (
            store.read(TRIPS)
            if months is None
            else store.read(TRIPS).filter(F.col(MONTH_COLUMN).isin(*months))
        )
        duplicate_fingerprints_df, hourly_counts_df = find_duplicate_fingerprints(
            trips_df
        )
        if not (
            candidate_months := distinct_periods(
                duplicate_fingerprints_df, MONTH_COLUMN
            )
        ):
            return {"removed_rows": 0}
        is_candidate = F.col(MONTH_COLUMN).isin(candidate_months)
        is_duplicate = F.col("trip_id") != F.col("kept_trip_id")
        hourly_counts_df, original_count = running_counts(
            hourly_counts_df.filter(is_candidate)
        )
        marked_df, dedup_metrics = checkpoint_with_metrics(
            with_copies(
                trips_df.filter(is_candidate),
                duplicate_fingerprints_df,
                hourly_counts_df,
                original_count,
            ),
            kept=F.count_if(~is_duplicate),
        )
        duplicates_df = marked_df.filter(is_duplicate).withColumn(
            "repair_id", F.lit(generate_load_id("repair"))
        )
        archive_metrics = store.replace(
            REMOVED_TRIPS, duplicates_df, nothing_else, places=F.collect_set(place())
        )
        if affected_partitions := set(archive_metrics["places"]):
            if dedup_metrics["kept"] + archive_metrics["rows"] != original_count:
                raise RuntimeError(
                    f"{dedup_metrics['kept']} kept and {archive_metrics['rows']} removed trips are not {original_count}"
                )
            journal.record_repairs(affected_partitions)
            deduplicated_df = marked_df.filter(
                place().isin(affected_partitions) & ~is_duplicate
            )
            store.replace(
                TRIPS,
                deduplicated_df,
                lambda partition: place_of(partition) in affected_partitions,
            )
        return {"removed_rows": archive_metrics["rows"]}

    return run_with_logging(store, "repair", deduplicate_trips)
