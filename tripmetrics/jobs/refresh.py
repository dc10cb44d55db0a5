"""Incrementally refresh the six summary tables from the trips.

Two tables of exact totals and one of route sketches are partitioned like the trips, by month and load. A refresh
scans only the partitions that the journal shows as written since the last refresh, so a late-arriving trip requires
scanning its load rather than its whole month. All summaries are then built from the totals, so neither the all-time
summaries nor a renamed zone require reading any other trips.
"""

import hashlib
from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import from_hundredths
from tripmetrics.functions.times import month_label, timestamp_ntz_literal
from tripmetrics.jobs.journal import Journal, place, place_of
from tripmetrics.operators.estimates import daily_route_sketches
from tripmetrics.operators.summaries import (
    HOURLY_GRAIN,
    ROUTE_GRAIN,
    SUMMARIES,
    SummarySpec,
    summarise,
    summary_totals,
)
from tripmetrics.operators.totals import TOTAL_COLUMNS
from tripmetrics.schemas import (
    ALL_TIME,
    LOAD_ID_COLUMN,
    MONTH_COLUMN,
    PAYMENT_TYPES,
    PERIOD,
    TRIPS,
    ZONES,
    Table,
)
from tripmetrics.session import run_concurrently
from tripmetrics.sources.store import (
    Store,
    everything,
    nothing_else,
    scope_excluding_months,
)

HOURLY_TOTALS = Table(
    "hourly_totals",
    dict(zip(HOURLY_GRAIN, ("date", "int", "bigint", "bigint"), strict=True))
    | TOTAL_COLUMNS,
    partitioned_by=(MONTH_COLUMN, LOAD_ID_COLUMN),
)
ROUTE_TOTALS = Table(
    "route_totals",
    dict(zip(ROUTE_GRAIN, ("date", "bigint", "bigint"), strict=True))
    | TOTAL_COLUMNS
    | {"day_bits": "bigint"},
    partitioned_by=(MONTH_COLUMN, LOAD_ID_COLUMN),
)
ROUTE_SKETCHES = Table(
    "route_sketches",
    {"trip_date": "date", "trips": "bigint", "sketch": "binary"},
    (MONTH_COLUMN, LOAD_ID_COLUMN),
)
_GRAINS = {HOURLY_TOTALS: HOURLY_GRAIN, ROUTE_TOTALS: ROUTE_GRAIN}
_LOAD_PARTITIONED_TABLES = (*_GRAINS, ROUTE_SKETCHES)

# Single-row state table: the journal entry, partitions and lookup versions that the summaries were last built from.
LAST_REFRESH = Table(
    "last_refresh",
    {
        "entry_no": "bigint",
        "places": "string",
        ZONES.name: "string",
        PAYMENT_TYPES.name: "string",
    },
    partitioned_by=(PERIOD,),
)


def refresh_summaries(store: Store, rebuild: bool = False) -> list[str]:
    """Refresh all six summaries, and return the pickup months whose trips changed.

    State is saved only after the tables are reconciled, so the next refresh retries a failed one.
    With ``rebuild``, every month is treated as changed, which repairs modifications made outside of a job.
    """
    journal, last_refresh = run_concurrently(
        store.spark, [partial(Journal, store), store.read(LAST_REFRESH).first]
    )
    partitions = store.partitions(TRIPS)
    stored_keys = set(map(place_of, partitions))
    summarised_keys = set(last_refresh.places.split() if last_refresh else ())
    unchanged_keys = set()
    if last_refresh and not rebuild:
        was_written = journal.written_since(last_refresh.entry_no)
        unchanged_keys = summarised_keys & {
            place_of(partition)
            for partition in partitions
            if not was_written(partition)
        }
    # A failed refresh may have left orphaned totals for a partition that has since been deleted.
    aggregated_keys = {
        place_of(partition)
        for table in _LOAD_PARTITIONED_TABLES
        for partition in store.partitions(table)
    }
    changed_months = _get_partition_months(
        (stored_keys | summarised_keys | aggregated_keys) - unchanged_keys
    )
    versions = {
        lookup.name: _get_lookup_version(store, lookup)
        for lookup in (ZONES, PAYMENT_TYPES)
    }
    changed_lookups = {
        name
        for name, version in versions.items()
        if unchanged_keys and last_refresh[name] != version
    }
    if not changed_months and not changed_lookups:
        return []

    trips = store.read(TRIPS).filter(place().isin(stored_keys - unchanged_keys))
    if changed_months:
        run_concurrently(
            store.spark,
            [
                partial(write_totals, store, table, trips, unchanged_keys)
                for table in _LOAD_PARTITIONED_TABLES
            ],
        )
    now, writes = datetime.now(), []
    for summary in SUMMARIES.values():
        has_changed_lookup = any(
            lookup.name in changed_lookups for lookup in summary.lookups
        )
        if months := changed_months | (
            _get_partition_months(stored_keys) if has_changed_lookup else set()
        ):
            writes.append(
                partial(
                    _write_summary,
                    store,
                    summary,
                    months,
                    _get_partition_months(stored_keys),
                    now,
                )
            )
    run_concurrently(store.spark, writes)
    _reconcile_summaries(store)

    state = {
        "entry_no": journal.last_entry,
        "places": " ".join(sorted(stored_keys)),
        PERIOD: ALL_TIME,
        **versions,
    }
    store.replace(LAST_REFRESH, store.one_row(LAST_REFRESH, **state), nothing_else)
    return sorted(changed_months)


def rebuild_summary(
    store: Store, table: Table, trips: DataFrame, *lookups: DataFrame
) -> int:
    """Overwrite one summary table with the summary of ``trips``, and return the row count."""
    summary_df = summarise(table, trips, *lookups).withColumn(
        "last_updated", timestamp_ntz_literal(datetime.now())
    )
    return store.replace(table, _repartition_for_write(table, summary_df))["rows"]


def write_totals(
    store: Store, table: Table, trips: DataFrame, kept: Collection[str] = ()
) -> None:
    """Overwrite the hourly totals, route totals or route sketches from ``trips``, except partitions in ``kept``."""
    trips_with_load_id = (
        trips
        if LOAD_ID_COLUMN in trips.columns
        else trips.withColumn(LOAD_ID_COLUMN, F.lit("unloaded"))
    )
    if table is ROUTE_SKETCHES:
        totals_df = daily_route_sketches(trips_with_load_id, LOAD_ID_COLUMN)
    else:
        totals_df = summary_totals(
            trips_with_load_id, (*_GRAINS[table], LOAD_ID_COLUMN)
        ).withColumn(MONTH_COLUMN, month_label(_GRAINS[table][0]))
    store.replace(
        table,
        _repartition_for_write(table, totals_df),
        lambda partition: place_of(partition) not in kept,
    )


def _write_summary(
    store: Store,
    summary: SummarySpec,
    months: set[str],
    all_months: set[str],
    now: datetime,
) -> None:
    if MONTH_COLUMN in summary.table.partitioned_by:
        totals_df = store.read(HOURLY_TOTALS).filter(F.col(MONTH_COLUMN).isin(months))
        scope = scope_excluding_months(all_months - months)
    else:
        totals_df = store.read(ROUTE_TOTALS)
        scope = everything
    summary_df = summary.build(totals_df, *map(store.read, summary.lookups)).withColumn(
        "last_updated", timestamp_ntz_literal(now)
    )
    store.replace(
        summary.table, _repartition_for_write(summary.table, summary_df), scope
    )


def _repartition_for_write(table: Table, aggregated_df: DataFrame) -> DataFrame:
    """Rebalance month-partitioned output. Otherwise every aggregation task would write a small file per month."""
    return (
        aggregated_df.hint("rebalance", *table.partitioned_by)
        if MONTH_COLUMN in table.partitioned_by
        else aggregated_df
    )


def _reconcile_summaries(store: Store) -> None:
    """Check each summary's trip count and revenue against both totals tables, which come from separate trip scans."""
    metric_dfs = [
        store.read(table).select(
            F.lit(table.name), "trips", from_hundredths(F.col("total_sum"), 21)
        )
        for table in _GRAINS
    ] + [
        store.read(table).select(
            F.lit(table.name), summary.trips_column, summary.revenue_column
        )
        for table, summary in SUMMARIES.items()
    ]
    sums_df = (
        reduce(DataFrame.union, metric_dfs)
        .toDF("name", "trips", "revenue")
        .groupBy("name")
        .sum()
    )
    actual = {name: (trips, revenue) for name, trips, revenue in sums_df.collect()}
    expected = {actual.get(table.name) for table in _GRAINS}
    if mismatched_tables := [
        table.name for table in SUMMARIES if {actual.get(table.name)} != expected
    ]:
        raise RuntimeError(
            f"the trips and revenue of {', '.join(mismatched_tables)} are not those stored: {actual}"
        )


def _get_partition_months(partition_keys: set[str]) -> set[str]:
    return {key.partition("/")[0] for key in partition_keys}


def _get_lookup_version(store: Store, lookup: Table) -> str:
    """Hash a lookup table's file names. Spark never reuses a file name, so any write changes the hash."""
    file_names = sorted(
        path.rpartition("/")[2] for path in store.read(lookup).inputFiles()
    )
    return hashlib.sha256(" ".join(file_names).encode()).hexdigest()
