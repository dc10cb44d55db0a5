"""Load trips from monthly files, the warehouse and CSV files into the store or a database.

A load is a scan, a filter and a write. It shuffles only when a growing file must be compared with its previous
loads. Rejected rows are written to a quarantine table.

Each job returns a report instead of raising. To retry a failed run, call it again with the same arguments. Pass
a ``load_id``, such as the scheduler's run ID, to make reruns of a successful run idempotent too.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.jobs.journal import Load, run_load
from tripmetrics.jobs.logs import Counts, RunReport, run_with_report
from tripmetrics.jobs.setup import publish_views
from tripmetrics.months import month_range
from tripmetrics.operators.cleaning import (
    clean_trips,
    in_month,
    get_rejected_rows,
    get_rejected_raw_rows,
    with_source_names,
    with_stored_names,
)
from tripmetrics.operators.periods import filter_by_pickup_date
from tripmetrics.schemas import (
    CLEAN_COLUMNS,
    CSV_LINES,
    LOAD_ID_COLUMN,
    MONTH_COLUMN,
    LINEAGE_COLUMNS,
    RECORD_COLUMNS,
    REJECTION_COLUMNS,
    REMOVED_TRIPS,
    WAREHOUSE_TRIPS,
    Table,
)
from tripmetrics.session import checkpoint
from tripmetrics.sources.csv_files import parse_lines, read_lines
from tripmetrics.sources.database import Database, publish_database_views, write_trips
from tripmetrics.sources.monthly_files import FILE_NAME, read_month
from tripmetrics.sources.store import Store
from tripmetrics.sources.warehouse import (
    CODE_COLUMNS,
    read_warehouse,
    with_numeric_codes,
)

FULL, INCREMENTAL, REPLACE, GROWING = MODES = (
    "full",
    "incremental",
    "replace",
    "growing",
)
DEFAULT_MONTH = "2024-01"

REJECTED_TRIPS = Table(
    "rejected_trips", RECORD_COLUMNS | REJECTION_COLUMNS, ("file_month", LOAD_ID_COLUMN)
)
REJECTED_WAREHOUSE_TRIPS = Table(
    "rejected_warehouse_trips",
    {**WAREHOUSE_TRIPS.columns, **REJECTION_COLUMNS},
    (LOAD_ID_COLUMN,),
)
REJECTED_CSV_LINES = Table(
    "rejected_csv_lines", {**CSV_LINES.columns, "reason": "string"}, (LOAD_ID_COLUMN,)
)


def load_month(
    store: Store,
    landing: str,
    mode: str = FULL,
    month: str = DEFAULT_MONTH,
    load_id: str | None = None,
) -> RunReport:
    """Run the main job: publish the views, clean one month's file, write its trips and log the run.

    Mode ``full`` overwrites all stored trips, and ``replace`` overwrites only that month's.
    Mode ``incremental`` appends without deduplicating. Mode ``growing`` appends only the rows not
    previously loaded from this file, so each row is stored as many times as it occurs in the file.
    Old trips are deleted last, once the journal records that the new ones are complete.
    """

    def load_fn(load: Load) -> Counts:
        publish_views(store)
        return store_month(load, landing, mode, month)

    return run_load(store, mode, load_fn, load_id, source=month)


def backfill_months(
    store: Store,
    landing: str,
    first_month: str,
    last_month: str,
    name: str = "backfill",
) -> dict[str, RunReport]:
    """Overwrite each month in a range from its file, stopping at the first failure.

    Months already finished by a backfill with this ``name`` are skipped and reported as such, so a rerun
    resumes the backfill. They are reloaded under a different name, or once a later load has superseded their trips.
    An invalid range raises ``ValueError``.
    """
    reports = {}
    for month in month_range(first_month, last_month):
        load_fn = partial(store_month, landing=landing, mode=REPLACE, month=month)
        reports[month] = run_load(store, "backfill", load_fn, f"{name}-{month}")
        if not reports[month].succeeded:
            break
    publish_views(store)
    return reports


def backfill_from_warehouse(
    store: Store,
    source: str,
    start_date: date,
    end_date: date,
    load_id: str | None = None,
) -> RunReport:
    """Append the warehouse table's trips for a date range. By default, the same range is loaded only once."""

    def load_fn(load: Load) -> Counts:
        df = with_numeric_codes(
            filter_by_pickup_date(
                read_warehouse(store.spark, source), start_date, end_date
            )
        )
        raw_codes = {name: F.col(f"{name}_text") for name in CODE_COLUMNS}
        rejected_df = get_rejected_rows(df, F.lit(True)).withColumns(raw_codes)
        return _write_and_count(
            load, clean_trips(df, F.lit(True)), REJECTED_WAREHOUSE_TRIPS, rejected_df
        )

    return run_load(
        store, "warehouse", load_fn, load_id or f"warehouse-{start_date}-{end_date}"
    )


def load_csv(store: Store, path: str, load_id: str | None = None) -> RunReport:
    """Append trips from the CSV files at ``path``, regardless of date, with their source file and line number.

    The raw text of malformed lines and of lines that fail a cleaning rule is quarantined.
    """
    return run_load(
        store,
        "csv",
        lambda load: _ingest_csv_lines(load, read_lines(store.spark, path)),
        load_id,
        path,
    )


def load_csv_lines(store: Store, lines: DataFrame, load_id: str) -> RunReport:
    """Like :func:`load_csv`, but for a DataFrame of lines with ``file_name`` and ``line_no`` columns."""
    return run_load(store, "csv", partial(_ingest_csv_lines, lines=lines), load_id)


def load_month_into_database(
    spark: SparkSession,
    database: Database,
    landing: str,
    mode: str = FULL,
    month: str = DEFAULT_MONTH,
) -> RunReport:
    """Run the main job against a relational database: a table with a key and audit timestamps, plus five views."""

    def job_fn() -> Counts:
        _validate_mode(mode, (FULL, INCREMENTAL))
        df = with_stored_names(read_month(spark, landing, month))
        source_count = df.count()
        publish_database_views(spark, database)
        loaded_count = write_trips(
            clean_trips(df, in_month(month)), database, replace=mode == FULL
        )
        return {
            "loaded_rows": loaded_count,
            "refused_rows": source_count - loaded_count,
        }

    return run_with_report(mode, job_fn)


def store_month(load: Load, landing: str, mode: str, month: str) -> Counts:
    """Read one month's file and write its trips under ``load``. Shared by the monthly jobs."""
    _validate_mode(mode, MODES)
    return load_raw_rows(
        load, read_month(load.store.spark, landing, month), mode, month
    )


def load_raw_rows(load: Load, raw_df: DataFrame, mode: str, month: str) -> Counts:
    """Like :func:`store_month`, but for a DataFrame. Non-incremental loads replace the file's quarantined rows."""
    df = with_stored_names(raw_df)
    file_name = FILE_NAME.format(month=month)
    trips = clean_trips(df, in_month(month))
    if mode == GROWING:
        trips = _exclude_loaded_trips(
            load,
            trips,
            (F.col(MONTH_COLUMN) == month) & (F.col("file_name") == file_name),
        )
    trips = trips.withColumns(
        {MONTH_COLUMN: F.lit(month), "file_name": F.lit(file_name)}
    )
    counts = _write_and_count(
        load,
        trips,
        REJECTED_TRIPS,
        with_source_names(get_rejected_rows(df, in_month(month))),
    )
    if mode == GROWING:
        already_loaded_count = raw_df.count() - counts["source_rows"]
        counts |= {
            name: counts[name] + already_loaded_count
            for name in ("source_rows", "extracted_rows")
        }
    if mode != INCREMENTAL:
        load.store.clear(
            REJECTED_TRIPS,
            lambda partition: partition["file_month"] == month
            and partition[LOAD_ID_COLUMN] != load.id,
        )
    if mode in (FULL, REPLACE):
        load.supersede(month if mode == REPLACE else None)
    return counts


def quarantine_raw(load: Load, raw_df: DataFrame) -> int:
    """Quarantine the rows from any monthly files that fail cleaning, and return their count."""
    return load.set_aside(REJECTED_TRIPS, get_rejected_raw_rows(raw_df))["rows"]


def _exclude_loaded_trips(
    load: Load, trips: DataFrame, is_from_file: Column
) -> DataFrame:
    """Exclude trips already loaded from the file, including duplicates since removed by a repair.

    The checkpoint pins the partition layout that ID assignment depends on.
    """
    stored_df = load.other_trips().filter(is_from_file)
    removed_df = load.store.read(REMOVED_TRIPS).filter(is_from_file)
    loaded_df = stored_df.select(*CLEAN_COLUMNS).union(
        removed_df.select(*CLEAN_COLUMNS)
    )
    return checkpoint(trips.exceptAll(loaded_df))


def _ingest_csv_lines(load: Load, lines: DataFrame) -> Counts:
    df = with_stored_names(parse_lines(lines))
    is_well_formed = F.col("well_formed")
    reason = F.when(is_well_formed, F.col("reason")).otherwise("malformed")
    rejected_df = get_rejected_rows(df, is_well_formed).withColumn("reason", reason)
    rejected_counts = load.set_aside(
        REJECTED_CSV_LINES, rejected_df, malformed=_count_reason("malformed")
    )
    loaded_count = load.add(clean_trips(df, is_well_formed, keep=LINEAGE_COLUMNS))
    return {
        "read_lines": rejected_counts["rows"] + loaded_count,
        "malformed_lines": rejected_counts["malformed"],
        "dropped_lines": rejected_counts["rows"] - rejected_counts["malformed"],
        "loaded_rows": loaded_count,
    }


def _write_and_count(
    load: Load, trips: DataFrame, quarantine_table: Table, rejected_df: DataFrame
) -> Counts:
    rejected_counts = load.set_aside(
        quarantine_table, rejected_df, incomplete=_count_reason("required")
    )
    loaded_count = load.add(trips)
    return {
        "source_rows": loaded_count + rejected_counts["rows"],
        "extracted_rows": loaded_count + rejected_counts["incomplete"],
        "loaded_rows": loaded_count,
    }


def _count_reason(reason: str) -> Column:
    return F.count_if(F.col("reason") == reason)


def _validate_mode(mode: str, allowed: tuple[str, ...]) -> None:
    if mode not in allowed:
        raise ValueError(f"the mode must be one of {', '.join(allowed)}, not {mode!r}")
