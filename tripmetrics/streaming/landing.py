"""Ingest monthly files as they land, each with its own column names and types.

A stream has a fixed schema, but the source files are subject to schema drift. The stream therefore carries only
the names of new files, and each month's files are then read as in any other load. The ``landed_files`` table
records every outcome. That table, rather than the stream's checkpoint, is the source of truth for what has been
loaded, so losing the checkpoint neither skips nor reloads a file.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.jobs.journal import (
    FINISHED,
    LOAD_JOURNAL,
    Load,
    generate_load_id,
    run_load,
)
from tripmetrics.jobs.loads import INCREMENTAL, load_raw_rows
from tripmetrics.jobs.logs import Counts, RunReport, log_run
from tripmetrics.jobs.refresh import refresh_summaries
from tripmetrics.operators.periods import distinct_periods
from tripmetrics.operators.runs import FAILED, SUCCESS
from tripmetrics.schemas import LOAD_ID_COLUMN, TIMESTAMP, Table
from tripmetrics.session import checkpoint
from tripmetrics.sources.monthly_files import list_files, read_files, watch_files
from tripmetrics.sources.store import Store
from tripmetrics.streaming.batches import process_available

LANDED_FILES = Table(
    "landed_files",
    {
        **dict.fromkeys(
            ("file_month", "file_name", "version", "status", "error_message"), "string"
        ),
        "created_at": TIMESTAMP,
    },
    partitioned_by=(LOAD_ID_COLUMN,),
)


def load_landed_files(store: Store, landing: str) -> None:
    """Clean and store the monthly files that have landed since the last call, and refresh the summaries.

    A file that is not Parquet, lacks a required field or has an invalid month in its name is logged as failed
    without blocking the stream. It is retried on every call, so a corrected file can reuse the same name. A file
    that is reissued after it was loaded must be reloaded in ``replace`` mode.
    """
    latest_status = (
        store.read(LANDED_FILES)
        .groupBy("file_month")
        .agg(F.max_by("status", "created_at").alias("status"))
    )
    for month in distinct_periods(
        latest_status.filter(F.col("status") == FAILED), "file_month"
    ):
        if (files := list_files(store.spark, landing, month)) is not None:
            _load_new_files(store, landing, files)
    file_stream = watch_files(store.spark, landing)
    process_available(
        file_stream,
        store,
        LANDED_FILES.name,
        lambda files, _: _load_new_files(store, landing, files),
    )


def _load_new_files(store: Store, landing: str, files: DataFrame) -> None:
    finished_loads = store.read(LOAD_JOURNAL).filter(F.col("state") == FINISHED)
    new_files = checkpoint(
        files.join(
            store.read(LANDED_FILES).join(finished_loads, LOAD_ID_COLUMN, "left_semi"),
            "file_name",
            "left_anti",
        )
    )
    for month, file_names in sorted(
        new_files.groupBy("file_month").agg(F.collect_list("file_name")).collect()
    ):
        file_entries = new_files.filter(F.col("file_month") == month).withColumn(
            "created_at", timestamp_ntz_literal(datetime.now())
        )
        try:
            raw = read_files(
                store.spark, month, *(f"{landing}/{name}" for name in file_names)
            )
        except ValueError as error:
            _log_rejected_files(store, file_entries, RunReport.of_error(error))
        else:
            _load_month(store, file_entries, raw, month)


def _load_month(
    store: Store, file_entries: DataFrame, raw: DataFrame, month: str
) -> None:
    def load_and_refresh(load: Load) -> Counts:
        counts = load_raw_rows(load, raw, INCREMENTAL, month)
        load.set_aside(
            LANDED_FILES,
            file_entries.withColumns(
                {"status": F.lit(SUCCESS), "error_message": F.lit(None)}
            ),
        )
        return counts | {"refreshed_months": len(refresh_summaries(store))}

    run_load(
        store, "stream", load_and_refresh, None, source=f"landed {month}"
    ).raise_on_failure()


def _log_rejected_files(
    store: Store, file_entries: DataFrame, report: RunReport
) -> None:
    """Log the failure once per file version."""
    unlogged_entries = file_entries.join(
        store.read(LANDED_FILES), ["file_name", "version"], "left_anti"
    )
    failure_columns = {
        "status": F.lit(FAILED),
        "error_message": F.lit(report.error),
        LOAD_ID_COLUMN: F.lit(generate_load_id("refused")),
    }
    if store.append(LANDED_FILES, unlogged_entries.withColumns(failure_columns)):
        log_run(store, "stream", report, datetime.now())
