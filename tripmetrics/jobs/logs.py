"""Run logging and data quality logging."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.operators.quality import daily_quality_status
from tripmetrics.operators.runs import FAILED, SUCCESS
from tripmetrics.schemas import QUALITY_LOGS, RUN_LOGS, Table
from tripmetrics.sources.store import Store

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class RunReport:
    """The result of a run: row ``counts`` on success, or an ``error`` on failure."""

    counts: Counts = field(default_factory=dict)
    error: str | None = None

    @classmethod
    def of_error(cls, error: Exception) -> "RunReport":
        """Create a report for a run that failed with ``error``."""
        return cls(error=f"{type(error).__name__}: {error}")

    @property
    def succeeded(self) -> bool:
        """Whether the run completed without an error."""
        return self.error is None

    def raise_on_failure(self) -> "RunReport":
        """Raise ``RuntimeError`` if the run failed; otherwise return this report."""
        if not self.succeeded:
            raise RuntimeError(self.error)
        return self


def run_with_report(run_mode: str, job_fn: Callable[[], Counts]) -> RunReport:
    """Run ``job_fn`` and return a report, capturing any exception instead of raising it."""
    try:
        counts = job_fn()
    except Exception as error:
        log.exception("The %s run failed", run_mode)
        return RunReport.of_error(error)
    log.info("The %s run succeeded: %s", run_mode, counts)
    return RunReport(counts)


def run_with_logging(
    store: Store, run_mode: str, job_fn: Callable[[], Counts]
) -> RunReport:
    """Call :func:`run_with_report` and append one entry to the store's run log, on success or failure."""
    started_at = datetime.now()
    timer_start = time.monotonic()
    report = run_with_report(run_mode, job_fn)
    log_run(store, run_mode, report, started_at, round(time.monotonic() - timer_start))
    return report


def log_run(
    store: Store,
    run_mode: str,
    report: RunReport,
    started_at: datetime,
    duration_seconds: int = 0,
) -> None:
    """Append an entry to the run log."""
    store.append_row(
        RUN_LOGS,
        log_id=_next_log_id(store, RUN_LOGS),
        execution_date=timestamp_ntz_literal(started_at),
        run_mode=run_mode,
        records_loaded=report.counts.get("loaded_rows", 0),
        execution_time_seconds=duration_seconds,
        status=SUCCESS if report.succeeded else FAILED,
        error_message=report.error,
        created_at=timestamp_ntz_literal(datetime.now()),
    )


def log_quality(
    store: Store, table_name: str, trips: DataFrame, run_id: str | None = None
) -> int:
    """Write a status for each pickup date in ``trips`` to the quality log, and return the number of entries.

    Entries from an earlier attempt with the same ``run_id`` are overwritten.
    """
    run_id = run_id or f"check-{uuid.uuid4().hex}"
    entries_df = daily_quality_status(trips).withColumns(
        {
            "log_id": F.monotonically_increasing_id()
            + _next_log_id(store, QUALITY_LOGS),
            "table_name": F.lit(table_name),
            "run_id": F.lit(run_id),
            "created_at": timestamp_ntz_literal(datetime.now()),
        }
    )
    return store.replace(QUALITY_LOGS, entries_df, {"run_id": run_id})["rows"]


def _next_log_id(store: Store, table: Table) -> int:
    return (store.read(table).agg(F.max("log_id")).first()[0] or 0) + 1
