"""The nightly pipeline, from loading a monthly file to refreshing the dashboard summaries."""

from pyspark.sql import functions as F

from tripmetrics.jobs.journal import Load, run_load
from tripmetrics.jobs.loads import INCREMENTAL, store_month
from tripmetrics.jobs.logs import Counts, RunReport, log_quality
from tripmetrics.jobs.refresh import refresh_summaries
from tripmetrics.jobs.setup import publish_views
from tripmetrics.operators.periods import distinct_periods
from tripmetrics.schemas import LOAD_ID_COLUMN, MONTH_COLUMN, TRIPS
from tripmetrics.sources.store import Store


def nightly_run(
    store: Store,
    landing: str,
    month: str,
    mode: str = INCREMENTAL,
    load_id: str | None = None,
) -> RunReport:
    """Publish views, load a month, refresh summaries, run quality checks on dates with new trips, and log the run.

    The load is marked finished only after all of these steps, so a retry completes the run without duplicating
    trips or quality entries. Use mode ``growing`` for a file that is appended to between runs.
    """

    def load_fn(load: Load) -> Counts:
        publish_views(store)
        counts = store_month(load, landing, mode, month)
        refreshed_months = refresh_summaries(store)

        trips = store.read(TRIPS).filter(F.col(MONTH_COLUMN) == month)
        pickup_date = F.to_date("pickup_datetime")
        loaded_dates = distinct_periods(
            trips.filter(F.col(LOAD_ID_COLUMN) == load.id), pickup_date
        )
        checked_count = log_quality(
            store, TRIPS.name, trips.filter(pickup_date.isin(loaded_dates)), load.id
        )
        return counts | {
            "refreshed_months": len(refreshed_months),
            "checked_dates": checked_count,
        }

    return run_load(store, mode, load_fn, load_id, source=month)
