"""Load taxi trips into a store, maintain it and query it. The exit code is 0 on success."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.jobs import backup, loads, repairs, setup
from tripmetrics.jobs.compaction import ROWS_PER_FILE, compact_trips
from tripmetrics.jobs.export import export_dashboards
from tripmetrics.jobs.logs import RunReport
from tripmetrics.jobs.nightly import nightly_run
from tripmetrics.jobs.refresh import refresh_summaries
from tripmetrics.operators.dashboards import DashboardFilters
from tripmetrics.plans.catalog import QUERIES
from tripmetrics.session import build_session
from tripmetrics.sources.database import Database
from tripmetrics.sources.monthly_files import read_month
from tripmetrics.sources.store import Store
from tripmetrics.streaming.catalog import STREAMS, run_file_stream
from tripmetrics.streaming.landing import load_landed_files

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[Options], RunReport | DataFrame | str]

_OPTIONS = {
    "store": {"help": "the store's root folder"},
    "landing": {"help": "the folder of the monthly files"},
    "path": {"help": "the file, folder or pattern to read"},
    "destination": {"help": "the folder under which backups are kept"},
    "source": {"help": "a catalog table or a Parquet path"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the names that the command list shows",
    },
    "live_table": {"choices": STREAMS},
    "statement": {"help": "Spark SQL over the store's core tables and views"},
    "month": {"help": "yyyy-MM"},
    "months": {"nargs": "+", "help": "yyyy-MM"},
    "first_month": {"help": "yyyy-MM"},
    "last_month": {"help": "yyyy-MM"},
    "first_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "last_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "--mode": {
        "choices": loads.MODES,
        "default": loads.FULL,
        "help": "default: %(default)s",
    },
    "--month": {"default": loads.DEFAULT_MONTH, "help": "default: %(default)s"},
    "--load-id": {"help": "names the load; giving the same name again restarts it"},
    "--backfill-name": {
        "default": "backfill",
        "help": "giving the same name again resumes the backfill",
    },
    "--files-per-batch": {"type": int, "help": "default: all that are new"},
    "--months": {"nargs": "+", "help": "yyyy-MM; default: all"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "default: %(default)s",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "also rewrite the months that have not changed",
    },
    "--table": {"default": Database.table},
    "--batch-size": {"type": int, "default": Database.batch_size},
    "--connections": {"type": int, "default": Database.connections},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the moment to look back from; default: now",
    },
    "--first-day": {"type": date.fromisoformat, "help": "dashboard filter"},
    "--last-day": {"type": date.fromisoformat, "help": "dashboard filter"},
    "--payment-types": {"type": int, "nargs": "+", "help": "dashboard filter"},
    "--borough": {"help": "dashboard filter"},
    "--zone": {"help": "dashboard filter"},
    "--from-totals": {
        "action": "store_true",
        "help": "read the last refresh's hourly totals instead of the trips",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
_FILTER_OPTIONS = (
    "--first-day",
    "--last-day",
    "--payment-types",
    "--borough",
    "--zone",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Jobs print a JSON report; queries show or write their rows."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmetrics").setLevel(options.log_level)
    try:
        result = options.command(options)
    except ValueError as error:
        parser.error(str(error))
    except Exception as error:
        log.exception("The command failed")
        result = RunReport.of_error(error)
    if isinstance(result, RunReport):
        print(
            json.dumps(
                {"succeeded": result.succeeded, **result.counts, "error": result.error}
            )
        )
        return 0 if result.succeeded else 1
    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmetrics", description=__doc__)
    parser.add_argument(
        "--database",
        help="the store's name in the catalog; default: one made from its root",
    )
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *options: str, **defaults) -> None:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            command_parser.add_argument(option, **_OPTIONS[option])
        command_parser.set_defaults(command=command, **defaults)

    add_command("setup", _setup, "store")
    add_command("zones", _zones, "store", "path")
    add_command("import", _import, "store", "path", "--load-id")
    add_command("load", _load, "store", "landing", "--mode", "--month", "--load-id")
    add_command(
        "nightly",
        _nightly,
        "store",
        "landing",
        "month",
        "--mode",
        "--load-id",
        mode=loads.INCREMENTAL,
    )
    add_command("watch", _watch, "store", "landing")
    add_command("follow", _follow, "store", "path", "live_table", "--files-per-batch")
    add_command(
        "backfill",
        _backfill,
        "store",
        "landing",
        "first_month",
        "last_month",
        "--backfill-name",
    )
    add_command(
        "warehouse", _warehouse, "store", "source", "first_day", "last_day", "--load-id"
    )
    add_command("csv", _csv, "store", "path", "--load-id")
    add_command(
        "jdbc",
        _jdbc,
        "landing",
        "--mode",
        "--month",
        "--table",
        "--batch-size",
        "--connections",
    )
    add_command("merge", _merge, "store", "landing", "months")
    add_command("dedupe", _dedupe, "store", "--months")
    add_command("refresh", _refresh, "store", "--rebuild")
    add_command("compact", _compact, "store", "--rows-per-file", "--months")
    add_command("backup", _backup, "store", "destination")
    add_command("restore", _restore, "store", "path")
    add_command("export", _export, "store", "--batch-size", "--connections")
    add_command("list", _list)
    add_command(
        "query",
        _query,
        "store",
        "name",
        "--as-of",
        *_FILTER_OPTIONS,
        "--from-totals",
        "--output",
    )
    add_command("sql", _sql, "store", "statement", "--output")
    return parser


def _open_store(options: Options) -> Store:
    store = Store(build_session(), options.store, options.database)
    setup.create_tables(store)
    return store


def _setup(options: Options) -> RunReport:
    """Create missing tables, seed missing payment types and publish the views."""
    setup.publish_views(_open_store(options))
    return RunReport()


def _zones(options: Options) -> RunReport:
    """Upsert zones from Parquet into the lookup table and propagate their names to the summary tables."""
    store = _open_store(options)
    zones_df = setup.apply_zone_changes(store, store.spark.read.parquet(options.path))
    return RunReport(dict(zones_df.groupBy("action").agg(F.count("*")).collect()))


def _import(options: Options) -> RunReport:
    """Import another system's trips from Parquet, preserving their IDs."""
    store = _open_store(options)
    trips_df = store.spark.read.parquet(options.path)
    return RunReport(setup.import_trips(store, trips_df, options.load_id, options.path))


def _load(options: Options) -> RunReport:
    """Clean and load one monthly file, then publish the views."""
    return loads.load_month(
        _open_store(options),
        options.landing,
        options.mode,
        options.month,
        options.load_id,
    )


def _nightly(options: Options) -> RunReport:
    """Load a month, refresh the summary tables and views, and run data quality checks."""
    return nightly_run(
        _open_store(options),
        options.landing,
        options.month,
        options.mode,
        options.load_id,
    )


def _watch(options: Options) -> RunReport:
    """Load monthly files added since the last run and refresh the summary tables."""
    load_landed_files(_open_store(options), options.landing)
    return RunReport()


def _follow(options: Options) -> RunReport:
    """Update a live table from new Parquet files in a directory."""
    run_file_stream(
        _open_store(options), options.path, options.live_table, options.files_per_batch
    )
    return RunReport()


def _backfill(options: Options) -> RunReport:
    """Backfill a range of months."""
    reports = loads.backfill_months(
        _open_store(options),
        options.landing,
        options.first_month,
        options.last_month,
        options.backfill_name,
    )
    loaded_rows_by_month = {
        month: report.counts["loaded_rows"]
        for month, report in reports.items()
        if report.succeeded
    }
    skipped_count = sum(
        report.counts.get("skipped_loads", 0) for report in reports.values()
    )
    return RunReport(
        loaded_rows_by_month | {"skipped_months": skipped_count},
        reports[max(reports)].error,
    )


def _warehouse(options: Options) -> RunReport:
    """Load a date range from the warehouse table."""
    date_range = (options.first_day, options.last_day)
    return loads.backfill_from_warehouse(
        _open_store(options), options.source, *date_range, options.load_id
    )


def _csv(options: Options) -> RunReport:
    """Load CSV files and quarantine malformed lines."""
    return loads.load_csv(_open_store(options), options.path, options.load_id)


def _jdbc(options: Options) -> RunReport:
    """Load a month into the database configured by TRIPS_DB_URL, TRIPS_DB_USER and TRIPS_DB_PASSWORD."""
    database = Database.from_environment(
        table=options.table,
        batch_size=options.batch_size,
        connections=options.connections,
    )
    return loads.load_month_into_database(
        build_session(), database, options.landing, options.mode, options.month
    )


def _merge(options: Options) -> RunReport:
    """Upsert monthly files into the trips table: update existing rides and insert new ones."""
    store = _open_store(options)
    monthly_dfs = [
        read_month(store.spark, options.landing, month) for month in options.months
    ]
    return repairs.merge_resent_trips(store, reduce(DataFrame.unionByName, monthly_dfs))


def _dedupe(options: Options) -> RunReport:
    """Remove duplicate trips that were reloaded under new IDs."""
    return repairs.remove_repeated_trips(_open_store(options), options.months)


def _refresh(options: Options) -> RunReport:
    """Refresh the summary tables."""
    return RunReport(
        {
            "refreshed_months": len(
                refresh_summaries(_open_store(options), options.rebuild)
            )
        }
    )


def _compact(options: Options) -> str:
    """Compact each month's small files and show the file counts before and after."""
    return json.dumps(
        compact_trips(_open_store(options), options.rows_per_file, options.months)
    )


def _backup(options: Options) -> str:
    """Back up the entire store to a new, dated directory and show its path."""
    return backup.create_backup(_open_store(options), options.destination)


def _restore(options: Options) -> RunReport:
    """Restore every table in the store from a backup."""
    return RunReport(
        backup.restore(
            Store(build_session(), options.store, options.database), options.path
        )
    )


def _export(options: Options) -> RunReport:
    """Export the summary tables, lookup tables and views to the database configured by the TRIPS_DB_* variables."""
    database = Database.from_environment(
        batch_size=options.batch_size, connections=options.connections
    )
    return export_dashboards(_open_store(options), database)


def _list(_: Options) -> str:
    """List the named queries and their descriptions."""
    return "\n".join(f"{name:32}{query.__doc__}" for name, query in QUERIES.items())


def _query(options: Options) -> DataFrame:
    """Run a named query on a store, or on any directory of <table>.parquet files."""
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    filters = DashboardFilters(
        **{
            field.name: getattr(options, field.name)
            for field in fields(DashboardFilters)
        }
    )
    if filters != DashboardFilters() and "selection" not in query_params:
        raise ValueError(
            f"{options.name} is not a dashboard dataset and takes no filters"
        )
    if options.as_of and "as_of" not in query_params:
        raise ValueError(f"{options.name} does not depend on --as-of")
    if options.from_totals and "from_totals" not in query_params:
        raise ValueError(
            f"{options.name} needs more of the trips than their hourly totals"
        )
    now = (
        datetime.now().replace(minute=0, second=0, microsecond=0)
        if options.from_totals
        else datetime.now()
    )
    query_kwargs = {
        "as_of": options.as_of or now,
        "selection": filters,
        "from_totals": options.from_totals,
    }
    return query(
        build_session(),
        options.store,
        **{name: query_kwargs[name] for name in query_kwargs.keys() & query_params},
    )


def _sql(options: Options) -> DataFrame:
    """Run a SQL query on a store."""
    store = _open_store(options)
    setup.publish_views(store)
    store.spark.catalog.setCurrentDatabase(store.database)
    return store.spark.sql(options.statement)
