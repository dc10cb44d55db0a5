"""Full backup and restore of a store. Backups do not include streaming checkpoints."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.jobs import loads, refresh, setup
from tripmetrics.jobs.journal import LOAD_JOURNAL, Journal, generate_load_id
from tripmetrics.operators.views import VIEWS
from tripmetrics.schemas import REMOVED_TRIPS, Table, to_ddl
from tripmetrics.session import run_concurrently
from tripmetrics.sources.dataset import table_path
from tripmetrics.sources.store import Store
from tripmetrics.streaming import feed, landing, live_tables

# All tables that a job may write to a store.
STORE_TABLES = (
    *setup.CORE_TABLES,
    *(
        setup.REJECTED_ZONES,
        setup.REJECTED_IMPORTS,
        setup.ZONE_VERSIONS,
        LOAD_JOURNAL,
        REMOVED_TRIPS,
    ),
    *(loads.REJECTED_TRIPS, loads.REJECTED_WAREHOUSE_TRIPS, loads.REJECTED_CSV_LINES),
    *(
        refresh.HOURLY_TOTALS,
        refresh.ROUTE_TOTALS,
        refresh.LAST_REFRESH,
        refresh.ROUTE_SKETCHES,
    ),
    *(landing.LANDED_FILES, feed.FARE_ALERTS, feed.DISTINCT_RECORDS),
    *(
        live_tables.LIVE_HOURLY_TRENDS,
        live_tables.LIVE_DAILY_ZONE_METRICS,
        live_tables.LIVE_HOUR_TOTALS,
    ),
    *(live_tables.LIVE_ROLLING_KPIS, live_tables.LIVE_FEED_QUALITY),
)

# Written last. Records each table's row count and checksum, and each view's definition.
_MANIFEST = Table(
    "manifest",
    {"name": "string", "rows": "bigint", "checksum": "bigint", "definition": "string"},
)


def create_backup(store: Store, destination: str) -> str:
    """Write a compressed backup of all tables and views to a new directory in ``destination``; return its path."""
    Journal(store)
    backup_path = f"{destination}/{generate_load_id('backup')}"
    tables = {table: store.read(table) for table in STORE_TABLES if store.has(table)}

    def copy_table(table: Table) -> None:
        df = tables[table]
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.partitioned_by, *table.sorted_by)
        df.write.parquet(table_path(backup_path, table), compression="zstd")

    run_concurrently(store.spark, [partial(copy_table, table) for table in tables])
    definitions = F.create_map(
        *(F.lit(text) for view in VIEWS.items() for text in view)
    )
    views_df = store.spark.tvf.explode(definitions).toDF("name", "definition")
    manifest_df = _compute_table_checksums(tables).unionByName(
        views_df, allowMissingColumns=True
    )
    manifest_df.repartition(1).write.parquet(table_path(backup_path, _MANIFEST))
    return backup_path


def restore(store: Store, backup_path: str) -> dict[str, int]:
    """Overwrite every table in ``store`` from a backup, publish the views, and return the row count per table.

    A backup that does not match its manifest is rejected before the store is modified. If a restore is
    interrupted, run it again.
    """

    def read_backup_table(table: Table) -> DataFrame:
        return store.spark.read.schema(to_ddl(table.stored_columns)).parquet(
            table_path(backup_path, table)
        )

    try:
        manifest = read_backup_table(_MANIFEST).collect()
        expected = {
            entry.name: (entry.rows, entry.checksum)
            for entry in manifest
            if not entry.definition
        }
        tables = {
            table: read_backup_table(table)
            for table in STORE_TABLES
            if table.name in expected
        }
    except AnalysisException as error:
        raise ValueError(f"the backup {backup_path} is incomplete: {error}") from error
    if (
        not tables
        or {
            name: (row_count, checksum)
            for name, row_count, checksum in _compute_table_checksums(tables).collect()
        }
        != expected
    ):
        raise ValueError(
            f"the backup {backup_path} is incomplete: its tables are not those of its manifest"
        )

    tables_to_truncate = {
        table: store.one_row(table).limit(0)
        for table in STORE_TABLES
        if table not in tables and store.has(table)
    }
    run_concurrently(
        store.spark,
        [
            partial(store.replace, table, df)
            for table, df in (tables | tables_to_truncate).items()
        ],
    )
    setup.publish_views(
        store, {entry.name: entry.definition for entry in manifest if entry.definition}
    )
    return {name: row_count for name, (row_count, _) in expected.items()}


def _compute_table_checksums(tables: Mapping[Table, DataFrame]) -> DataFrame:
    agg_exprs = F.count("*").alias("rows"), F.bit_xor(F.xxhash64("*")).alias("checksum")
    checksum_dfs = [
        df.agg(F.lit(table.name).alias("name"), *agg_exprs)
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, checksum_dfs)
