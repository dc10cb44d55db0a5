"""Jobs that initialise a store: create tables, load lookups, publish views and import historical trips."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.jobs.journal import Load
from tripmetrics.jobs.logs import Counts
from tripmetrics.jobs.refresh import refresh_summaries
from tripmetrics.operators.imports import validate_import
from tripmetrics.operators.summaries import SUMMARIES
from tripmetrics.operators.views import VIEWS, publish_view
from tripmetrics.operators.zone_feed import upsert_zones, with_rejection_reason
from tripmetrics.schemas import (
    LOAD_ID_COLUMN,
    PAYMENT_TYPES,
    QUALITY_LOGS,
    RUN_LOGS,
    TIMESTAMP,
    TRIPS,
    ZONE_FEED,
    ZONES,
    Table,
)
from tripmetrics.session import checkpoint, run_concurrently
from tripmetrics.sources.store import Store

CORE_TABLES = (TRIPS, ZONES, PAYMENT_TYPES, RUN_LOGS, QUALITY_LOGS, *SUMMARIES)

# Payment codes seeded into every store.
STANDARD_PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

REJECTED_ZONES = Table("rejected_zone_lines", {**ZONE_FEED.columns, "reason": "string"})
REJECTED_IMPORTS = Table(
    "rejected_imports", {**TRIPS.columns, "reason": "string"}, (LOAD_ID_COLUMN,)
)

# A full snapshot of the zone lookup after each load that changed it.
ZONE_VERSIONS = Table(
    "zone_versions", {**ZONES.columns, "action": "string", "loaded_at": TIMESTAMP}
)


def create_tables(store: Store) -> int:
    """Create missing core tables, insert missing standard payment codes and return the number of codes inserted.

    Existing tables and rows are left unchanged, even if a standard code has a different name.
    """
    table_names = [store.create(table) for table in CORE_TABLES]
    if missing_tables := [
        name for name in table_names if not store.spark.catalog.tableExists(name)
    ]:
        raise RuntimeError(
            f"the tables {', '.join(missing_tables)} could not be created"
        )

    payment_type_map = F.create_map(
        *(F.lit(value) for entry in STANDARD_PAYMENT_TYPES.items() for value in entry)
    )
    standard_types_df = store.spark.tvf.explode(payment_type_map).toDF(
        "payment_type_id", "payment_type_name"
    )
    missing_types_df = standard_types_df.join(
        store.read(PAYMENT_TYPES), "payment_type_id", "left_anti"
    )
    if missing_types_df.isEmpty():
        return 0
    return store.append(
        PAYMENT_TYPES,
        missing_types_df.withColumn(
            "created_at", timestamp_ntz_literal(datetime.now())
        ),
    )


def load_zones(store: Store, feed_df: DataFrame) -> DataFrame:
    """Upsert a zone feed and return the lookup with the ``action`` taken for each id.

    Rejected rows are appended to ``rejected_zone_lines``. The load is idempotent.
    Spark truncates the lookup before overwriting it, so the new version is written to ``zone_versions`` first.
    If the overwrite fails, the next load recovers from that snapshot.
    """
    rejected_df = (
        with_rejection_reason(feed_df)
        .filter(F.isnotnull("reason"))
        .select(*REJECTED_ZONES.columns)
    )
    store.append(REJECTED_ZONES, rejected_df.subtract(store.read(REJECTED_ZONES)))

    now = datetime.now()
    was_empty = store.read(ZONES).isEmpty()
    zones_df = checkpoint(
        upsert_zones(
            _latest_zone_version(store) if was_empty else store.read(ZONES),
            feed_df,
            now,
        )
    )
    row_count, distinct_id_count, changed_count = zones_df.agg(
        F.count("*"),
        F.count_distinct("location_id"),
        F.count_if(F.col("action") != "unchanged"),
    ).first()
    if row_count != distinct_id_count:
        raise RuntimeError(
            f"the zone lookup would have {row_count} rows for {distinct_id_count} ids"
        )
    if changed_count:
        store.append(
            ZONE_VERSIONS, zones_df.withColumn("loaded_at", timestamp_ntz_literal(now))
        )
    if changed_count or was_empty:
        store.replace(ZONES, zones_df)
    return zones_df


def apply_zone_changes(store: Store, feed_df: DataFrame) -> DataFrame:
    """Run :func:`load_zones`, then propagate the new names to all months of the summaries that use them."""
    zones_df = load_zones(store, feed_df)
    refresh_summaries(store)
    return zones_df


def import_trips(
    store: Store,
    trips_df: DataFrame,
    load_id: str | None = None,
    source: str | None = None,
) -> Counts:
    """Import trips from another system as is, and return the loaded and rejected row counts.

    Trips are not cleaned and keep their timestamps and ids. A trip that lacks a required column, or shares its id
    with an existing or another incoming trip, goes to ``rejected_imports``, so repeating an import adds no trips.
    Reusing a ``load_id`` or ``source``, such as a path, restarts that import. Each task writes one file per month
    in its partition, so range-partition a large, unsorted history by pickup time first.
    """

    def validate_and_write(load: Load) -> Counts:
        input_columns = {name.lower() for name in trips_df.columns}
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in TRIPS.columns.items()
            if name not in input_columns
        }
        valid_df, rejected_df = validate_import(
            trips_df.withColumns(missing_columns).select(*TRIPS.columns),
            load.other_trips(),
        )
        rejected_count = (
            0
            if rejected_df is None
            else load.set_aside(REJECTED_IMPORTS, rejected_df)["rows"]
        )
        return {"loaded_rows": load.write(valid_df), "refused_rows": rejected_count}

    return Load(store, load_id, source).run(validate_and_write)


def publish_views(store: Store, views: Mapping[str, str] = VIEWS) -> None:
    """Create or replace the five dashboard views in the store's database."""
    publish = partial(
        publish_view,
        store.spark,
        trips_table=store.create(TRIPS),
        database=store.database,
    )
    run_concurrently(
        store.spark,
        [partial(publish, name, definition) for name, definition in views.items()],
    )


def _latest_zone_version(store: Store) -> DataFrame:
    versions_df = store.read(ZONE_VERSIONS)
    return versions_df.filter(
        F.col("loaded_at") == versions_df.agg(F.max("loaded_at")).scalar()
    )
