"""Idempotent trip writes that let a load be interrupted and restarted at any point.

Each load writes its own partition within each pickup month. A restart overwrites that partition, discarding
the interrupted attempt's output without touching other loads' files. The load journal tracks which loads
have started and finished, so interrupted loads can be retried and finished ones skipped.
Every job records the partitions it is about to write in the journal, so a refresh only needs to scan those.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripmetrics.functions.times import month_label, timestamp_ntz_literal
from tripmetrics.jobs.logs import Counts, RunReport, run_with_logging
from tripmetrics.schemas import (
    LOAD_ID_COLUMN,
    METER_COLUMNS,
    MONTH_COLUMN,
    LINEAGE_COLUMNS,
    TIMESTAMP,
    TRIPS,
    Table,
)
from tripmetrics.sources.store import Partition, Store

log = logging.getLogger(__name__)

# WRITTEN: the new trips are complete, so superseded trips can be deleted. REPAIRED: a repair rewrites a partition.
STARTED = "STARTED"
WRITTEN = "WRITTEN"
FINISHED = "FINISHED"
REPAIRED = "REPAIRED"

# The source value for a load that only compacts one month's trips into fewer files.
COMPACTION = "compaction"

_ALL_MONTHS = {"first_month": "0000-00", "last_month": "9999-99"}

# Depending on its state, an entry's month range covers the months that the load supersedes, wrote or repaired.
LOAD_JOURNAL = Table(
    "load_journal",
    {
        "entry_no": "bigint",
        **dict.fromkeys((LOAD_ID_COLUMN, "source", "state", *_ALL_MONTHS), "string"),
        "highest_trip_id": "bigint",
        "created_at": TIMESTAMP,
    },
)


def place() -> Column:
    """Return a stored trip's partition key, formatted as ``<month>/<load id>``."""
    return F.concat_ws("/", MONTH_COLUMN, LOAD_ID_COLUMN)


def place_of(partition: Partition) -> str:
    """Return a partition's key in the same format as :func:`place`."""
    return f"{partition[MONTH_COLUMN]}/{partition[LOAD_ID_COLUMN]}"


class Journal:
    """A job's snapshot of the load journal. Opening it recovers interrupted compactions, so no job reads duplicates.

    ``latest`` holds the latest entry for ``load_id`` and each unfinished load; finished loads are only aggregated.
    """

    def __init__(self, store: Store, load_id: str | None = None):
        self.store = store
        entry_no = F.zeroifnull("entry_no")
        loads_df = (
            store.read(LOAD_JOURNAL)
            .groupBy(LOAD_ID_COLUMN)
            .agg(
                F.max(entry_no).alias("entry_no"),
                F.max("highest_trip_id").alias("highest_trip_id"),
                F.max_by(
                    F.struct("*"),
                    F.when(
                        F.col("state") != REPAIRED, F.struct(entry_no, "created_at")
                    ),
                ).alias("last"),
            )
        )
        should_collect = (F.col("last.state") != FINISHED) | (
            F.col(LOAD_ID_COLUMN) == F.lit(load_id)
        )
        self.last_entry, self.highest_trip_id, entries = loads_df.agg(
            F.zeroifnull(F.max("entry_no")),
            F.max("highest_trip_id"),
            F.collect_list(F.when(should_collect, F.col("last"))),
        ).first()
        self.latest: dict[str, Row] = {
            entry[LOAD_ID_COLUMN]: entry for entry in entries
        }
        for entry in entries:
            if entry.source == COMPACTION and entry.state != FINISHED:
                self.settle_compaction(
                    entry[LOAD_ID_COLUMN],
                    entry.first_month,
                    is_complete=entry.state == WRITTEN,
                )
                del self.latest[entry[LOAD_ID_COLUMN]]

    @property
    def unfinished(self) -> set[str]:
        """The IDs of loads that started but did not finish."""
        return {
            load_id for load_id, entry in self.latest.items() if entry.state != FINISHED
        }

    def record(self, load_id: str, state: str, **details: object) -> None:
        """Append an entry to the journal."""
        self.last_entry += 1
        audit_fields = {
            "entry_no": self.last_entry,
            "created_at": timestamp_ntz_literal(datetime.now()),
        }
        self.store.append_row(
            LOAD_JOURNAL, load_id=load_id, state=state, **audit_fields, **details
        )

    def record_repairs(self, partition_keys: Collection[str]) -> None:
        """Record that the given partitions are about to be rewritten."""
        self.last_entry += 1
        month, load_id = (F.substring_index("col", "/", index) for index in (1, -1))
        values = dict.fromkeys(LOAD_JOURNAL.columns, F.lit(None)) | dict.fromkeys(
            _ALL_MONTHS, month
        )
        values |= {
            "entry_no": F.lit(self.last_entry),
            LOAD_ID_COLUMN: load_id,
            "state": F.lit(REPAIRED),
        }
        entries_df = self.store.spark.tvf.explode(
            F.lit(sorted(partition_keys))
        ).withColumns(values)
        self.store.append(
            LOAD_JOURNAL,
            entries_df.withColumn("created_at", timestamp_ntz_literal(datetime.now())),
        )

    def written_since(self, entry_no: int) -> Callable[[Partition], bool]:
        """Return a predicate that checks whether a job started writing a trips partition after ``entry_no``."""
        later_entries_df = self.store.read(LOAD_JOURNAL).filter(
            F.col("entry_no") > entry_no
        )
        month = F.when(F.col("state") == REPAIRED, F.col("first_month"))
        written_keys = set(
            later_entries_df.filter(F.col("state").isin(STARTED, REPAIRED))
            .select(month, LOAD_ID_COLUMN)
            .collect()
        )
        return lambda partition: not written_keys.isdisjoint(
            {
                (None, partition[LOAD_ID_COLUMN]),
                (partition[MONTH_COLUMN], partition[LOAD_ID_COLUMN]),
            }
        )

    def is_superseded(self, finished_entry: Row) -> bool:
        """Check whether a later load has replaced any trips written by the given finished load."""
        later_entries_df = self.store.read(LOAD_JOURNAL).filter(
            F.col("entry_no") > F.lit(finished_entry.entry_no)
        )
        overlaps = (F.col("first_month") <= finished_entry.last_month) & (
            F.col("last_month") >= finished_entry.first_month
        )
        return not later_entries_df.filter(
            overlaps
            & (F.col("state") == WRITTEN)
            & ~later_entries_df.source.eqNullSafe(COMPACTION)
        ).isEmpty()

    def settle_compaction(self, load_id: str, month: str, is_complete: bool) -> None:
        """Commit or roll back a compaction, keeping either the month's compacted files or its original ones."""
        self.store.clear(
            TRIPS,
            lambda partition: partition[MONTH_COLUMN] == month
            and (partition[LOAD_ID_COLUMN] == load_id) != is_complete,
        )
        self.record(load_id, FINISHED, source=COMPACTION)


class Load:
    """A single attempt to load trips into the store.

    Given a ``load_id``, it restarts that load. Otherwise it restarts an unfinished load with the same
    ``source``, such as a month or a path, or starts a new load if there is none.
    """

    def __init__(
        self, store: Store, load_id: str | None = None, source: str | None = None
    ):
        self.store, self.source = store, source
        self.journal = Journal(store, load_id)
        self._outcome: dict[str, object] = {}
        self.id = load_id or self._stopped_load() or generate_load_id("load")
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_.-]*", self.id):
            raise ValueError(
                f"load id {self.id!r} must be a letter followed by letters, digits or _.-"
            )
        self._earlier = self.journal.latest.get(self.id)
        if self._earlier and self._earlier.source != source:
            raise ValueError(
                f"load id {self.id!r} is taken by the load of {self._earlier.source or 'something else'}"
            )

    def run(self, load_fn: Callable[["Load"], Counts]) -> Counts:
        """Run ``load_fn`` and mark the load finished. Skip it if it already finished and has not been superseded."""
        if (
            self._earlier
            and self._earlier.state == FINISHED
            and not self.journal.is_superseded(self._earlier)
        ):
            log.warning(
                "The load %s has finished before, so there is nothing to do", self.id
            )
            return {"loaded_rows": 0, "skipped_loads": 1}
        self.journal.record(self.id, STARTED, source=self.source)
        counts = load_fn(self)
        self.journal.record(self.id, FINISHED, source=self.source, **self._outcome)
        return counts

    def set_aside(self, table: Table, rows: DataFrame, **metrics: Column) -> dict:
        """Overwrite this load's partitions of ``table`` with ``rows``, and return the row count and ``metrics``."""
        return self.store.replace(
            table,
            rows.withColumn(LOAD_ID_COLUMN, F.lit(self.id)),
            {LOAD_ID_COLUMN: self.id},
            **metrics,
        )

    def other_trips(self) -> DataFrame:
        """Return the stored trips, excluding any from an earlier attempt at this load, which will be overwritten."""
        return self.store.read(TRIPS).filter(F.col(LOAD_ID_COLUMN) != self.id)

    def add(self, cleaned_trips: DataFrame) -> int:
        """Assign new IDs to cleaned trips, write them to this load's partitions, and return the row count.

        Each task assigns IDs from its own range, so they are unique without a shuffle, but not consecutive.
        """
        now = timestamp_ntz_literal(datetime.now())
        trip_id = F.monotonically_increasing_id() + (self._highest_trip_id() + 1)
        return self.write(
            cleaned_trips.withColumns(
                {"trip_id": trip_id, "created_at": now, "updated_at": now}
            )
        )

    def write(self, trips: DataFrame) -> int:
        """Like :meth:`add`, but for trips that already have IDs and audit timestamps."""
        defaults = dict.fromkeys(METER_COLUMNS | LINEAGE_COLUMNS, F.lit(None))
        defaults[MONTH_COLUMN] = month_label("pickup_datetime")
        missing_columns = {
            name: value for name, value in defaults.items() if name not in trips.columns
        }
        metrics = {
            "highest_trip_id": F.max("trip_id"),
            "first_month": month_label(F.min("pickup_datetime")),
            "last_month": month_label(F.max("pickup_datetime")),
        }
        write_stats = self.set_aside(
            TRIPS, trips.withColumns(missing_columns), **metrics
        )
        self._outcome = {name: write_stats[name] for name in metrics}
        return write_stats["rows"]

    def supersede(self, month: str | None) -> None:
        """Mark this load as written, and only then delete other loads' trips for ``month`` (all months if None)."""
        months = dict.fromkeys(_ALL_MONTHS, month) if month else _ALL_MONTHS
        self.journal.record(self.id, WRITTEN, source=self.source, **months)
        self.store.clear(
            TRIPS,
            lambda partition: partition[LOAD_ID_COLUMN] != self.id
            and month in (None, partition[MONTH_COLUMN]),
        )

    def _stopped_load(self) -> str | None:
        unfinished_entries = (
            self.journal.latest[load_id] for load_id in self.journal.unfinished
        )
        return max(
            (
                entry[LOAD_ID_COLUMN]
                for entry in unfinished_entries
                if self.source and entry.source == self.source
            ),
            default=None,
        )

    def _highest_trip_id(self) -> int:
        """Return the highest trip ID ever assigned. If the journal has one, only unfinished loads are scanned."""
        max_ids, trips = [self.journal.highest_trip_id], self.store.read(TRIPS)
        if self.journal.highest_trip_id is None:
            max_ids += trips.agg(F.max("trip_id")).first()
        elif self.journal.unfinished:
            max_ids += (
                trips.filter(F.col(LOAD_ID_COLUMN).isin(self.journal.unfinished))
                .agg(F.max("trip_id"))
                .first()
            )
        return max((trip_id for trip_id in max_ids if trip_id is not None), default=0)


def run_load(
    store: Store,
    run_mode: str,
    load_fn: Callable[[Load], Counts],
    load_id: str | None,
    source: str | None = None,
) -> RunReport:
    """Start or restart a :class:`Load` that runs ``load_fn``, and record the result in the run log."""
    return run_with_logging(
        store, run_mode, lambda: Load(store, load_id, source).run(load_fn)
    )


def generate_load_id(prefix: str) -> str:
    """Generate a unique, time-sortable ID for a load or repair."""
    return f"{prefix}-{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
