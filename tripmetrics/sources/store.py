"""The store: Parquet tables under one root directory, registered as a database in the Spark catalog."""

import hashlib
import threading
from collections.abc import Callable, Collection, Mapping
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmetrics.schemas import MONTH_COLUMN, Table, to_ddl
from tripmetrics.session import new_temp_path
from tripmetrics.sources import folders
from tripmetrics.sources.dataset import table_path

# Spark's partition name for null or empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = Mapping[str, str]

# Selects partitions either by predicate or by a partition spec, which is pushed down to the catalog.
PartitionScope = Callable[[Partition], bool] | Partition


def everything(_: Partition) -> bool:
    """Match all partitions. Use as the scope of a full table overwrite."""
    return True


def nothing_else(_: Partition) -> bool:
    """Match no partitions. Use as the scope to overwrite only the partitions present in the input."""
    return False


def scope_excluding_months(months: Collection[str]) -> PartitionScope:
    """Return a scope that matches all pickup months except ``months``."""
    return lambda partition: partition[MONTH_COLUMN] not in months


class Store:
    """Reads and writes the tables under ``root``, creating each on first use.

    The files are the source of truth. A new instance discovers tables written by any session, so reopen the
    store to see later external writes. Parquet tables have no locking: only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.database = (
            database or f"trips_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        self._created: set[str] = set()
        self._creating = threading.Lock()
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a plain database name")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.root)}"
        )
        db_location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if folders.qualify_path(spark, db_location) != self.root:
            raise ValueError(
                f"database {self.database} belongs to {db_location}, not to {self.root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the cluster's shared directory."""
        return cls(spark, new_temp_path(spark, label))

    def create(self, table: Table) -> str:
        """Create ``table`` if it does not exist, register any existing data and return its qualified name."""
        table_name = f"`{self.database}`.`{table.name}`"
        with self._creating:
            if table.name not in self._created:
                self._register(table, table_name)
                self._created.add(table.name)
        return table_name

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of ``table``."""
        return self.spark.table(self.create(table))

    def has(self, table: Table) -> bool:
        """Return whether any session has created ``table``."""
        return folders.exists(self.spark, table_path(self.root, table))

    def partitions(
        self, table: Table, scope: PartitionScope = everything
    ) -> list[Partition]:
        """List the catalog partitions of ``table`` that match ``scope``."""
        if scope is nothing_else:
            return []
        spec, predicate = (
            ("", scope) if callable(scope) else (_partition_spec(scope), everything)
        )
        paths = self.spark.sql(f"SHOW PARTITIONS {self.create(table)} {spec}").collect()
        parsed = (
            dict(map(unquote, segment.split("=")) for segment in path.split("/"))
            for (path,) in paths
        )
        return list(filter(predicate, parsed))

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append ``rows`` to ``table`` and return the number of rows written."""
        return self._insert(table, rows, overwrite=False, metrics={})["rows"]

    def append_row(self, table: Table, **values: object) -> None:
        """Append a single row, such as a log entry."""
        self.append(table, self.one_row(table, **values))

    def one_row(self, table: Table, **values: object) -> DataFrame:
        """Build a single-row DataFrame for ``table``. Unspecified columns are null."""
        literals = [
            F.lit(values.get(name)).alias(name) for name in table.stored_columns
        ]
        return self.spark.range(1, numPartitions=1).select(*literals)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        scope: PartitionScope = everything,
        **metrics: Column,
    ) -> dict:
        """Overwrite the partitions present in ``rows`` and clear all other partitions in ``scope``.

        Spark swaps a partition only after every task has succeeded, so a failed write changes nothing and
        ``rows`` may be read from the target table. This does not apply to unpartitioned tables,
        which are truncated first. Returns the row count and the ``metrics`` aggregated over ``rows``.
        """
        if not table.partitioned_by:
            return self._insert(table, rows, overwrite=True, metrics=metrics)
        existing = self.partitions(table, scope)
        if existing:
            metrics["partitions"] = F.collect_set(F.struct(*table.partitioned_by))
        observed = self._insert(table, rows, overwrite=True, metrics=metrics)
        written = {
            tuple(value or _HIVE_DEFAULT_PARTITION for value in values)
            for values in observed.pop("partitions", ())
        }
        if stale := [
            partition
            for partition in existing
            if tuple(partition.values()) not in written
        ]:
            self._empty(table, stale)
        return observed

    def clear(self, table: Table, scope: PartitionScope) -> None:
        """Delete all rows from the partitions in ``scope``."""
        if partitions := self.partitions(table, scope):
            self._empty(table, partitions)

    def _register(self, table: Table, table_name: str) -> None:
        is_new = folders.make_folder(self.spark, table_path(self.root, table))
        self._declare(table, table_name, overwrite_mode="dynamic")
        if not is_new:
            self.spark.sql(
                f"REPAIR TABLE {table_name} SYNC PARTITIONS"
                if table.partitioned_by
                else f"REFRESH TABLE {table_name}"
            )

    def _declare(self, table: Table, table_name: str, overwrite_mode: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partitioned_by)})"
            if table.partitioned_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(table.stored_columns)}) USING parquet {partition_clause}"
            f" OPTIONS (partitionOverwriteMode '{overwrite_mode}') LOCATION {_quote_sql_string(table_path(self.root, table))}"
        )

    def _insert(
        self, table: Table, rows: DataFrame, overwrite: bool, metrics: dict[str, Column]
    ) -> dict:
        table_name = self.create(table)
        observation = Observation()
        cast_exprs = [
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in table.stored_columns.items()
        ]
        rows = rows.selectExpr(*cast_exprs).observe(
            observation,
            F.count("*").alias("rows"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        if table.sorted_by:
            rows = rows.sortWithinPartitions(*table.partitioned_by, *table.sorted_by)
        rows.write.insertInto(table_name, overwrite=overwrite)
        if rows.sparkSession is not self.spark:
            # A micro-batch runs in its own session, and each session caches the table's file listing.
            self.spark.catalog.refreshTable(table_name)
        return observation.get

    def _empty(self, table: Table, partitions: list[Partition]) -> None:
        """Drop partitions from the catalog in one step, then delete their data so no later session recovers it."""
        table_name = self.create(table)
        prefixes = self._widened(table, partitions)
        self.spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_spec, partitions))}"
        )
        try:
            self._overwrite_with_nothing(table, prefixes)
        except BaseException:
            # Re-register the table on next use, as a new session would, so a retry finds the remaining partitions.
            self._created.discard(table.name)
            raise

    def _widened(self, table: Table, partitions: list[Partition]) -> list[Partition]:
        """Collapse partitions to a top-level prefix, such as the month, when they cover all of its subpartitions."""
        top_column, prefixes = table.partitioned_by[0], []
        for value, group in groupby(
            sorted(partitions, key=itemgetter(top_column)), itemgetter(top_column)
        ):
            subpartitions = list(group)
            prefix = {top_column: value}
            covers_prefix = len(subpartitions) > 1 and len(subpartitions) == len(
                self.partitions(table, prefix)
            )
            prefixes += [prefix] if covers_prefix else subpartitions
        return prefixes

    def _overwrite_with_nothing(self, table: Table, prefixes: list[Partition]) -> None:
        """Truncate partitions via a static-overwrite table alias, as dynamic mode skips those with no input rows."""
        alias = f"`{self.database}`.`{table.name}_retiring`"
        self._declare(table, alias, overwrite_mode="static")
        try:
            for prefix in prefixes:
                spec = _partition_spec(
                    prefix,
                    *(
                        column
                        for column in table.partitioned_by
                        if column not in prefix
                    ),
                )
                nulls = ", ".join(
                    "NULL" for column in table.stored_columns if column not in prefix
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {alias} {spec} SELECT {nulls} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE {alias}")


def _partition_spec(partition: Partition, *open_levels: str) -> str:
    assignments = [
        f"{column} = {_quote_sql_string(value)}" for column, value in partition.items()
    ]
    return f"PARTITION ({', '.join([*assignments, *open_levels])})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
