"""Shared streaming helpers: a file source, query runners and an idempotent upsert.

Each job processes all available data and then stops. Its checkpoint is kept in the target store,
so the next run resumes where the previous one ended. After a failure Spark replays the last batch,
which is safe because every job's writes are idempotent.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmetrics.functions.times import timestamp_ntz_literal
from tripmetrics.operators.periods import distinct_periods
from tripmetrics.schemas import Table, to_ddl
from tripmetrics.sources.store import Store, nothing_else

BatchHandler = Callable[[DataFrame, str], None]

# Config key and default for the maximum number of state store partitions in a streaming aggregation.
STATE_PARTITIONS = "spark.tripmetrics.statePartitions"
_DEFAULT_STATE_PARTITIONS = 16

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_settings_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(table.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def process_available(
    stream: DataFrame, store: Store, checkpoint_name: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with each available micro-batch of ``stream`` and its batch name, then stop.

    The batch name includes the query ID because batch numbers restart at 0 with a new checkpoint.
    """
    _start_query(stream, store, checkpoint_name, handler).awaitTermination()


def process_changes(
    agg_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    handler: Callable[[DataFrame], object],
) -> None:
    """Call ``handler`` with the streaming aggregation rows updated by each available micro-batch, then stop.

    Spark fixes the state partition count to the shuffle partition count when the query first starts, and writes
    one file per partition in every batch. On a cluster that means thousands, far more than these aggregates need.
    """
    spark = agg_df.sparkSession
    with _limit_shuffle_partitions(
        spark, int(spark.conf.get(STATE_PARTITIONS, str(_DEFAULT_STATE_PARTITIONS)))
    ):
        query = _start_query(
            agg_df, store, checkpoint_name, lambda updates, _: handler(updates)
        )
    query.awaitTermination()


def upsert(
    store: Store, table: Table, updates: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Upsert ``updates`` into ``table`` on ``keys`` and return the affected partition values.

    ``table`` must be partitioned by a single calendar period column. Only periods in ``updates`` are rewritten.
    A row's ``last_updated`` changes only when its values do.
    """
    (period_column,) = table.partitioned_by
    value_struct = F.struct(
        *(name for name in table.columns if name not in (*keys, "last_updated"))
    )
    updates = updates.select(*keys, period_column, value_struct.alias("new")).persist()
    try:
        periods = distinct_periods(updates, period_column)
        existing = store.read(table).filter(F.col(period_column).isin(periods))
        is_unchanged = F.isnull("new") | (F.col("new") == F.col("old"))
        merged = (
            existing.select(
                *keys, period_column, value_struct.alias("old"), "last_updated"
            )
            .unionByName(updates, allowMissingColumns=True)
            .groupBy(*keys, period_column)
            .agg(
                *(
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("old", "new", "last_updated")
                )
            )
            .withColumn(
                "last_updated",
                F.when(is_unchanged, F.col("last_updated")).otherwise(
                    timestamp_ntz_literal(datetime.now())
                ),
            )
            .withColumn("figures", F.coalesce("new", "old"))
            .select(*keys, period_column, "last_updated", "figures.*")
        )
        store.replace(table, merged, nothing_else)
        return periods
    finally:
        updates.unpersist()


def _start_query(
    stream: DataFrame, store: Store, checkpoint_name: str, handler: BatchHandler
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        handler(
            batch_df,
            f"{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_number}",
        )

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{checkpoint_name}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partitions. Queries started in this block keep the capped value."""
    with _settings_lock:
        original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
        spark.conf.set(_SHUFFLE_PARTITIONS, min(original_partitions, partitions))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
