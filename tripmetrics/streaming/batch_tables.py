"""Idempotent micro-batch writes, with compaction to keep the partition count low in long-running streams.

A batch writes partitions named ``<query_id>-<number>``, so a replayed batch overwrites its own rows. Every
16th batch compacts the previous 16 into ``<query_id>-<first>_<last>``, every 256th the previous 256, and so on.
Partition count and write amplification therefore grow logarithmically with the number of batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.schemas import Table
from tripmetrics.sources.store import Partition, Store, nothing_else

BATCH_ID_COLUMN = "batch_id"

# Config key and default for the number of partitions compacted into one.
BATCHES_PER_MERGE = "spark.tripmetrics.batchesPerMerge"
_DEFAULT_BATCHES_PER_MERGE = 16


def write_batch(store: Store, table: Table, df: DataFrame, batch_name: str) -> None:
    """Overwrite this batch's partitions with ``df``, then compact earlier batches if compaction is due."""
    merge_factor = int(
        store.spark.conf.get(BATCHES_PER_MERGE, str(_DEFAULT_BATCHES_PER_MERGE))
    )
    if merge_factor < 2:
        raise ValueError(f"{BATCHES_PER_MERGE} must be at least 2, not {merge_factor}")
    store.replace(
        table, df.withColumn(BATCH_ID_COLUMN, F.lit(batch_name)), nothing_else
    )

    query_id, batch_number = _parse_batch_name(batch_name)
    merge_size = 1
    while batch_number and batch_number % (merge_size * merge_factor) == 0:
        merge_size *= merge_factor
    if merge_size > 1:
        _merge_batches(
            store, table, query_id, range(batch_number - merge_size, batch_number)
        )


def _merge_batches(
    store: Store, table: Table, query_id: str, batch_range: range
) -> None:
    """Compact committed batches, skipping partitions that an interrupted attempt already merged."""
    merged_name = f"{query_id}-{batch_range[0]}_{batch_range[-1]}"

    def is_merge_input(partition: Partition) -> bool:
        name = partition[BATCH_ID_COLUMN]
        return (
            name != merged_name
            and name.startswith(f"{query_id}-")
            and _parse_batch_name(name)[1] in batch_range
        )

    compacted = store.partitions(table, {BATCH_ID_COLUMN: merged_name})
    if pending := [
        p
        for p in store.partitions(table, is_merge_input)
        if {**p, BATCH_ID_COLUMN: merged_name} not in compacted
    ]:
        is_pending = F.concat_ws("/", *table.partitioned_by).isin(
            ["/".join(p.values()) for p in pending]
        )
        df = (
            store.read(table)
            .filter(is_pending)
            .withColumn(BATCH_ID_COLUMN, F.lit(merged_name))
        )
        store.replace(
            table,
            df.hint("rebalance", *table.partitioned_by, *table.sorted_by),
            nothing_else,
        )
    store.clear(table, is_merge_input)


def _parse_batch_name(batch_name: str) -> tuple[str, int]:
    """Parse a batch partition name into its streaming query ID and first batch number."""
    query_id, _, suffix = batch_name.rpartition("-")
    return query_id, int(suffix.partition("_")[0])
