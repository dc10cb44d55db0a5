"""Tests that micro-batch partitions are compacted as they accumulate, without losing or duplicating rows."""

from contextlib import suppress

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import collect_sorted_rows
from tests.faults import crash_at_step
from tests.rows import reopen_store
from tripmetrics.schemas import MONTH_COLUMN, Table
from tripmetrics.streaming.batch_tables import (
    BATCH_ID_COLUMN,
    BATCHES_PER_MERGE,
    write_batch,
)

NUMBERS = Table(
    "numbers", {"number": "bigint"}, partitioned_by=(MONTH_COLUMN, BATCH_ID_COLUMN)
)


def twice(spark: SparkSession, number: int) -> DataFrame:
    return spark.range(2, numPartitions=1).selectExpr(
        f"{number} AS number", f"'month{number % 2}' AS {MONTH_COLUMN}"
    )


def test_compacts_batches_in_tiers_and_resumes_after_crash(spark, store, configure):
    configure(BATCHES_PER_MERGE, 2)
    write_batch(store, NUMBERS, twice(spark, 9), "old-stream-1")
    for number in range(4):
        write_batch(store, NUMBERS, twice(spark, number), f"new-stream-{number}")
    for step in (1, 2, None):
        with crash_at_step(step), suppress(InterruptedError):
            write_batch(store, NUMBERS, twice(spark, 4), "new-stream-4")

    expected_batch_ids = dict.fromkeys(range(4), "new-stream-0_3") | {
        4: "new-stream-4",
        9: "old-stream-1",
    }
    assert collect_sorted_rows(
        reopen_store(store).read(NUMBERS), "number", BATCH_ID_COLUMN
    ) == sorted(2 * list(expected_batch_ids.items()))
    assert len(store.read(NUMBERS).inputFiles()) == 4


def test_rejects_batches_per_merge_below_two(spark, store, configure):
    configure(BATCHES_PER_MERGE, 1)
    with pytest.raises(ValueError, match="at least 2"):
        write_batch(store, NUMBERS, twice(spark, 1), "stream-1")
