"""Consistent-hash sharding with a Maglev lookup table (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized table, and shards claim their next free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard moves few
rows between the others. A row's key hashes to a slot, so assigning its shard takes one lookup in the broadcast
table and no shuffle.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.frames import array_literal, pack_row, unpack_with_results

# Caps the size of the broadcast table, regardless of the input data.
MAX_SLOTS = 1 << 20


def build_slot_table(shards: Iterable[int], slots: int = 65_537) -> list[int]:
    """Return the shard id for each slot. With at least 100 slots per shard, slot counts differ by at most 1%."""
    shard_ids = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError(f"{slots} slots cannot serve {len(shard_ids)} shards")

    shard_by_slot: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard_id, _slot_permutation(shard_id, slots)) for shard_id in shard_ids]
    )
    for shard_id, preferences in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard_id
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add or replace each row's ``slot`` and ``shard``, which depend only on its ``key`` and the parameters.

    Keys are hashed as strings, so widening an integer column does not change assignments. Rows with equal keys share
    a shard, as do all rows with a null key; choose a nearly unique key to avoid skew. Other columns are passed through,
    so null, empty and long texts have no effect. Empty input returns an empty DataFrame.
    """
    shard_by_slot = array_literal(build_slot_table(shards, slots), "int")
    slot_table = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    sharded_df = df.select(pack_row(df), slot.alias("slot")).join(
        F.broadcast(slot_table), "slot"
    )
    return unpack_with_results(sharded_df, "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table partitioned by shard.

    A shard larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is split across multiple tasks and files,
    even if all its rows have the same key.
    """
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _slot_permutation(shard_id: int, slots: int) -> Iterator[int]:
    """Return a shard's permutation of the slots. The slot count is prime, so any step size visits every slot."""
    seed = int.from_bytes(hashlib.sha256(str(shard_id).encode()).digest())
    offset = seed % slots
    step = seed // slots % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
