"""Join helpers that handle data skew with broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.session import checkpoint

# Session config key and default for the maximum broadcast size, in bytes of row data.
BROADCAST_LIMIT = "spark.tripmetrics.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Session config key and default for the maximum number of rows per key in one task.
ROWS_PER_KEY = "spark.tripmetrics.rowsPerKey"
_DEFAULT_ROWS_PER_KEY = 100_000

_SLOTS = 1 << 16

# The Bloom filter has one row per block: 64-bit words per block, row size in bytes, and target keys per block.
_BLOCK_WORDS = 16
_BLOCK_BYTES = 168
_BLOCK_KEYS = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size, in bytes of row data."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits the broadcast limit. Triggers a Spark job, so the input should be cheap to read."""
    if nested_columns := [name for name, dtype in rows.dtypes if "<" in dtype]:
        raise TypeError(
            f"the nested columns {', '.join(nested_columns)} cannot be measured"
        )
    varlen_columns = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in varlen_columns),
        F.lit(8 + 8 * len(rows.columns)),
    )
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= broadcast_limit(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in one task."""
    return int(spark.conf.get(ROWS_PER_KEY, str(_DEFAULT_ROWS_PER_KEY)))


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on identically named key columns, preserving the left side's column order."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {operator} `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "trip_id",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per join key.

    A small lookup is broadcast to avoid shuffling ``rows``. Above the broadcast limit, both sides are
    shuffled and skewed keys are salted with a hash of ``spread_by`` to distribute them across tasks.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return join_on(rows, F.broadcast(lookup), keys, how, nulls_match)
    return join_spread(rows, lookup, keys, how, spread_by, nulls_match)


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run the salted join of :func:`join_lookup`. The lookup is never broadcast, so it may hold arrays of any size."""
    hash_slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    salt_factors = F.broadcast(_compute_salt_factors(rows, hash_slot))
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_factors = df.withColumn("_slot", hash_slot).join(
            salt_factors, "_slot", "left"
        )
        return with_factors.select(*df.columns, salt.alias("_salt"))

    return join_on(
        add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts)),
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
        nulls_match,
    ).drop("_salt")


def bloom_filter_rows(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to those whose ``key`` may be in ``build_side``, without shuffling them.

    The keys are broadcast as a Bloom filter with no false negatives and a false positive rate of about 1 in 16.
    Its size is capped at the broadcast limit, beyond which the rate increases. ``build_side`` is read twice,
    so it should be materialised.
    """
    num_blocks = max(
        1,
        min(
            build_side.count() // _BLOCK_KEYS,
            broadcast_limit(rows.sparkSession) // _BLOCK_BYTES,
        ),
    )
    key_hash = F.xxhash64(key)
    block_index = F.pmod(F.shiftright(key_hash, 16), F.lit(num_blocks))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOCK_WORDS)).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_BLOCK_WORDS)
    ]
    bloom_filter = build_side.groupBy(block_index.alias("_block")).agg(
        F.array(*words).alias("_words")
    )
    is_set = F.get("_words", word_index).bitwiseAND(bit_mask) != 0
    return rows.join(
        F.broadcast(bloom_filter),
        (block_index == F.col("_block")) & is_set,
        "left_semi",
    )


def _compute_salt_factors(rows: DataFrame, hash_slot: Column) -> DataFrame:
    """Compute the number of salt buckets for each skewed hash slot.

    Counting by slot rather than by key limits the result to ``_SLOTS`` rows. The bucket size is at least twice
    the average slot size, so replicating lookup rows to every bucket grows the lookup by at most 50%.
    """
    slot_counts = checkpoint(rows.groupBy(hash_slot.alias("_slot")).count())
    total_rows = slot_counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(max_rows_per_key(rows.sparkSession), 2 * total_rows // _SLOTS)
    skewed_slots = slot_counts.filter(F.col("count") > bucket_size)
    return skewed_slots.select(
        "_slot", F.ceil(F.col("count") / bucket_size).alias("_pieces")
    )
