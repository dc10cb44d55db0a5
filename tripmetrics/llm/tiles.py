"""Salted join for keys that may be heavily skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint

_SALT_COLUMNS = ("_left_band", "_right_band")


def join_tiled(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side: int
) -> DataFrame:
    """Inner join on ``keys``, limiting each task to roughly ``side`` by ``side`` rows per key.

    Each side of a hot key is salted by row hash and replicated across the other side's salts, so every pair of
    salts forms its own tile. Both inputs are read more than once, so they should be materialised.
    """
    tagged_keys = left.select(*keys, F.lit(_SALT_COLUMNS[0]).alias("_side")).union(
        right.select(*keys, F.lit(_SALT_COLUMNS[1]))
    )
    count_exprs = [
        F.ceil(F.count_if(F.col("_side") == salt_col) / side).alias(salt_col)
        for salt_col in _SALT_COLUMNS
    ]
    salt_counts = checkpoint(
        tagged_keys.groupBy(*keys)
        .agg(*count_exprs)
        .filter(F.greatest(*_SALT_COLUMNS) > 1)
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            join_lookup(
                df.withColumn("_hash", F.xxhash64(df["*"])),
                salt_counts,
                keys,
                spread_by="_hash",
            )
            .fillna(1, subset=list(_SALT_COLUMNS))
            .filter(F.col(other_salt_col) > 0)
            .withColumn(salt_col, F.pmod("_hash", salt_col))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            .drop("_hash")
        )

    return (
        add_salts(left, *_SALT_COLUMNS)
        .join(add_salts(right, *reversed(_SALT_COLUMNS)), [*keys, *_SALT_COLUMNS])
        .drop(*_SALT_COLUMNS)
    )
