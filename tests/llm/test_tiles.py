"""Tests that a tiled join matches a plain join and distributes keys that are skewed on both sides."""

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tripmetrics.llm.tiles import join_tiled


def test_tiled_join_matches_plain_join_and_splits_hot_key_across_partitions(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    left_df = spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    right_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id AS other"
    )
    tiled_df = join_tiled(left_df, right_df, ["key"], side=10)
    expected = collect_sorted_rows(left_df.join(right_df, "key"))
    assert collect_sorted_rows(tiled_df) == expected
    assert (
        max(
            partition["count"]
            for partition in tiled_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < len(expected) / 4
    )
    assert join_tiled(left_df, right_df.limit(0), ["key"], side=10).isEmpty()
