"""Tests for lookup joins, which broadcast small lookups and otherwise spread skewed keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows
from tripmetrics.operators.joins import (
    BROADCAST_LIMIT,
    fits_broadcast,
    join_lookup,
    join_on,
    bloom_filter_rows,
)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 3,000 rows, where a third have join key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id AS trip_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(1500).selectExpr(
        "nullif(id, 2) AS key", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, lookup, no_broadcasts, how, nulls_match):
    actual_df = join_lookup(skewed, lookup, ["key"], how, nulls_match=nulls_match)
    expected_df = join_on(skewed, lookup, ["key"], how, nulls_match)
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_hot_key_is_split_across_partitions(skewed, lookup, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", False)
    partition_counts_df = (
        join_lookup(skewed, lookup, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(partition["count"] for partition in partition_counts_df.collect()) < 750


def test_small_lookup_avoids_shuffle(skewed, lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, lookup, ["key"])
    )


def test_string_size_counts_towards_broadcast_limit(lookup, configure):
    configure(BROADCAST_LIMIT, 100_000)
    assert fits_broadcast(lookup)
    assert not fits_broadcast(lookup.withColumn("name", F.repeat("name", 20)))


@pytest.mark.parametrize(
    ("limit", "most"), [(10_000, 2500), (500, 12_000), (-1, 16_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, configure, limit, most):
    configure(BROADCAST_LIMIT, limit)
    candidate_keys = [
        key
        for (key,) in collect_sorted_rows(
            bloom_filter_rows(
                spark.range(-10_000, 10_000), spark.range(-500, 500), "id"
            )
        )
    ]
    assert [key for key in candidate_keys if -500 <= key < 500] == list(
        range(-500, 500)
    )
    assert len(candidate_keys) < most
