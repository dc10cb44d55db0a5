"""Tests for slot table balance and stability, and for assigning rows to shards."""

from collections import Counter

import pytest
from xxhash import xxh64_digest

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tripmetrics.llm import queries
from tripmetrics.llm.__main__ import main
from tripmetrics.llm.sharding import assign_shards, build_slot_table, write_shards


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(64))
    assert set(Counter(slot_table).values()) == {1024, 1025}
    assert slot_table == build_slot_table(reversed(range(64)))


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(range(64))
    after = build_slot_table(set(range(64)) - {17})
    assert 17 not in after
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([1], 9), ([1], 1), ([1], 2**31 - 1), ([], 7), (range(8), 7)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError, match="slots"):
        build_slot_table(shards, slots)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000, "twice", "twice"]
    ids = [-(2**63), *range(len(texts) - 3), 2**63 - 1, 2**63 - 1]
    slot_table = build_slot_table([3, 5, 8], 101)
    slots = [
        int.from_bytes(xxh64_digest(str(doc_id).encode(), seed=42), signed=True) % 101
        for doc_id in ids
    ]

    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, texts, ids), "Shard", "row"),
        [3, 5, 8],
        slots=101,
    )
    assert sharded_df.columns == ["doc_id", "text", "row", "odd.name", "slot", "shard"]
    assert collect_sorted_rows(sharded_df) == [
        (*row, "row", "odd.name", slot, slot_table[slot])
        for *row, slot in zip(ids, texts, slots)
    ]


def test_null_keys_share_a_shard_and_empty_input_returns_no_rows(spark):
    (first_shard,), (second_shard,) = collect_sorted_rows(
        assign_shards(documents(spark, ["a", "b"], [None, None]), range(4)), "shard"
    )
    assert first_shard == second_shard in range(4)
    assert assign_shards(documents(spark, []), range(4)).isEmpty()


def test_document_shards_query_avoids_shuffle_and_python_udfs_and_round_trips(
    spark, sample_dir, tmp_path
):
    sharded_df = queries.document_shards(spark, sample_dir)
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 64
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(sharded_df)


def test_skewed_shard_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "sha(string(id)) AS text"
    )
    sharded_df = assign_shards(skewed_df, range(16), slots=101)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(sharded_df)
    assert (
        max(
            file["count"]
            for file in stored_df.groupBy("_metadata.file_path").count().collect()
        )
        < 1500
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["document_shards", sample_dir, str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(queries.document_shards(spark, sample_dir))
