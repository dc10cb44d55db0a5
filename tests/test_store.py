"""Tests for store table operations and the shared directory."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.rows import reopen_store
from tripmetrics.schemas import LOAD_ID_COLUMN, MONTH_COLUMN, Table
from tripmetrics.session import new_temp_path, get_shared_dir
from tripmetrics.sources.store import (
    Partition,
    Store,
    everything,
    nothing_else,
    scope_excluding_months,
)

NUMBERS = Table("numbers", {"number": "bigint"}, partitioned_by=(MONTH_COLUMN,))
BY_LOAD = Table(
    "by_load", NUMBERS.columns, partitioned_by=(MONTH_COLUMN, LOAD_ID_COLUMN)
)


def numbers(spark: SparkSession, **numbers_by_month: int) -> DataFrame:
    values = ", ".join(
        f"({number}, '{month}')" for month, number in numbers_by_month.items()
    )
    return spark.sql(f"VALUES {values}").toDF("number", MONTH_COLUMN)


@pytest.mark.parametrize(
    ("scope", "left"),
    [
        (everything, [10]),
        ({MONTH_COLUMN: "feb"}, [3, 10]),
        (scope_excluding_months(["feb"]), [2, 10]),
        (nothing_else, [2, 3, 10]),
    ],
)
def test_replace_overwrites_written_partitions_and_clears_scope(
    spark, store, scope, left
):
    store.append(NUMBERS, numbers(spark, jan=1, feb=2, mar=3))
    assert store.replace(
        NUMBERS, numbers(spark, jan=10), scope, highest=F.max("number")
    ) == {"rows": 1, "highest": 10}
    assert collect_sorted_rows(store.read(NUMBERS), "number") == [
        (number,) for number in left
    ]
    assert collect_sorted_rows(reopen_store(store).read(NUMBERS), "number") == [
        (number,) for number in left
    ]


@pytest.fixture
def many_loads(spark, store) -> Store:
    """Return a store with the numbers 0 to 29, partitioned into three months of ten loads each."""
    store.append(
        BY_LOAD,
        spark.range(30).selectExpr(
            "id AS number", f"id div 10 AS {MONTH_COLUMN}", f"id AS {LOAD_ID_COLUMN}"
        ),
    )
    return store


def all_but_the_last_eight(partition: Partition) -> bool:
    return int(partition[LOAD_ID_COLUMN]) < 22


def test_clear_hides_partitions_immediately_and_batches_writes_by_month(
    spark, many_loads
):
    original_sql, visible_row_counts = spark.sql, []

    def sql_spy(statement: str) -> DataFrame:
        if statement.startswith("INSERT OVERWRITE"):
            visible_row_counts.append(many_loads.read(BY_LOAD).count())
        return original_sql(statement)

    with patch.object(spark, "sql", sql_spy):
        many_loads.clear(BY_LOAD, all_but_the_last_eight)
    assert visible_row_counts == [8] * 4
    assert collect_sorted_rows(reopen_store(many_loads).read(BY_LOAD), "number") == [
        (number,) for number in range(22, 30)
    ]


def test_interrupted_clear_can_be_retried(many_loads):
    with patch.object(
        Store, "_overwrite_with_nothing", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        many_loads.clear(BY_LOAD, all_but_the_last_eight)
    many_loads.clear(BY_LOAD, all_but_the_last_eight)
    assert reopen_store(many_loads).read(BY_LOAD).count() == 8


def test_failed_write_leaves_table_unchanged(spark, store):
    store.append(NUMBERS, numbers(spark, jan=1, feb=2))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "1 div (3 - id) AS number", f"'jan' AS {MONTH_COLUMN}"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(NUMBERS, failing_df)
    assert collect_sorted_rows(reopen_store(store).read(NUMBERS)) == [
        (1, "jan"),
        (2, "feb"),
    ]


@pytest.mark.parametrize(
    "table",
    [NUMBERS, Table("undivided", NUMBERS.stored_columns)],
    ids=lambda table: table.name,
)
def test_reopened_store_sees_writes_from_another_session(spark, store, table):
    store.append(table, numbers(spark, jan=1, feb=2))
    assert store.read(table).count() == 2
    reopen_store(store).replace(table, numbers(spark, feb=20, mar=30))
    assert collect_sorted_rows(Store(spark, store.root).read(table)) == [
        (20, "feb"),
        (30, "mar"),
    ]


def test_supports_special_characters_in_root_path_and_partition_values(spark, tmp_path):
    store = Store(spark, str(tmp_path / "the fleet's store"))
    special_values_df = spark.sql("VALUES (1, 'a/b=c'), (2, \"it's\"), (3, NULL)").toDF(
        "number", MONTH_COLUMN
    )
    for _ in range(2):
        store.replace(NUMBERS, special_values_df)
    assert collect_sorted_rows(store.read(NUMBERS)) == collect_sorted_rows(
        special_values_df
    )
    store.replace(NUMBERS, numbers(spark, jan=4))
    assert collect_sorted_rows(reopen_store(store).read(NUMBERS)) == [(4, "jan")]


def test_rejects_conflicting_or_invalid_database_name(spark, store, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Store(spark, str(tmp_path / "elsewhere"), store.database)
    with pytest.raises(ValueError, match="not a plain database name"):
        Store(spark, str(tmp_path), "a`b")


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_temp_paths_use_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_temp_path(session, "model").startswith(
        "hdfs:///shared/tripmetrics-model-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
