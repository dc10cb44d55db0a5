"""Test that exact vantage-point tree search matches brute force and relaxed search maintains high recall."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import with_conflicting_columns
from tripmetrics.llm import queries
from tripmetrics.llm.neighbours import VectorIndex, build_index, recall
from tripmetrics.llm.vantage_tree import NeighbourSearch, VantageTree


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(
    rows: list[tuple], query_ids: set[int], k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(nearest[:k], start=1)
        ]
    return neighbours


def test_relaxed_search_reduces_comparisons_and_maintains_recall():
    vectors = np.random.default_rng(1).normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = VantageTree.build(ids, vectors)
    exact, relaxed = (
        NeighbourSearch(tree, ids[:100], vectors[:100], 10, relaxation)
        for relaxation in (1.0, 2.0)
    )
    assert np.array_equal(
        exact.ids,
        np.linalg.norm(vectors[:100, None] - vectors, axis=2).argsort()[:, 1:11],
    )
    assert relaxed.comparisons < exact.comparisons / 2 < 100 * 4000 / 4
    assert (relaxed.distances <= exact.distances[:, -1:]).mean() >= 0.9


def test_exact_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    grid = np.random.default_rng(2).integers(1, 9, size=(800, 3)).astype(float).tolist()
    rows = list(enumerate([*grid, *[[4.0, 4.0, 4.0]] * 400]))
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows), "shard", "score", "dimensions"
    )
    neighbours_df = build_index(vectors_df, shard_size=300).search(
        vectors_df.filter("vec_id % 20 = 0"), block_size=25
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        brute_force_neighbours(rows, set(range(0, 1200, 20))),
    )


def test_saved_high_dimensional_index_handles_multiple_query_batches(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(150, 2048)).tolist()))
    vectors_df = embeddings(spark, rows)
    path = str(tmp_path / "index")
    build_index(vectors_df, shard_size=60).save(path)
    neighbours_df = VectorIndex.load(spark, path).search(vectors_df, k=2)
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        brute_force_neighbours(rows, set(range(150)), k=2),
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 1.0]), (2, [4.0, 5.0])]
    edge_case_rows = [
        (2, [4.0, 5.0]),
        (2, [9.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = embeddings(spark, valid_rows + edge_case_rows)
    assert collect_sorted_rows(build_index(vectors_df).search(vectors_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


def test_empty_index_returns_no_rows_and_relaxation_below_one_raises(spark):
    index = build_index(embeddings(spark, []))
    query_df = embeddings(spark, [(1, [1.0])])
    assert index.search(query_df).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        index.search(query_df, relaxation=0.5)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    rows = fetch_sql_rows(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    expected = brute_force_neighbours(
        rows, {vec_id for vec_id, _ in rows if vec_id % 100 == 0}
    )
    neighbours_df = queries.nearest_neighbours(spark, sample_dir)
    assert neighbours_df.count() == len(expected)
    assert (
        recall(neighbours_df, spark.createDataFrame(expected, neighbours_df.schema))
        >= 0.9
    )
