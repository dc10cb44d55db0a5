"""Approximate nearest neighbour search by Euclidean distance, using one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so shards stay balanced even if a third of the vectors are
identical. Queries are partitioned into blocks. Each task searches one tree for one block, and the top-k results
from all shards are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.llm.frames import materialise_to_parquet
from tripmetrics.llm.tasks import distribute_library
from tripmetrics.llm.vantage_tree import NeighbourSearch, VantageTree

_INDEX_SCHEMA = "dimensions int, shard int, position long, vec_id long, embedding array<double>, radius double"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Total vector components per batch of queries traversing a tree. Their differences against one leaf take 32 MB.
_COMPONENTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class VectorIndex:
    """An index storing each valid vector with its ``shard``, its ``position`` in that shard's tree and its ``radius``."""

    rows: DataFrame
    shards: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``."""
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        return cls(index_df, (index_df.agg(F.max("shard")).first()[0] or 0) + 1)

    def save(self, path: str) -> None:
        """Write the trees to a new Parquet table, so that later jobs can search them."""
        self.rows.write.parquet(path)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        relaxation: float = 1.0,
        block_size: int = 8192,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

        A ``relaxation`` of 1 gives an exact search. Larger values prune more, but a missed neighbour is at most
        that many times closer than the last one returned. Scores are always exact. Ties go to the smaller id,
        and a query never matches its own id. Fewer than ``k`` rows are returned if too few vectors have the query's
        dimensionality. Queries are validated and deduplicated as in ``build_index``. The trees are shuffled once
        per ``block_size`` queries; the block size does not affect the result.
        """
        if min(k, relaxation) < 1:
            raise ValueError(
                f"k and the relaxation must be at least 1, not {k} and {relaxation}"
            )

        def search_batch(
            tree: VantageTree, query_ids: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            search = NeighbourSearch(tree, query_ids, vectors, k, relaxation)
            match_indices = np.nonzero(~np.isnan(search.distances))
            return pa.table(
                [
                    query_ids[match_indices[0]],
                    search.ids[match_indices],
                    search.distances[match_indices],
                ],
                _RESULT_SCHEMA,
            )

        def search_tree(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard) and len(query_block)):
                return _RESULT_SCHEMA.empty_table()
            shard = shard.sort_by("position")
            tree = VantageTree(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard),
                shard["radius"].to_numpy(),
            )
            query_ids, vectors = _deduplicate_vectors(query_block)
            batch_size = max(_COMPONENTS_PER_BATCH // vectors.shape[1], 1)
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(vectors), batch_size)
            )
            return pa.concat_tables(
                [
                    search_batch(tree, query_ids[batch], vectors[batch])
                    for batch in batches
                ]
            )

        distribute_library(queries_df.sparkSession)
        valid_df = _filter_valid_embeddings(queries_df)
        num_blocks = valid_df.count() // block_size + 1
        group_keys = ("dimensions", "shard", "block")
        grouped_trees = self.rows.withColumn(
            "block", _explode_buckets(num_blocks)
        ).groupBy(*group_keys)
        grouped_queries = (
            valid_df.withColumn("block", _hash_bucket(num_blocks))
            .withColumn("shard", _explode_buckets(self.shards))
            .groupBy(*group_keys)
        )
        candidates_df = grouped_trees.cogroup(grouped_queries).applyInArrow(
            search_tree, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def build_index(embeddings_df: DataFrame, shard_size: int = 4096) -> VectorIndex:
    """Index each ``embedding`` by its ``vec_id``, in shards of about ``shard_size`` rows.

    Vectors that are null, empty or all zero, contain a null or non-finite value, or have no id are dropped.
    For duplicate ids, the lexicographically smallest vector is kept. Other columns are ignored, and an index built
    from empty input returns no matches.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_deduplicate_vectors(shard))
        num_vectors, dimensions = tree.vectors.shape
        return pa.table(
            {
                "dimensions": shard["dimensions"][:num_vectors],
                "shard": shard["shard"][:num_vectors],
                "position": np.arange(num_vectors),
                "vec_id": tree.ids,
                "embedding": pa.ListArray.from_arrays(
                    np.arange(num_vectors + 1) * dimensions, tree.vectors.ravel()
                ),
                "radius": tree.radii,
            }
        )

    distribute_library(embeddings_df.sparkSession)
    valid_df = _filter_valid_embeddings(embeddings_df)
    num_shards = embeddings_df.count() // shard_size + 1
    trees_df = (
        valid_df.withColumn("shard", _hash_bucket(num_shards))
        .groupBy("dimensions", "shard")
        .applyInArrow(build_tree, _INDEX_SCHEMA)
    )
    return VectorIndex(materialise_to_parquet(trees_df, "vector-index"), num_shards)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``retrieved_df``, or 1 if ``exact_df`` is empty."""
    hits_df = exact_df.join(
        retrieved_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = embeddings_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("dimensions")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(table), -1)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each, regardless of row order."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table)
    sort_order = np.lexsort(vectors.T[::-1])
    distinct_ids, first_indices = np.unique(ids[sort_order], return_index=True)
    return distinct_ids, vectors[sort_order[first_indices]]
