"""Pack documents into training sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so the packing depends only on the number of pieces of each length.
Best-fit decreasing runs over that histogram and yields a plan whose size depends only on the capacity. The
executors then rank the pieces of each length and join them to the plan. The result matches packing the whole
corpus piece by piece on a single machine; no space is wasted at partition boundaries.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.llm.bpe import map_encoded
from tripmetrics.llm.frames import pack_row, unpack_with_results, materialise_to_parquet


def split_into_pieces(
    documents_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Encode each ``text``, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Each row has a ``doc_id``, a ``piece`` index, its ``start`` and ``length`` within the document's tokens, and
    its ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    ``eos_token_id``. Duplicate rows yield duplicate pieces, other columns are ignored, and empty input yields no pieces.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_counts = batch["token_ids"].value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            batch["token_ids"].flatten().to_numpy(),
            np.cumsum(token_counts),
            eos_token_id,
        ).astype("<u4")
        piece_counts = token_counts // capacity + 1
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
        )
        byte_offsets = (
            np.append(0, np.cumsum(piece_lengths)) * token_ids.itemsize
        ).astype(np.int32)
        packed_ids = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            piece_lengths,
            packed_ids,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "token_ids"]
        )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_encoded(documents_df, tokenizer_file, split_batch, schema)


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` in that sequence. Both are 0-based with no gaps.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. All columns are preserved and
    shuffled once. Pieces of equal length are ordered by row hash, so the result does not
    depend on partitioning. Duplicate rows each get their own position, and empty input yields no sequences.
    """
    spark = pieces_df.sparkSession
    row_hash = F.xxhash64(pieces_df["*"]).alias("order")
    materialised_df = materialise_to_parquet(
        pieces_df.select(F.col("length").cast("long"), row_hash, pack_row(pieces_df)),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialised_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = list(plan_best_fit(histogram, capacity))
    allocations_df = spark.createDataFrame(
        plan, ", ".join(f"{name} long" for name in BinAllocation._fields)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    per_bin = F.col("per_bin")
    assigned_df = (
        _rank_within_length(materialised_df, histogram)
        .join(F.broadcast(allocations_df), "length")
        .filter(relative_rank.between(0, F.col("bins") * per_bin - 1))
        .withColumn(
            "sequence_id",
            F.col("first_bin") + F.call_function("div", relative_rank, per_bin),
        )
        .withColumn("offset", F.col("used") + relative_rank % per_bin * F.col("length"))
    )
    return unpack_with_results(assigned_df, "sequence_id", "offset")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return assigned_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class BinAllocation(NamedTuple):
    """A range of bins with equal ``used`` capacity, each assigned ``per_bin`` consecutive pieces of one length."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    used: int


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[BinAllocation]:
    """Yield best-fit decreasing bin allocations for a histogram of piece lengths.

    The best-fit bin remains the best fit until it cannot hold another piece of that length, and equally full bins
    come next, so one search assigns a whole range of pieces. Each length splits at most two bin ranges, and a bin holds
    fewer than ``sqrt(2 * capacity)`` distinct lengths. This gives fewer than ``(2 * capacity) ** 1.5`` allocations,
    and in practice a small multiple of ``capacity``.
    """
    open_bins = _OpenBins(capacity)
    open_bins.add(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining_capacity = open_bins.tightest(length)
            per_bin = min(remaining_capacity // length, count - rank)
            bins = open_bins.take(remaining_capacity, (count - rank) // per_bin)
            yield BinAllocation(
                length,
                rank,
                bins.start,
                len(bins),
                per_bin,
                capacity - remaining_capacity,
            )
            open_bins.add(remaining_capacity - per_bin * length, bins)
            rank += len(bins) * per_bin


class _OpenBins:
    """Ranges of bins grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[deque[range]] = [deque() for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, in logarithmic time."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, remaining_capacity: int, bins: range) -> None:
        self._runs[remaining_capacity].append(bins)
        self._update(remaining_capacity)

    def take(self, remaining_capacity: int, max_bins: int) -> range:
        bins = self._runs[remaining_capacity].popleft()
        if bins[max_bins:]:
            self._runs[remaining_capacity].appendleft(bins[max_bins:])
        self._update(remaining_capacity)
        return bins[:max_bins]

    def _update(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._largest[node] = (
            remaining_capacity if self._runs[remaining_capacity] else 0
        )
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Rank the ``n`` pieces of each length from 0, using ``sqrt(n)`` hash buckets to keep window partitions small."""
    buckets_per_length = [
        (length, math.isqrt(count)) for length, count in histogram.items()
    ]
    bucketed_df = (
        pieces_df.join(
            F.broadcast(
                pieces_df.sparkSession.createDataFrame(
                    buckets_per_length, "length long, slices long"
                )
            ),
            "length",
        )
        .withColumn("slice", F.pmod("order", F.col("slices")))
        .drop("slices")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    )
    ranked_df = bucketed_df.withColumn("within", rank_in_bucket).join(
        offsets_df, ["length", "slice"]
    )
    return ranked_df.select(
        "row", "length", (F.col("earlier") + F.col("within")).alias("rank")
    )
