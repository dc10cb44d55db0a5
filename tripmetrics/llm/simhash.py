"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most ``d`` bits match on at least one of any ``d + 1`` disjoint bit blocks.
Distinct fingerprints are therefore joined on their blocks, and candidate pairs are verified by Hamming distance.
The same argument holds within a bucket, so oversized buckets are split again on the bits that vary among their
members. No matching pair is missed, and every bucket that a task processes has a bounded size.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.components import connected_components, with_component
from tripmetrics.llm.frames import pack_row, unpack_with_results, materialise_to_parquet
from tripmetrics.llm.tasks import map_batches
from tripmetrics.llm.text import lower_ascii, text_or_empty
from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Buckets up to this size are self-joined. Larger ones emit only the edges of a spanning forest.
_SMALL_BUCKET_SIZE = 12


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its full ``text``.

    A bit is 1 if it is set in the XXH64 of more than half the shingles, so ties give 0. Words are split on ASCII
    whitespace, and A to Z are lower-cased. A text with too few words forms one shingle. Null or blank text has
    fingerprint 0. Rows that share an id are treated as one document, and other columns are ignored.
    """
    tokenized = documents.select(
        "doc_id",
        F.regexp_extract_all(
            lower_ascii(text_or_empty("text")), F.lit(_WORD_PATTERN), 0
        ),
    )
    n_words = F.size("words")
    shifted = [
        F.slice("words", offset + 1, n_words).alias(f"word{offset}")
        for offset in range(shingle_words)
    ]
    windows = F.slice(
        F.arrays_zip(*shifted), 1, F.greatest(n_words - shingle_words + 1, F.lit(1))
    )
    shingles = tokenized.toDF("doc_id", "words").select(
        "doc_id", F.inline_outer(windows)
    )
    word_cols = shingles.columns[1:]
    digest = F.when(
        F.col(word_cols[0]).isNotNull(), F.xxhash64(F.concat_ws(" ", *word_cols))
    ).otherwise(0)

    # Each sum packs two bit counters into the halves of a long. The string length limit keeps either from overflowing.
    packed_counts = [
        F.sum(F.shiftrightunsigned("digest", bit).bitwiseAND(1 << 32 | 1))
        for bit in range(32)
    ]
    bit_counts = [packed.bitwiseAND(0xFFFFFFFF) for packed in packed_counts] + [
        F.shiftright(packed, 32) for packed in packed_counts
    ]
    bits = [
        F.shiftleft((2 * count > F.count("*")).cast("long"), bit)
        for bit, count in enumerate(bit_counts)
    ]
    shingle_hashes = shingles.select("doc_id", digest.alias("digest"))
    return shingle_hashes.groupBy("doc_id").agg(
        reduce(operator.add, bits).alias("fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Compute each document's ``fingerprint`` and assign its ``component_id`` using ``group_fingerprints``."""
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance, bucket_limit
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 2048
) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` transitively connected by fingerprints within ``max_distance`` bits.

    Fingerprints are deduplicated before any join, so the number of duplicates does not matter. All blank texts are
    duplicates of each other, and a null id never identifies a group. ``bucket_limit`` bounds per-task memory and
    does not affect the result. Empty input returns an empty DataFrame.
    """
    if bucket_limit < max(1 << max_distance, _SMALL_BUCKET_SIZE):
        raise ValueError(
            f"buckets of {bucket_limit} are too small to be split for a distance of {max_distance}"
        )
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("first_id"))
        .dropna()
    )
    components = connected_components(
        _build_edges(
            _assign_buckets(distinct_fingerprints, max_distance, bucket_limit),
            max_distance,
        )
    )
    component_lookup = with_component(
        distinct_fingerprints,
        "first_id",
        components,
        "component_id",
        spread_by="fingerprint",
    )
    return join_lookup(
        fingerprints,
        component_lookup.drop("first_id"),
        ["fingerprint"],
        spread_by="doc_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each group's lowest-id document, with all columns. Rows that share an id are kept or dropped together."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_ids = checkpoint(groups.filter("doc_id != component_id").select("doc_id"))
    packed_rows = documents.select("doc_id", pack_row(documents))
    return unpack_with_results(
        join_lookup(
            packed_rows, duplicate_ids, ["doc_id"], "left_anti", spread_by="doc_id"
        )
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_limit``, so each near-duplicate pair shares at least one.

    ``size`` is null for small buckets. Bucket ids are hashes; a collision only adds candidate pairs.
    """
    n_blocks = max_distance + 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    signed_masks = [
        int.from_bytes(mask.to_bytes(8), signed=True) for mask in block_masks
    ]
    pending = distinct_fingerprints.withColumns(
        {"bucket": F.lit(0), "masks": F.lit(signed_masks).cast("array<long>")}
    )
    final_buckets = []
    while True:
        members = pending.withColumn("mask", F.explode("masks")).select(
            "first_id",
            "fingerprint",
            F.xxhash64(
                "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
            ).alias("bucket"),
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        large_buckets = checkpoint(
            bucket_stats.filter(F.col("size") > _SMALL_BUCKET_SIZE)
        )
        members_with_stats = join_lookup(
            members, large_buckets, ["bucket"], spread_by="fingerprint"
        )
        final_buckets.append(
            members_with_stats.filter(F.zeroifnull("size") <= bucket_limit).drop(
                "varying"
            )
        )
        if (large_buckets.agg(F.max("size")).first()[0] or 0) <= bucket_limit:
            return reduce(DataFrame.union, final_buckets)
        masks = _split_bit_mask(F.col("varying"), n_blocks)
        pending = materialise_to_parquet(
            members_with_stats.filter(F.col("size") > bucket_limit).withColumn(
                "masks", masks
            ),
            "crowded-buckets",
        )


def _split_bit_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    single_bit_masks = F.expr(
        "transform(sequence(0, 63), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(single_bit_masks, lambda bit: mask.bitwiseAND(bit) != 0)

    def assign_bit(masks: Column, bit: Column) -> Column:
        return F.array_append(F.slice(masks, 2, n_blocks), masks[0].bitwiseOR(bit))

    return F.aggregate(
        set_bits, F.array_repeat(F.lit(0).cast("long"), n_blocks), assign_bit
    )


def _build_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between ids that give the same connected components as all near-duplicate pairs in the buckets."""
    small_buckets = buckets.filter(F.col("size").isNull()).select(
        "bucket", "first_id", "fingerprint"
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))
    )
    pairs = (
        small_buckets.join(
            small_buckets.toDF("bucket", "other_id", "other_fingerprint"), "bucket"
        )
        .filter(
            (F.col("first_id") > F.col("other_id")) & (hamming_distance <= max_distance)
        )
        .select("first_id", "other_id")
    )

    def build_forests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        edges = [
            _build_spanning_forest(*members.values.flatten(), max_distance)
            for members in batch["members"]
        ]
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), names=["first_id", "other_id"]
        )

    members = F.array_sort(F.collect_list(F.struct("first_id", "fingerprint"))).alias(
        "members"
    )
    large_buckets = (
        buckets.filter(F.col("size").isNotNull()).groupBy("bucket").agg(members)
    )
    return pairs.union(
        map_batches(large_buckets, build_forests, "first_id long, other_id long")
    )


def _build_spanning_forest(
    sorted_ids: pa.Array, fingerprints: pa.Array, max_distance: int
) -> np.ndarray:
    """Return an edge from each non-root bucket member to the minimum id in its connected component."""
    ids = sorted_ids.to_numpy()
    bits = fingerprints.to_numpy().view(np.uint64)
    src, dst = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    roots = np.arange(len(ids))
    edge_offsets = np.searchsorted(src, roots)
    while not np.array_equal(
        roots, next_roots := roots[np.minimum.reduceat(roots[dst], edge_offsets)]
    ):
        roots = next_roots
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]
