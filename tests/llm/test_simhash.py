"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_prose,
    with_conflicting_columns,
    add_typos,
)
from tripmetrics.llm import queries, simhash
from tripmetrics.llm.components import connected_components


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    return brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= max_distance
    )


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "four words make ties",
        "same " * 9,
        generate_prose(random.Random(1), 70_000),
    ]
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(
            documents(spark, texts), "words", "digest", "fingerprint"
        )
    )
    assert collect_sorted_rows(fingerprints_df) == [
        (doc_id, to_signed_int64(fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_groups_match_brute_force_for_skewed_buckets_and_chains(spark, no_broadcasts):
    rng = random.Random(2)

    def flip_random_bits(bits: int, num_flips: int, prefix_length: int) -> int:
        return bits ^ sum(
            1 << 63 - bit for bit in rng.sample(range(prefix_length), num_flips)
        )

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(20):
        chain.append(flip_random_bits(chain[-1], 4 if step == 10 else 3, 64))
    cluster = [flip_random_bits(centre, rng.randint(4, 7), 22) for _ in range(400)]
    fingerprints = dict(
        zip(
            rng.sample(range(10_000), 621),
            [*cluster, *chain, *[centre] * 200],
            strict=True,
        )
    )
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        ["doc_id", "fingerprint"],
    )

    expected = brute_force_groups(fingerprints)
    assert 20 < len(set(expected.values())) < 400
    assert (
        dict(
            collect_sorted_rows(
                simhash.group_fingerprints(fingerprints_df, bucket_limit=40),
                "doc_id",
                "component_id",
            )
        )
        == expected
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100, 400), 300)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 99)), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(collect_sorted_rows(components_df)) == dict.fromkeys(
        range(101, 400), 100
    ) | dict.fromkeys(range(51, 100), 50)


def test_deduplication_keeps_min_id_per_group_and_preserves_columns(spark):
    rng = random.Random(4)
    original = generate_prose(rng, 5000)
    unrelated = generate_prose(rng, 100)
    texts = [
        add_typos(rng, original, 1),
        original.upper(),
        original,
        None,
        "",
        unrelated,
        unrelated,
        "no id",
    ]
    documents_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 6, 6, None]),
        "component_id",
        "row",
        "_salt",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents_df.filter("doc_id IS NULL OR doc_id IN (1, 4, 6)")
    )


def test_handles_empty_input_and_rejects_too_small_bucket_limit(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="too small"):
        simhash.near_duplicate_groups(
            documents(spark, []), max_distance=6, bucket_limit=32
        )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in fetch_sql_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force_groups(fingerprints).items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
