"""Test that sequence packing matches a naive best-fit decreasing implementation and preserves all tokens."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tripmetrics.llm import packing, queries
from tripmetrics.llm.vocabulary import tokenizer_path


def brute_force_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_gapless_best_fit(
    placements: list[tuple[int, int, int]], capacity: int
) -> None:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == brute_force_bin_loads(
        [length for *_, length in placements], capacity
    )


def expected_pieces(texts: list[tuple[int, str | None]], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    pieces = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 32) | st.sampled_from([3, 5, 17]), max_size=150))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (fill.first_bin + bin_index, fill.used + piece_index * fill.length, fill.length)
        for fill in packing.plan_best_fit(Counter(lengths), 32)
        for bin_index in range(fill.bins)
        for piece_index in range(fill.per_bin)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert_gapless_best_fit(placements, 32)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = list(packing.plan_best_fit(histogram, 2048))
    assert len(plan) < 5 * 2048
    assert sum(fill.bins * fill.per_bin for fill in plan) == sum(histogram.values())


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 3000),
        *(generate_prose(rng, n % 20) for n in range(150)),
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(999, "the same row")] * 40]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "length",
    )
    pieces_df = packing.split_into_pieces(
        docs_df, tokenizer_path(queries.WORD_TOKENIZER), capacity=64
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "offset", "row"), capacity=64
    )

    assert collect_sorted_rows(packed_df, *pieces_df.columns) == expected_pieces(
        rows, 64
    )
    assert set(collect_sorted_rows(packed_df, "rank", "row")) == {("rank", "row")}
    assert_gapless_best_fit(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df, 50)
    ) == collect_sorted_rows(packing.pack_pieces(pieces_df.repartition(3), 50))


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert packing.pack_pieces(
        queries.checksummed_pieces(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        packing.pack_pieces(
            spark.sql("VALUES 0, 8, 9, NULL AS pieces(length)"), capacity=8
        )


def test_query_packs_every_document(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = expected_pieces(
        fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"),
        2048,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    assert_gapless_best_fit(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )
