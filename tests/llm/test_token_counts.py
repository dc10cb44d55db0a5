"""Tests that token counts match the tokenizers library regardless of chunk boundaries."""

import random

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
from tripmetrics.llm import queries, transducer
from tripmetrics.llm.token_counts import count_tokens, cumulative_token_counts
from tripmetrics.llm.vocabulary import tokenizer_path

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \n\t'srvelmta1!-\u00e9\u00a0\U0001f600", "<|endoftext|>"])
).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def machine(path) -> transducer.CountingTransducer:
    return transducer.CountingTransducer(path)


def count_bytes_and_tokens(tokenizer: Tokenizer, text: str | None) -> tuple[int, int]:
    return len((text or "").encode()), len(
        tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(text=EDGE_CASE_TEXT_STRATEGY | st.text())
def test_transducer_ends_in_single_state_with_reference_count(machine, library, text):
    assert machine.state_map("", text, is_last=True) == {
        0: [(0, count_bytes_and_tokens(library, text)[1])]
    }


def test_transition_cache_eviction_does_not_change_count(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_TRANSITIONS", 50)
    text = generate_prose(random.Random(1), 500)
    assert machine.state_map("", text, is_last=True) == {
        0: [(0, count_bytes_and_tokens(library, text)[1])]
    }


@pytest.mark.parametrize(("chunk_chars", "chunks_per_block"), [(1, 16), (37, 3)])
def test_counts_are_independent_of_chunk_boundaries(
    spark, path, library, chunk_chars, chunks_per_block
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 301,
        "x" + "-" * 70,
        " " * 50,
        generate_prose(random.Random(2), 80),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "chunk", "map"),
        path,
        chunk_chars,
        chunks_per_block,
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, *count_bytes_and_tokens(library, text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_long_texts_null_ids_and_duplicate_rows(spark, path, library):
    long_text = generate_prose(random.Random(3), 40_000)
    long_word = "na" * 50_000
    documents_df = documents(
        spark, [long_text, long_word, long_word, "other"], ids=[None, 1, 1, 1]
    )
    expected = [
        (None, *count_bytes_and_tokens(library, long_text)),
        (1, 5, 1),
        (1, *count_bytes_and_tokens(library, long_word)),
    ]
    assert collect_sorted_rows(count_tokens(documents_df, path)) == expected


def test_cumulative_counts_lag_completed_tokens_by_at_most_two(spark, path, library):
    text = generate_prose(random.Random(4), 200)
    end_offsets = [end for _, end in library.encode(text).offsets]
    cumulative_counts = collect_sorted_rows(
        cumulative_token_counts(documents(spark, [text]), path, 100, 4),
        "chunk",
        "n_tokens",
    )
    assert [chunk for chunk, _ in cumulative_counts] == list(
        range(-(-len(text) // 100))
    )
    assert all(
        0 <= sum(end <= 100 * (chunk + 1) for end in end_offsets) - count <= 2
        for chunk, count in cumulative_counts
    )


def test_handles_empty_input_and_rejects_word_tokenizer(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="byte-level pattern"):
        count_tokens(documents(spark, []), tokenizer_path(queries.WORD_TOKENIZER))


def test_token_counts_query_matches_reference(spark, sample_dir, library):
    document_rows = fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    )
    expected = [
        (doc_id, *count_bytes_and_tokens(library, text))
        for doc_id, text in document_rows
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in expected
    ]
