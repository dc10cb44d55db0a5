"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tripmetrics.llm import bpe, queries
from tripmetrics.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripmetrics.llm.vocabulary import tokenizer_path


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(7)
    latin_chars = [chr(code) for code in range(0x250)]
    unicode_chars = [
        chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    return [
        *EDGE_CASE_TEXTS,
        " ".join(f"{char} a{char}b 1{char}! '{char}" for char in latin_chars),
        "".join(rng.choices([*unicode_chars, *" " * 3000], k=20_000)),
        " ".join(
            "".join(rng.choices("aeinrst", k=rng.randint(1, 14))) for _ in range(5000)
        ),
        " ".join(char * length for char in "a-=!0" for length in range(1, 70)),
        "ab" * 30_000,
        generate_prose(rng, 60_000),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_round_trip_matches_reference_tokenizer_on_edge_cases(spark, name):
    texts = make_edge_case_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    actual = collect_sorted_rows(
        bpe.round_trip(
            with_conflicting_columns(documents(spark, texts), "token_ids"),
            tokenizer_path(name),
        )
    )
    for (_, ids, decoded), text in zip(actual, texts, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless_with_duplicate_rows_and_null_ids(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again"]
    path = tokenizer_path(BYTE_TOKENIZER)
    ids = [None, *range(len(texts) - 2), len(texts) - 3]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts, ids), path), path)
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in zip(ids, texts)
    ]


def test_decode_skips_null_and_unknown_token_ids(spark):
    tokens_df = spark.sql(
        "VALUES (1, array(320, NULL, -5, 999999, 49407)), (2, NULL), (3, array()) AS t(n, token_ids)"
    )
    decoded_df = bpe.decode(tokens_df, tokenizer_path(WORD_TOKENIZER))
    assert collect_sorted_rows(decoded_df, "n", "decoded") == [
        (1, "a</w> <|endoftext|>"),
        (2, ""),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(
        documents(spark, []), tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unknown way"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(part.encode()).hexdigest() for part in hash_inputs)

    texts = fetch_sql_rows(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts
    ]
