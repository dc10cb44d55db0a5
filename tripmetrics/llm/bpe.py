"""Byte-pair encoding and decoding of documents.

Each task deduplicates the words in a chunk of its texts, encodes them by prefix-sharing trie traversal
and gathers the token ids for each text. Texts are never shuffled. Only the vocabulary, which is the size of the
tokenizer file, is broadcast.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmetrics.llm.tasks import slice_by_bytes, map_batches, distribute_library
from tripmetrics.llm.text import text_or_empty
from tripmetrics.llm.trie import encode_words
from tripmetrics.llm.vocabulary import WORD_END, Vocabulary, token_to_bytes

# Limit memory per task: bytes of text per trie, and bytes of text per batch of gathered token ids.
_BYTES_PER_TRIE = 20 * 1024 * 1024
_BYTES_PER_BATCH = 1024 * 1024

# Prefix that distinguishes special tokens from ordinary words. This byte never occurs in UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xfe"

# The split pattern of lower-casing word tokenizers, and the segments that Arrow lower-cases and splits identically.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_RUN = "^[!-~¡-įı-ž]*$"

_SPACE_BEFORE_WORD = re.compile("(?= [!-~])")


def encode(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each ``doc_id`` with the ``token_ids`` of its ``text``, matching ``tokenizers`` with no tokens added.

    Null and empty texts produce no ids. Texts are never truncated, and a special token's string in a
    text is encoded as that token. Duplicate rows are preserved, other columns are ignored, and empty
    input produces an empty result.
    """
    return map_encoded(
        documents_df,
        tokenizer_file,
        lambda batch: batch,
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, matching ``tokenizers`` with special tokens included.

    A tokenizer with a byte-level decoder restores the text. One without a decoder returns the token strings
    joined by spaces. Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(
        _Decoder(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return broadcast_decoder.value.decode(token_ids)

    distribute_library(encoded_df.sparkSession)
    return encoded_df.withColumn(
        "decoded", decode_udf(F.coalesce("token_ids", F.array()).cast("array<int>"))
    )


def round_trip(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using a single Python worker per task."""
    broadcast_decoder = documents_df.sparkSession.sparkContext.broadcast(
        _Decoder(tokenizer_file)
    )
    return map_encoded(
        documents_df,
        tokenizer_file,
        lambda batch: batch.append_column(
            "decoded", broadcast_decoder.value.decode(batch["token_ids"])
        ),
        "doc_id long, token_ids array<int>, decoded string",
    )


def map_encoded(
    documents_df: DataFrame,
    tokenizer_file: str,
    transform_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Encode the documents and, in the same task, transform each encoded batch into rows matching ``schema``."""
    broadcast_encoder = documents_df.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_file)
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk_slice in slice_by_bytes(batch["text"], _BYTES_PER_TRIE):
            for row_slice, token_ids in broadcast_encoder.value.encode(
                batch["text"][chunk_slice]
            ):
                yield transform_batch(
                    pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk_slice][row_slice],
                            "token_ids": token_ids,
                        }
                    )
                )

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return map_batches(texts_df, encode_batch, schema)


class _Encoder:
    """Splits texts on whitespace into segments (runs) that no word spans, then tokenizes each distinct segment."""

    def __init__(self, tokenizer_file: str):
        self._vocabulary = Vocabulary(tokenizer_file)
        self._specials = re.compile(f"({self._vocabulary.special_pattern})")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = self._vocabulary.settings
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        split_patterns = [
            step.get("pattern")
            for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        ]
        self._drops_spaces = normalizer_types == [
            "NFC",
            "Replace",
            "Lowercase",
        ] and split_patterns == [{"Regex": _WORD_PATTERN}, None]
        if not (self._drops_spaces or self._vocabulary.splits_bytewise):
            raise ValueError(
                f"{tokenizer_file} splits texts into words in an unknown way"
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        segment_indices, distinct_segments = _dictionary_encode(self._runs(texts))
        # Otherwise Arrow's pool retains the freed segments' memory, leaving it unavailable to the trie's Python objects.
        pa.default_memory_pool().release_unused()
        token_ids = self._encode_runs(distinct_segments)
        for row_slice in slice_by_bytes(texts, _BYTES_PER_BATCH):
            yield row_slice, _gather_token_ids(segment_indices[row_slice], token_ids)

    def _runs(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_spaces:
            return pc.ascii_split_whitespace(texts)
        return pa.array(
            map(_SPACE_BEFORE_WORD.split, texts.to_pylist()), pa.list_(pa.string())
        )

    def _encode_runs(self, segments: pa.Array) -> pa.ListArray:
        space_delimited = pc.replace_substring_regex(
            pc.utf8_lower(segments), _WORD_PATTERN, r"\0 "
        )
        words = pc.replace_substring(space_delimited.cast(pa.binary()), b" ", WORD_END)
        fast_path_mask = pc.and_not(
            pc.and_(pc.match_substring_regex(segments, _LATIN_RUN), self._drops_spaces),
            pc.match_substring_regex(segments, self._vocabulary.special_pattern),
        )
        fallback_words = pa.array(
            map(self._split, segments.filter(pc.invert(fast_path_mask)).to_pylist()),
            pa.binary(),
        )
        words = pc.split_pattern(
            pc.replace_with_mask(words, pc.invert(fast_path_mask), fallback_words),
            WORD_END,
        )
        fixed_encodings = {b"": []} | {
            _SPECIAL_TOKEN_MARKER + token.encode(): [token_id]
            for token, token_id in self._vocabulary.specials.items()
        }
        word_indices, distinct_words = _dictionary_encode(words)
        return _gather_token_ids(
            word_indices,
            encode_words(distinct_words, self._vocabulary, fixed_encodings),
        )

    def _split(self, segment: str) -> bytes:
        """Pre-tokenize an arbitrary segment into words using the tokenizer's own Unicode tables."""
        words = []
        for index, part in enumerate(self._specials.split(segment)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words.extend(
                    token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                )
        return WORD_END.join(words)


def _dictionary_encode(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the list elements, returning the lists of indices and the dictionary of distinct values."""
    encoded = lists.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _gather_token_ids(indices: pa.ListArray, token_ids: pa.ListArray) -> pa.ListArray:
    """Look up and concatenate the ``token_ids`` for each list of dictionary indices."""
    gathered = token_ids.take(indices.flatten())
    offsets = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        gathered.offsets.take(offsets - offsets[0]), gathered.values
    )


class _Decoder:
    """Maps token ids to their bytes and joins them into text."""

    def __init__(self, tokenizer_file: str):
        vocabulary = Vocabulary(tokenizer_file)
        decoder_config = vocabulary.settings["decoder"]
        if decoder_config and decoder_config["type"] != "ByteLevel":
            raise ValueError(f"{tokenizer_file} has a decoder that is not byte-level")
        bytes_by_id = {
            token_id: (
                token_to_bytes(token)
                if decoder_config and token not in vocabulary.specials
                else token.encode()
            )
            for token_id, token in vocabulary.names.items()
        }
        self._texts = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._separator = b"" if decoder_config else b" "

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        unknown_id = len(self._texts) - 1
        token_bytes = self._texts.take(
            np.minimum(
                token_ids.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
                unknown_id,
            )
        )
        cumulative_valid_counts = np.append(
            0, np.cumsum(token_bytes.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = token_ids.offsets.to_numpy()
        token_lists = pa.ListArray.from_arrays(
            cumulative_valid_counts[offsets - offsets[0]], token_bytes.drop_null()
        )
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())
