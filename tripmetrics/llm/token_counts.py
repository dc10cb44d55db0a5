"""Count tokens with a finite-state transducer, without generating token ids.

Long texts are split into chunks at arbitrary characters and repartitioned across the cluster. Each chunk becomes a
state map from every possible entry state to its exit states and token counts. Map composition is associative, so a
blocked parallel prefix scan gives the cumulative count at the end of every chunk.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.tasks import map_batches
from tripmetrics.llm.text import text_or_empty
from tripmetrics.llm.transducer import CountingTransducer
from tripmetrics.session import checkpoint

_TEXT_KEY = ("doc_id", "digest")
_CHUNK_KEY_SCHEMA = "doc_id long, digest long, n_bytes long, chunk int"
_STATE_MAP_TYPE = "map<long, array<struct<exit: long, tokens: long>>>"
_ARROW_STATE_MAP_TYPE = pa.map_(
    pa.int64(), pa.list_(pa.struct({"exit": pa.int64(), "tokens": pa.int64()}))
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    chunks_per_block: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its ``text``.

    Counts match ``tokenizers`` without added tokens, regardless of chunk and block size. A special token's string
    counts as one token. Null and empty texts count as 0, and long texts are not truncated. Rows are deduplicated
    by id and text, other columns are ignored, and empty input returns an empty result.
    """
    cumulative_counts = cumulative_token_counts(
        documents, tokenizer_file, chunk_chars, chunks_per_block
    )
    return cumulative_counts.filter("is_last").select("doc_id", "n_bytes", "n_tokens")


def cumulative_token_counts(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    chunks_per_block: int = 256,
) -> DataFrame:
    """Like ``count_tokens``, but return a running count of the tokens guaranteed complete after each ``chunk``.

    With the default sizes, a group holds at most 256 state maps, even for the longest string Spark supports.
    """
    state_maps = checkpoint(
        _build_state_maps(documents, CountingTransducer(tokenizer_file), chunk_chars)
    )
    sorted_chunks = F.array_sort(
        F.collect_set(
            F.struct("chunk", "is_last", F.map_entries("map").alias("entries"))
        )
    )
    blocks = (
        state_maps.groupBy(
            *_TEXT_KEY,
            "n_bytes",
            F.floor(F.col("chunk") / chunks_per_block).alias("block"),
        )
        .agg(sorted_chunks.alias("chunks"))
        .withColumn("prefixes", _prefix_scan(F.col("chunks.entries")))
    )

    block_entries = F.map_entries(F.element_at("prefixes", -1)).alias("entries")
    block_totals = F.array_sort(F.collect_list(F.struct("block", block_entries)))
    carries = (
        blocks.filter(~F.element_at("chunks", -1)["is_last"])
        .groupBy(*_TEXT_KEY)
        .agg(_prefix_scan(block_totals["entries"]).alias("carries"))
        .select("digest", F.posexplode("carries").alias("before", "carry"))
        .select("digest", (F.col("before") + 1).alias("block"), "carry")
    )

    chunks = blocks.join(carries, ["digest", "block"], "left").select(
        "doc_id", "n_bytes", "carry", F.inline(F.arrays_zip("chunks", "prefixes"))
    )
    carry = F.col("carry")
    local_prefix = F.col("prefixes")
    global_prefix = F.when(carry.isNull(), local_prefix).otherwise(
        _compose_state_maps(carry, local_prefix)
    )
    n_tokens = F.array_min(F.flatten(F.map_values(global_prefix))["tokens"])
    return chunks.select(
        "doc_id",
        "n_bytes",
        "chunks.chunk",
        "chunks.is_last",
        n_tokens.alias("n_tokens"),
    )


def _build_state_maps(
    documents: DataFrame, transducer: CountingTransducer, chunk_chars: int
) -> DataFrame:
    """Compute the state map of every chunk. Texts that fit in one chunk are not shuffled."""
    broadcast_transducer = documents.sparkSession.sparkContext.broadcast(transducer)
    chunk_pattern = re.compile(
        f"(?:{transducer.vocabulary.special_pattern}|.){{1,{chunk_chars}}}+", re.DOTALL
    )
    lookback = transducer.lookback

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(len(batch)):
            text = batch["text"][row].as_py()
            spans = [match.span() for match in chunk_pattern.finditer(text)]
            yield pa.record_batch(
                {
                    name: pa.repeat(batch[name][row], len(spans))
                    for name in (*_TEXT_KEY, "n_bytes")
                }
                | {
                    "chunk": pa.array(range(len(spans)), pa.int32()),
                    "is_last": [end == len(text) for _, end in spans],
                    "before": [
                        text[max(0, start - lookback) : start] for start, _ in spans
                    ],
                    "text": [text[start:end] for start, end in spans],
                }
            )

    def compute_state_maps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks = zip(batch["before"], batch["text"], batch["is_last"])
        state_maps = [
            broadcast_transducer.value.state_map(*(value.as_py() for value in chunk))
            for chunk in chunks
        ]
        yield batch.drop_columns(["before", "text"]).append_column(
            "map", pa.array(state_maps, _ARROW_STATE_MAP_TYPE)
        )

    text = text_or_empty("text")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", text).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(0).alias("chunk"),
        F.lit(True).alias("is_last"),
        F.lit("").alias("before"),
        text.alias("text"),
    )
    is_long = F.col("n_bytes") > chunk_chars
    long_text_chunks = map_batches(
        texts.filter(is_long),
        split_into_chunks,
        f"{_CHUNK_KEY_SCHEMA}, is_last boolean, before string, text string",
    )
    chunks = texts.filter(~is_long).union(
        long_text_chunks.repartition("digest", "chunk")
    )
    return map_batches(
        chunks,
        compute_state_maps,
        f"{_CHUNK_KEY_SCHEMA}, is_last boolean, map {_STATE_MAP_TYPE}",
    )


def _compose_state_maps(first: Column, second: Column) -> Column:
    """Compose the state maps of two consecutive text segments."""

    def follow_transition(transition: Column) -> Column:
        successors = F.coalesce(F.try_element_at(second, transition["exit"]), F.array())
        return F.transform(
            successors,
            lambda x: x.withField("tokens", transition["tokens"] + x["tokens"]),
        )

    return F.transform_values(
        first,
        lambda _, transitions: F.flatten(F.transform(transitions, follow_transition)),
    )


def _prefix_scan(state_maps: Column) -> Column:
    """Compute the inclusive prefix scan of an array of state maps, each given as an array of map entries."""

    def append_prefix(acc: Column, entries: Column) -> Column:
        next_map = F.map_from_entries(entries)
        composed = F.when(F.size(acc) == 0, next_map).otherwise(
            _compose_state_maps(F.element_at(acc, -1), next_map)
        )
        return F.concat(acc, F.array(composed))

    return F.aggregate(
        state_maps, F.array().cast(f"array<{_STATE_MAP_TYPE}>"), append_prefix
    )
