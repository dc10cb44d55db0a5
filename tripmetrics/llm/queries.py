"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm import (
    bpe,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    spot_signatures,
    url_filter,
)
from tripmetrics.llm.neighbours import build_index
from tripmetrics.llm.token_counts import count_tokens
from tripmetrics.llm.url_filter import Rule
from tripmetrics.llm.vocabulary import tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SHARDS = range(64)
QUERY_STRIDE = 100
RELAXATION = 3.0
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings`` or ``labels`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of up to 2,048 tokens and add a CRC-32 of each piece's token ids."""
    pieces = packing.split_into_pieces(documents, tokenizer_path(WORD_TOKENIZER))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return packing.pack_pieces(
        checksummed_pieces(read_corpus_table(spark, data_dir)).drop("token_ids")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot and one of 64 shards."""
    return sharding.assign_shards(read_corpus_table(spark, data_dir), SHARDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a digest of the entity spans, and all redacted spans."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return pii.sanitise(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, pii.ENTITY_PATTERNS),
        F.sha2(serialise_spans(filter_spans(*pii.ENTITY_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(F.col("spans")).alias("spans"),
        count_spans(pii.TERM_KIND),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule or template. Templates are learnt from the rules and spam words in the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = pages.select(
        "page_id", "url", url_filter.contains_spam_words(F.col("html")).alias("is_spam")
    )
    return url_filter.filter_urls(labelled, URL_RULES, F.col("is_spam")).drop(
        "url", "is_spam"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag from a model trained without manual labels."""
    documents = read_corpus_table(spark, data_dir)
    return (
        quality.fit_quality_model(documents)
        .score(documents)
        .select("doc_id", "quality_score", "keep")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return build_index(embeddings).search(queries, relaxation=RELAXATION)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a spot signature similarity of at least 0.8."""
    return spot_signatures.cluster_by_similarity(read_corpus_table(spark, data_dir))


def as_hex(value: Column) -> Column:
    """Format a 64-bit integer as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


QUERIES = (
    *(
        packed_sequences,
        document_shards,
        simhash_groups,
        personal_data_spans,
        token_counts,
        url_verdicts,
    ),
    *(bpe_round_trip, quality_scores, nearest_neighbours, similar_documents),
)
