"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is materialised
as Parquet in shared storage, so losing an executor never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm import packing, pii, quality, simhash
from tripmetrics.llm.frames import materialise_to_parquet
from tripmetrics.llm.queries import checksummed_pieces, read_corpus_table
from tripmetrics.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop documents it rejects or whose text is null or has no words.

    Long texts are scored without truncation, and duplicate rows are kept or dropped together. The schema is
    preserved, and empty input is returned unchanged.
    """
    return quality.fit_quality_model(docs).filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are linked when their SimHashes over 3-word shingles are within Hamming distance 3. Null and empty
    texts form one cluster. Long texts are hashed without truncation, and rows that share an id are kept or dropped
    together. The schema is preserved, and empty input is returned unchanged.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it in ``text``, and recompute ``n_chars`` for the masked rows.

    No rows are dropped. Null, empty and PII-free texts, all other columns and empty input are left unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct(docs.drop("text")["*"]).alias("others")
    )
    has_redactions = F.size("spans") > 0
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(has_redactions, F.col("sanitised")).otherwise(
        F.col("text")
    )
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_redactions, F.length("sanitised")).otherwise(
            columns["n_chars"]
        )
    return pii.sanitise(nested_df).select(
        *(column.alias(name) for name, column in columns.items())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each with its token ids and position in a 2,048-token sequence.

    A null or empty text yields one piece containing only the end token, and a long text yields several pieces.
    Duplicate rows are packed separately, other columns are ignored, and empty input produces no pieces.
    """
    packed_df = packing.pack_pieces(checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output
    )
