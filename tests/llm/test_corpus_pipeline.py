"""End-to-end tests covering every stage of the corpus pipeline. All PII is synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_prose,
    with_conflicting_columns,
    add_typos,
)
from tripmetrics.llm.frames import materialise_to_parquet
from tripmetrics.llm.queries import WORD_TOKENIZER
from tripmetrics.llm.vocabulary import tokenizer_path


def test_pipeline_filters_deduplicates_masks_and_packs_documents(spark):
    rng = random.Random(1)
    clean_texts = [
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randint(60, 200)) for _ in range(79)),
    ]
    pii_template = f"{generate_prose(rng, 100)} It was that of the {{}} and it is as it was at {{}}."
    low_quality_texts = [None, "", *(f"offer{n} " * 150 for n in range(8))]
    low_quality_texts += [
        generate_prose(rng, 100).replace(" ", "$$$ ") for _ in range(8)
    ]
    texts = [
        *clean_texts,
        pii_template.format("Quixby", "kim@example.org"),
        clean_texts[5],
        add_typos(rng, clean_texts[0], 1),
        *low_quality_texts,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    docs_df = with_conflicting_columns(
        docs_df, "keep", "fingerprint", "spans", "sanitised", "others", "row", "length"
    )

    results = [docs_df.union(docs_df.filter("doc_id = 7"))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialise_to_parquet(stage(spark, results[-1], "unused"), name)
        )
    _, filtered_df, deduped_df, masked_df, packed_df = results

    assert filtered_df.dtypes == deduped_df.dtypes == masked_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        results[0].filter("doc_id < 83")
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        filtered_df.filter("doc_id < 81")
    )
    assert collect_sorted_rows(masked_df.filter("doc_id < 80")) == collect_sorted_rows(
        filtered_df.filter("doc_id < 80")
    )
    masked_text = pii_template.format("[TERM]", "[EMAIL]")
    assert collect_sorted_rows(
        masked_df.filter("doc_id = 80"), "text", "n_chars", "spans"
    ) == [(masked_text, len(masked_text), "spans")]

    ids = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER)).encode(masked_text).ids
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(masked_df, "doc_id")
    assert np.frombuffer(
        packed_df.filter("doc_id = 80").first().token_ids, "<u4"
    ).tolist() == [*ids, 0]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty()
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    ]
