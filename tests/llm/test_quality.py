"""Test that the label model recovers known accuracies and the scorer agrees with held-out manual labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tripmetrics.llm import quality, queries
from tripmetrics.llm.queries import read_corpus_table


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> quality.QualityModel:
    """Fit a quality model on the unlabelled documents, holding out the manually labelled ones."""
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    return quality.fit_quality_model(
        read_corpus_table(spark, sample_dir).join(labels_df, "doc_id", "left_anti")
    )


def test_expectation_maximisation_recovers_known_accuracies(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([[0.95, 0.99, 0.7, 0.9, 0.5], [0.9, 0.4, 0.8, 0.7, 0.5]])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 5)) < np.where(true_labels > 0, *accuracies)
    votes = true_labels * np.where(is_correct, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    label_model = quality.fit_label_model(
        spark.createDataFrame(zip(votes.tolist()), "votes array<int>"), list("abcde")
    )
    assert label_model.prior == pytest.approx(0.7, abs=0.02)
    assert np.array(list(label_model.accuracies.values())) == pytest.approx(
        accuracies.T, abs=0.02
    )


def test_predictions_match_held_out_labels(spark, sample_dir, model):
    labelled_df = read_corpus_table(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        model.score(labelled_df)
        .groupBy("quality")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.05


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    long_text = generate_prose(random.Random(1), 100_000)
    texts = [*EDGE_CASE_TEXTS, "Short.", long_text, long_text, "word " * 100_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *range(1, len(texts))]),
        "keep",
        "quality_score",
        "votes",
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(docs_df), "doc_id", "quality_score"
        )
    ]
    short_score, long_score, duplicate_score, repetitive_score = scores[-4:]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert long_score == duplicate_score
    assert min(short_score, long_score) > 0.5 > repetitive_score
    assert collect_sorted_rows(model.filter(docs_df)) == [
        row for row, score in zip(collect_sorted_rows(docs_df), scores) if score >= 0.5
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = quality.QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded_model == model
    assert list(loaded_model.labels.accuracies) == list(quality.LABELLERS)


def test_training_sample_is_independent_of_partitioning(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    first, second = (
        quality.fit_quality_model(df, max_training_texts=50)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_filter_returns_no_rows_when_input_has_no_words(spark, texts):
    docs_df = documents(spark, texts)
    assert quality.fit_quality_model(docs_df).filter(docs_df).isEmpty()


def test_query_scores_every_document(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).dropna()
    assert collect_sorted_rows(scored_df, "doc_id") == collect_sorted_rows(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
