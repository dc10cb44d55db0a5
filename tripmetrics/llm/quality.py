"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristics (labelling functions) vote on each document or abstain. Expectation-maximisation estimates
their accuracies from their agreement across the corpus (Dawid and Skene, 1979). The posterior labels then train a
linear scorer on hashed features, which also scores documents on which the heuristics abstain or conflict.

Quality here means running prose, as opposed to symbol noise, all-caps text, menus and repetition. The classifier
does not assess meaning, so well-written abusive content passes.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.llm.frames import array_literal, bind_once, materialise_to_parquet
from tripmetrics.llm.text import STOP_WORDS, text_or_empty

GOOD, ABSTAIN, BAD = 1, 0, -1

# A labelling function maps the struct returned by ``text_signals`` to a vote.
Labeller = Callable[[Column], Column]

# Each labeller has three possible votes, so this bounds the number of vote patterns collected to the driver.
MAX_LABELLERS = 12

_SYMBOL_PATTERN = r"""[^\p{L}\p{M}\p{N}\s.,;:'"()?¿«»„“”‘’–—-]"""
_SENTENCE_END = r"[.?!](?=\s++\p{Lu}\p{Ll}|\s*+$)"
_ASSUMED_ON_GOOD = 0.95
_ASSUMED_ON_BAD = 0.5
_ASSUMED_DOCUMENTS = 4
_DESCENT_STEPS = 400
_MODEL_SCHEMA = """
    prior double, accuracies array<struct<labeller: string, on_good: double, on_bad: double>>,
    bias double, weights array<double>
"""

# Additive smoothing: each text gets this many extra average features, so a few words have little effect on the score.
_AVERAGE_FEATURES = 20


def _vote(is_bad: Column, can_tell: Column | bool = True) -> Column:
    return F.when(~F.lit(can_tell), ABSTAIN).when(is_bad, BAD).otherwise(GOOD)


LABELLERS: Mapping[str, Labeller] = {
    "symbols": lambda s: _vote(s.symbols > 0.5 * s.words + 1),
    "shouting": lambda s: _vote(s.capitalised > 0.5 * s.words + 1),
    "stutter": lambda s: _vote(s.echoes > 0.3 * s.words + 1),
    "clutter": lambda s: _vote(
        s.symbols + s.capitalised + s.echoes > 0.3 * s.words + 2
    ),
    "variety": lambda s: _vote(
        s.distinct_words < 0.25 * F.least(s.words, F.lit(200)), can_tell=s.words >= 20
    ),
    "function_words": lambda s: _vote(s.common_words <= 3, can_tell=s.words >= 60),
    "sentences": lambda s: _vote(s.sentences < s.words / 60, can_tell=s.words >= 60),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy on good and bad documents."""

    prior: float
    accuracies: dict[str, tuple[float, float]]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes. Abstentions are ignored."""
        sensitivity, specificity = np.array(list(self.accuracies.values())).T
        good_evidence = (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
        bad_evidence = (votes == BAD) @ np.log(specificity / (1 - sensitivity))
        return _sigmoid(
            np.log(self.prior / (1 - self.prior)) + good_evidence - bad_evidence
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its output: a bias plus a text's mean hashed-feature weight."""

    labels: LabelModel
    bias: float
    weights: list[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        accuracies = {
            name: (sensitivity, specificity)
            for name, sensitivity, specificity in row.accuracies
        }
        return cls(LabelModel(row.prior, accuracies), row.bias, row.weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table, so that later crawls can be scored consistently."""
        accuracies = [(name, *pair) for name, pair in self.labels.accuracies.items()]
        row = (self.labels.prior, accuracies, self.bias, self.weights)
        spark.createDataFrame([row], _MODEL_SCHEMA).repartition(1).write.parquet(path)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``quality_score`` (0 to 1) and ``keep`` (whether the score is at least ``threshold``).

        Texts are not truncated or penalised just for being short. Null or blank texts score 0, and identical texts
        get the same score. All rows and other columns are preserved. Empty input returns an empty DataFrame.
        """
        scored = documents.withColumn(
            "quality_score", self.probability(text_or_empty("text"))
        )
        return scored.withColumn("keep", F.col("quality_score") >= threshold)

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, without adding columns."""
        return documents.filter(self.probability(text_or_empty("text")) >= threshold)

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is good."""

        def compute_smoothed_mean(weights: Column, features: Column) -> Column:
            total_weight = F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return total_weight / (F.size(features) + _AVERAGE_FEATURES)

        hashed_features = _hash_features(text, len(self.weights))
        mean_weight = bind_once(
            array_literal(self.weights, "double"),
            lambda weights: bind_once(
                hashed_features, partial(compute_smoothed_mean, weights)
            ),
        )
        return F.when(
            _has_words(text), 1 / (1 + F.exp(-mean_weight - self.bias))
        ).otherwise(0.0)


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_training_texts: int = 4000,
    n_features: int = 4096,
) -> QualityModel:
    """Fit the label model to the votes on all non-blank documents, and the scorer to a bounded sample.

    The sample is the ``max_training_texts`` distinct texts with the lowest hashes, so it is independent of
    partitioning and duplicates cannot dominate it. It is collected to the driver as ``n_features`` values per text.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    text = F.col("text")
    texts = documents.select(text_or_empty("text").alias("text")).filter(
        _has_words(text)
    )
    texts = texts.withColumn("digest", F.xxhash64(text))
    votes = bind_once(
        text_signals(text),
        lambda signals: F.array(
            *(labeller(signals) for labeller in labellers.values())
        ),
    )
    document_votes = materialise_to_parquet(
        texts.select("digest", votes.alias("votes")), "votes"
    )
    label_model = fit_label_model(document_votes, list(labellers))

    sample_rows = document_votes.distinct().orderBy("digest").take(max_training_texts)
    if not sample_rows:
        return QualityModel(label_model, 0.0, [0.0] * n_features)
    sample_digests = [row.digest for row in sample_rows]
    sample_texts = texts.filter(F.col("digest") <= sample_digests[-1]).distinct()
    sample_features = sample_texts.select(
        "digest", F.explode(_hash_features(text, n_features)).alias("feature")
    )
    digests, features, counts = (
        column.to_numpy()
        for column in sample_features.groupBy("digest", "feature").count().toArrow()
    )

    feature_matrix = np.zeros((len(sample_digests), n_features), np.float32)
    feature_matrix[np.searchsorted(sample_digests, digests), features] = counts
    posteriors = label_model.posterior(np.array([row.votes for row in sample_rows]))
    return QualityModel(
        label_model, *_fit_scorer(feature_matrix, posteriors.astype(np.float32))
    )


def fit_label_model(
    document_votes: DataFrame, labeller_names: list[str], iterations: int = 200
) -> LabelModel:
    """Estimate labeller accuracies from the ``votes`` array column using expectation-maximisation.

    Votes are assumed to be conditionally independent given the true label, so only the count of each vote pattern
    is needed. The prior assumes that a labeller passes most good documents and flags half of the bad ones, which
    breaks the symmetry between classes. It is weighted as a small pseudo-count, so no estimate reaches 0 or 1.
    """

    def estimate_rate(
        successes: np.ndarray, total: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _ASSUMED_DOCUMENTS * prior) / (total + _ASSUMED_DOCUMENTS)

    pattern_counts = sorted(document_votes.groupBy("votes").count().collect())
    votes = np.reshape(
        [pattern for pattern, _ in pattern_counts], (-1, len(labeller_names))
    )
    counts = np.array([count for _, count in pattern_counts], float)
    model = LabelModel(
        0.5, dict.fromkeys(labeller_names, (_ASSUMED_ON_GOOD, _ASSUMED_ON_BAD))
    )
    for _ in range(iterations):
        good_counts = counts * model.posterior(votes)
        bad_counts = counts - good_counts
        sensitivity = estimate_rate(
            good_counts @ (votes == GOOD),
            good_counts @ (votes != ABSTAIN),
            _ASSUMED_ON_GOOD,
        )
        specificity = estimate_rate(
            bad_counts @ (votes == BAD),
            bad_counts @ (votes != ABSTAIN),
            _ASSUMED_ON_BAD,
        )
        accuracies = dict(
            zip(labeller_names, zip(sensitivity.tolist(), specificity.tolist()))
        )
        model = LabelModel(
            float(estimate_rate(good_counts.sum(), counts.sum(), 0.5)), accuracies
        )
    return model


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the labellers. ``echoes`` counts words that repeat the previous word."""

    def compute_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("words"),
            F.size(F.array_distinct(words)).alias("distinct_words"),
            F.size(F.array_intersect(words, F.lit(sorted(STOP_WORDS)))).alias(
                "common_words"
            ),
            F.size(_find_repeated_words(words)).alias("echoes"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")).alias("capitalised"),
            F.regexp_count(text, F.lit(_SENTENCE_END)).alias("sentences"),
        )

    return bind_once(_words(text), compute_counts)


def _fit_scorer(
    counts: np.ndarray, posteriors: np.ndarray
) -> tuple[float, list[float]]:
    """Fit logistic regression to soft labels with Nesterov momentum. Early stopping keeps rare-feature weights small.

    The final weights are centred so that an average feature has zero weight. ``counts`` is modified in place.
    """
    row_totals = counts.sum(axis=1)
    mean_freqs = (1 / row_totals) @ counts / len(counts)
    freqs = np.add(counts, _AVERAGE_FEATURES * mean_freqs, out=counts)
    freqs /= row_totals[:, None] + _AVERAGE_FEATURES
    params = lookahead = np.zeros(freqs.shape[1] + 1, np.float32)
    for step in range(_DESCENT_STEPS):
        errors = _sigmoid(lookahead[0] + freqs @ lookahead[1:]) - posteriors
        # Feature frequencies sum to one and none exceeds one half, which bounds the curvature of the loss.
        next_params = lookahead - np.append(2 * errors.sum(), 4 * errors @ freqs) / len(
            errors
        )
        params, lookahead = next_params, next_params + (next_params - params) * (
            step / (step + 3)
        )
    mean_weight = params[1:] @ mean_freqs
    return (
        float(params[0] + mean_weight),
        (params[1:] - mean_weight).astype(float).round(4).tolist(),
    )


def _hash_features(text: Column, n_features: int) -> Column:
    """Return hashed feature indices for each word, word shape (such as ``Aa,``) and consecutive word repeat."""
    shapes = F.regexp_replace(
        F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\p{N}]+", "a"), r"\p{Lu}+", "A"
    )

    def hash_terms(namespace: str, terms: Column) -> Column:
        return F.transform(
            terms,
            lambda term: F.pmod(F.hash(F.lit(namespace), term), F.lit(n_features)),
        )

    def build_features(words: Column) -> Column:
        repeat_markers = F.array_repeat(F.lit(""), F.size(_find_repeated_words(words)))
        return F.concat(
            hash_terms("word", words),
            hash_terms("shape", _words(shapes)),
            hash_terms("echo", repeat_markers),
        )

    return bind_once(_words(text), build_features)


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _find_repeated_words(words: Column) -> Column:
    return F.filter(words, lambda word, index: word == F.get(words, index - 1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
