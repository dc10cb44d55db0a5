"""Training, saving and scoring linear models with categorical and numeric features.

Models are fitted with Spark ML and saved as a Parquet table with the coefficient (``effect``) of each ``term``, such
as ``vendor_id=2``, so every observed id has its own coefficient. Scoring joins the trips to that table.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint

# A cell (combination of categorical values) with more than this fraction of all examples gets an interaction term.
_HOT_KEY_FRACTION = 0.005
_CELL = "cell"


def fit_and_save(
    examples: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    prior_label: float,
    build_estimator: Callable[[float, int], Estimator],
    path: str,
) -> None:
    """Fit ``build_estimator(num_examples, num_terms)`` to ``label`` and save it to ``path``, which must not exist.

    Estimators make many passes over their input, so examples with the same categorical values are pre-aggregated
    into a cell weighted by its row count. A hot cell, such as a trip duplicated a million times, gets its own
    interaction term so that it does not bias the shared coefficients. A pseudo-example with all-zero features and
    ``prior_label`` keeps the fit defined when the input is empty or constant.
    """
    spark = examples.sparkSession
    features = [*categorical_cols, *numeric_cols]
    prior = spark.range(1, numPartitions=1).select(
        *(F.lit(0) for _ in features), F.lit(prior_label)
    )
    means = [F.avg(name).alias(name) for name in (*numeric_cols, "label")]
    grouped = (
        examples.select(*features, "label").union(prior).groupBy(*categorical_cols)
    )
    cells = checkpoint(grouped.agg(F.count("*").alias("weight"), *means))
    num_examples = cells.agg(F.sum("weight")).first()[0]

    terms = _categorical_terms(categorical_cols)
    terms[_CELL] = F.when(
        F.col("weight") > _HOT_KEY_FRACTION * num_examples, terms[_CELL]
    )
    cells = cells.withColumn("terms", F.array_compact(F.array(*terms.values())))
    vocab = sorted(
        name for (name,) in cells.select(F.explode("terms")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="terms", outputCol="encoded"
    )
    assembler = VectorAssembler(
        inputCols=["encoded", *numeric_cols], outputCol="features"
    )
    train_df = (
        assembler.transform(encoder.transform(cells))
        .select("features", "label", "weight")
        .persist()
    )
    try:
        model = build_estimator(num_examples, len(vocab) + len(numeric_cols)).fit(
            train_df
        )
    finally:
        train_df.unpersist()
    effects = {
        "term": [*vocab, *numeric_cols, "intercept"],
        "effect": [*model.coefficients.toArray(), model.intercept],
    }
    spark.createDataFrame(pa.table(effects)).coalesce(1).write.parquet(path)


def with_score(
    trips: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    path: str,
) -> DataFrame:
    """Add ``score``, the linear predictor of the model at ``path``. Unseen categorical values contribute zero."""
    effects = trips.sparkSession.read.parquet(path)
    slopes = dict(
        effects.filter(F.col("term").isin("intercept", *numeric_cols)).collect()
    )
    scored = trips.withColumn(
        "score",
        F.lit(slopes["intercept"]) + sum(F.col(c) * slopes[c] for c in numeric_cols),
    )
    for name, term in _categorical_terms(categorical_cols).items():
        joined = join_lookup(
            scored.withColumn("term", term),
            effects.filter(effects.term.startswith(name)),
            ["term"],
        )
        scored = joined.withColumn(
            "score", F.col("score") + F.zeroifnull("effect")
        ).drop("term", "effect")
    return scored


def _categorical_terms(categorical_cols: Sequence[str]) -> dict[str, Column]:
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("null"))
        for name in categorical_cols
    }
    values[_CELL] = F.concat_ws("/", *values.values())
    return {name: F.concat(F.lit(f"{name}="), value) for name, value in values.items()}
