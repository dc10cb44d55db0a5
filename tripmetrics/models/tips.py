"""Tip target prediction for card trips, using logistic regression on vendor, hour, pickup zone and fare."""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import to_hundredths
from tripmetrics.models.linear import fit_and_save, with_score
from tripmetrics.operators.dashboards import TIP_TARGET_PERCENT
from tripmetrics.operators.totals import CARD

_CATEGORICAL_FEATURES = ("vendor_id", "pickup_hour", "pickup_location_id", "fare_band")
_NUMERIC_FEATURES = ("log_fare",)
_MAX_NEWTON_TERMS = 2000

# A coefficient estimated from about this many trips is shrunk by half, which keeps rare zones near the average.
_SHRINKAGE_TRIPS = 15


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Return card trips with a positive fare and a non-null tip, labelled by whether the tip ``reached`` the target.

    Cash trips are excluded because their tips are not recorded.
    """
    meets_target = (
        to_hundredths("tip_amount") * 100
        >= to_hundredths("fare_amount") * TIP_TARGET_PERCENT
    )
    is_eligible = (
        (F.col("payment_type") == CARD)
        & (F.col("fare_amount") > 0)
        & F.isnotnull("tip_amount")
    )
    return trips.filter(is_eligible).withColumn("reached", meets_target)


def train_tip_model(trips: DataFrame, path: str) -> None:
    """Train on the eligible card trips, and save the model to ``path``, which must not exist."""
    examples = _with_features(label_card_trips(trips)).withColumn(
        "label", F.col("reached").cast("double")
    )
    fit_and_save(
        examples, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, 0.5, _build_estimator, path
    )


def predict_tips(trips: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` of reaching the tip target, using the model at ``path``. It is never null."""
    scored = with_score(
        _with_features(trips), _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, path
    )
    return scored.select(
        *trips.columns, (1 / (1 + F.exp(-F.col("score")))).alias("probability")
    )


def _build_estimator(examples: float, terms: int) -> Estimator:
    """Choose between two estimators with the same objective, based on the number of terms.

    Newton's method (IRLS) converges in a few passes instead of dozens, but only supports a limited number of terms.
    """
    params = {"weightCol": "weight", "regParam": _SHRINKAGE_TRIPS / examples}
    if terms <= _MAX_NEWTON_TERMS:
        return GeneralizedLinearRegression(family="binomial", tol=1e-3, **params)
    return _GroupedLogisticRegression(standardization=False, **params)


class _GroupedLogisticRegression(LogisticRegression):
    """Logistic regression for fractional labels, which splits each cell into weighted positive and negative rows."""

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        weights = F.array(
            F.col("weight") * (1 - F.col("label")), F.col("weight") * F.col("label")
        )
        return super()._fit(
            dataset.select("features", F.posexplode(weights).alias("label", "weight"))
        )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the tip model's feature columns. Fare bands are log-scaled to keep their cardinality low."""
    log_fare = F.log2(1 + F.abs("fare_amount").cast("double") / 10)
    return trips.withColumns(
        {
            "pickup_hour": F.hour("pickup_datetime"),
            "fare_band": F.floor(2 * log_fare),
            "log_fare": log_fare,
        }
    )
