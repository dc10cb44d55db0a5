"""Trip duration prediction from distance, pickup time and zones.

The model is a ridge regression on log minutes. This makes traffic effects multiplicative rather than additive,
and predicts the typical duration rather than a mean inflated by traffic jams.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import clamp
from tripmetrics.models.features import MAX_MILES, day_slot
from tripmetrics.models.linear import fit_and_save, with_score
from tripmetrics.operators.cleaning import VALID_DURATION_MINUTES

_CATEGORICAL_FEATURES = (
    "distance_band",
    "day_slot",
    "pickup_location_id",
    "dropoff_location_id",
)
_NUMERIC_FEATURES = ("log_miles", "log_excess")

# Regularisation strength: a coefficient estimated from about this many trips is shrunk by half.
_SHRINKAGE_TRIPS = 2

# Prior duration, predicted when there is no training data.
_PRIOR_MINUTES = 10


def filter_valid_duration_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a positive distance and a duration in the valid range."""
    return trips.filter(
        (F.col("trip_distance") > 0)
        & F.col("trip_duration_minutes").between(*VALID_DURATION_MINUTES)
    )


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train on trips with a valid distance and duration, and save the model to ``path``, which must not exist."""
    examples = _with_features(filter_valid_duration_trips(trips)).withColumn(
        "label", F.log("trip_duration_minutes")
    )
    fit_and_save(
        examples,
        _CATEGORICAL_FEATURES,
        _NUMERIC_FEATURES,
        math.log(_PRIOR_MINUTES),
        _build_estimator,
        path,
    )


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the model at ``path``. It is never null and is clamped to the valid range."""
    scored = with_score(
        _with_features(trips), _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, path
    )
    return scored.select(
        *trips.columns,
        clamp(F.exp("score"), *VALID_DURATION_MINUTES).alias("predicted_minutes")
    )


def _build_estimator(examples: float, _: int) -> LinearRegression:
    return LinearRegression(
        weightCol="weight", regParam=_SHRINKAGE_TRIPS / examples, standardization=False
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the duration model's feature columns.

    Distance band 0 holds missing distances. The other bands are unbounded log2 buckets that allow a non-linear fit.
    Most distances above ``MAX_MILES`` are meter errors, so that range gets a separate slope.
    """
    miles = F.when(F.col("trip_distance") > 0, F.col("trip_distance").cast("double"))
    return trips.withColumns(
        {
            "log_miles": F.zeroifnull(F.log(miles)),
            "log_excess": F.greatest(F.log(miles / MAX_MILES), F.lit(0.0)),
            "distance_band": F.zeroifnull(F.ceil(F.log2(1 + miles * 10))),
            "day_slot": day_slot(),
        }
    )
