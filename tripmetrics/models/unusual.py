"""Anomaly scoring of trips to detect meter errors and overcharging.

Each feature of a trip is compared with a peer group: distance by route, duration by distance and time of day, fare
by distance and duration, and tip and other charges by payment type. Deviations are robust z-scores based on the
group's median and interquartile range (IQR), so outliers in the historical data do not distort the baseline.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.models.features import day_slot
from tripmetrics.operators.joins import join_lookup
from tripmetrics.schemas import EXTRA_CHARGE_COLUMNS
from tripmetrics.session import checkpoint

# At this group size, the peer and global baselines have equal weight. At twice the size, the ratio is 4:1.
_SHRINKAGE_TRIPS = 15

# Trips up to this distance share one distance band.
_SHORT_TRIP_MILES = 0.6

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class _AnomalyFeature:
    """The columns that define a feature's peer group, and the minimum spread (smallest meaningful deviation)."""

    peers: tuple[str, ...]
    least_spread: float


_ANOMALY_FEATURES = {
    "distance": _AnomalyFeature(
        ("pickup_location_id", "lacks_pickup", "dropoff_location_id"), 0.15
    ),
    "duration": _AnomalyFeature(("distance_band", "day_slot"), 0.2),
    "fare": _AnomalyFeature(("distance_band", "duration_band"), 0.1),
    "tip": _AnomalyFeature(("payment_type",), 0.1),
    "charges": _AnomalyFeature(("payment_type",), 0.4),
}


def fit_peer_baselines(trips: DataFrame) -> DataFrame:
    """Return each feature's ``centre`` and ``spread`` per peer group. Null ``peers`` marks the global baseline.

    Quartiles are computed from histograms, so trips are aggregated map-side and never sorted.
    """

    def bin_feature(name: str, feature: _AnomalyFeature) -> Column:
        bin_width = feature.least_spread / 4
        return F.struct(
            F.lit(name).alias("aspect"),
            F.xxhash64(*feature.peers).alias("peers"),
            (F.rint(F.col(name) / bin_width) * bin_width).alias("value"),
        )

    histograms = (
        _with_features(trips)
        .select(
            F.inline(
                F.array(
                    *(
                        bin_feature(name, feature)
                        for name, feature in _ANOMALY_FEATURES.items()
                    )
                )
            )
        )
        .filter(F.isnotnull("value"))
        .groupBy("aspect", "peers", "value")
        .count()
        .groupingSets(
            [("aspect", "peers", "value"), ("aspect", "value")],
            "aspect",
            "peers",
            "value",
        )
        .agg(F.sum("count").alias("trips"))
    )
    running_window = Window.partitionBy("aspect", "peers").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("share") >= q, F.col("value")))

    return checkpoint(
        histograms.withColumn(
            "share",
            F.sum("trips").over(running_window) / F.sum("trips").over(full_window),
        )
        .groupBy("aspect", "peers")
        .agg(
            F.sum("trips").alias("trips"),
            quantile(0.5).alias("centre"),
            ((quantile(0.75) - quantile(0.25)) / _IQR_PER_STDDEV).alias("spread"),
        )
    )


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add each feature's signed z-score as ``<feature>_z``, null where its value is missing.

    ``score`` is the largest absolute z-score, ``reason`` names the corresponding feature, and ``is_unusual`` flags
    scores above ``threshold``.
    """
    priors = {
        row.aspect: row.asDict()
        for row in baselines.filter(F.isnull("peers")).take(len(_ANOMALY_FEATURES))
    }
    weight = 1 / (1 + (_SHRINKAGE_TRIPS / F.col("trips")) ** 2)
    scored = _with_features(trips)
    for name, feature in _ANOMALY_FEATURES.items():
        peer_stats = baselines.filter(F.col("aspect") == name).select(
            "peers", "centre", "spread", weight.alias("trust")
        )
        centre, spread = (
            _shrink_to_global(key, priors.get(name, {}).get(key))
            for key in ("centre", "spread")
        )
        scored = (
            join_lookup(
                scored.withColumn("peers", F.xxhash64(*feature.peers)),
                peer_stats,
                ["peers"],
            )
            .withColumn(
                f"{name}_z",
                (F.col(name) - centre)
                / F.greatest(spread, F.lit(feature.least_spread)),
            )
            .drop("peers", "centre", "spread", "trust")
        )

    abs_z_scores = {name: F.abs(f"{name}_z") for name in _ANOMALY_FEATURES}
    reason = F.coalesce(
        *(F.when(abs_z == F.col("score"), name) for name, abs_z in abs_z_scores.items())
    )
    return (
        scored.select(*trips.columns, *(f"{name}_z" for name in _ANOMALY_FEATURES))
        .withColumn("score", F.greatest(*abs_z_scores.values(), F.lit(0.0)))
        .withColumns({"reason": reason, "is_unusual": F.col("score") > threshold})
    )


def _shrink_to_global(stat_col: str, global_value: float | None) -> Column:
    """Shrink a peer group statistic towards its global value. Smaller groups are shrunk more."""
    prior = F.lit(global_value).cast("double")
    return prior + F.zeroifnull((F.col(stat_col) - prior) * F.col("trust"))


def _with_features(trips: DataFrame) -> DataFrame:
    """Add a column for each anomaly feature, and the columns that define the peer groups."""

    def as_double(name: str) -> Column:
        return F.col(name).cast("double")

    fare = as_double("fare_amount")
    log_distance = F.col("distance")
    log_time = F.col("time")
    itemised_total = sum(
        (F.coalesce(as_double(name), F.lit(0.0)) for name in EXTRA_CHARGE_COLUMNS), fare
    )
    return trips.withColumns(
        {
            "distance": _signed_log(as_double("trip_distance") * 4),
            "time": _signed_log(as_double("trip_duration_minutes")),
        }
    ).withColumns(
        {
            "duration": log_time - log_distance,
            "fare": _signed_log(fare) - log_distance,
            "tip": _signed_log(F.try_divide(as_double("tip_amount"), F.abs(fare))),
            "charges": _signed_log(
                F.rint((as_double("total_amount") - itemised_total) * 100) / 100
            ),
            # In a separate band, trips whose meter missed the distance would look normal relative to each other.
            "distance_band": F.floor(
                F.greatest(log_distance, _signed_log(F.lit(_SHORT_TRIP_MILES * 4))) * 4
            ),
            "duration_band": F.floor(log_time * 2),
            "day_slot": day_slot(),
            # xxhash64 skips nulls, so this flag distinguishes a null pickup from a null dropoff.
            "lacks_pickup": F.isnull("pickup_location_id"),
        }
    )


def _signed_log(value: Column) -> Column:
    """Apply a log-like transform (asinh) that handles zeros and negative values such as refunds.

    The sign is applied separately because Spark's asinh is infinite for large negative values.
    """
    return F.signum(value) * F.asinh(F.abs(value))
