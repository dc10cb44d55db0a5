"""Hourly demand forecasting per pickup zone, and clustering of zones by daily demand profile."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmetrics.functions.times import start_of_hour, timestamp_ntz_literal
from tripmetrics.operators.periods import filter_by_pickup_time
from tripmetrics.operators.totals import aggregate_trips
from tripmetrics.session import checkpoint, run_concurrently

# Half-life of the exponential decay used to weight historical data.
_HALF_LIFE_DAYS = 56

# Lookback window for estimating current demand relative to its weighted baseline.
_RECENT_DAYS = 21

# Medians of small counts are coarse. At this many trips per hour, the zone median and city prior have equal weight.
_PRIOR_TRIPS = 4


def forecast_demand(trips: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Return hourly ``forecast_trips`` from ``start_date`` for each pickup location seen before that date.

    Only earlier trips are used. A zone's rate for each hour of the week is a recency-weighted median, with days
    that have no trips at all excluded as outages. This preserves weekly peaks and is robust to one-off events.
    Low rates are shrunk towards the zone's share of the citywide rate. The forecast is then scaled by the recent
    citywide demand level.
    """
    age_days = F.datediff(F.lit(start_date), "trip_date")
    age_weeks = F.floor((age_days - 1) / 7)
    weight = F.greatest(F.pow(0.5, age_weeks * 7 / _HALF_LIFE_DAYS), F.lit(1e-9))
    counts = checkpoint(
        _count_hourly_pickups(filter_by_pickup_time(trips, end=start_date))
    ).withColumns(
        {"weekday": F.weekday("trip_date"), "week": age_weeks, "weight": weight}
    )

    def sum_by_week(*keys: str) -> DataFrame:
        return counts.groupBy(*keys, "week", "weight").agg(
            F.sum("trips").alias("trips")
        )

    daily = checkpoint(sum_by_week("trip_date", "weekday"))
    exposures = daily.groupBy("weekday").agg(F.sum("weight").alias("exposure"))
    baseline = _weighted_median(
        daily.join(exposures, "weekday"), ["weekday"], "usual_trips"
    )
    recent = daily.filter(age_days <= _RECENT_DAYS).join(baseline, "weekday")
    level = (
        recent.agg(F.median(F.col("trips") / F.col("usual_trips"))).first()[0] or 1.0
    )

    slot_keys = ["weekday", "trip_hour"]
    zone_rates = _weighted_median(
        counts.join(exposures, "weekday"), ["location_id", *slot_keys], "rate"
    )
    city_rates = _weighted_median(
        sum_by_week(*slot_keys).join(exposures, "weekday"), slot_keys, "city_rate"
    )
    weekly = daily.groupBy("week", "weight").agg(F.sum("trips").alias("city_trips"))
    exposure = F.lit(weekly.agg(F.sum("weight")).first()[0])
    shares = sum_by_week("location_id").join(weekly.drop("weight"), "week")
    shares = shares.withColumns(
        {"trips": F.col("trips") / F.col("city_trips"), "exposure": exposure}
    )

    hour_start = F.timestamp_add(
        "HOUR", F.col("hour"), timestamp_ntz_literal(start_date)
    )
    observed = F.zeroifnull("rate")
    prior = F.col("share") * F.zeroifnull("city_rate")
    smoothed_rate = observed + (prior - observed) * _PRIOR_TRIPS / (
        F.greatest(observed, prior) + _PRIOR_TRIPS
    )
    return (
        _weighted_median(shares, ["location_id"], "share")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))))
        .withColumns(
            {
                "hour_start": hour_start,
                "weekday": F.weekday(hour_start),
                "trip_hour": F.hour(hour_start),
            }
        )
        .join(city_rates, slot_keys, "left")
        .join(zone_rates, ["location_id", *slot_keys], "left")
        .select(
            "location_id", "hour_start", (smoothed_rate * level).alias("forecast_trips")
        )
    )


def backtest_demand(trips: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Return the forecast from ``start_date`` joined with the ``actual_trips`` for the same hours."""
    actual = _count_hourly_pickups(
        filter_by_pickup_time(trips, start_date, start_date + timedelta(days=days))
    ).select(
        "location_id",
        start_of_hour("trip_date", "trip_hour").alias("hour_start"),
        "trips",
    )
    return (
        forecast_demand(trips, start_date, days)
        .join(actual, ["location_id", "hour_start"], "left")
        .select(
            "location_id",
            "hour_start",
            F.zeroifnull("trips").alias("actual_trips"),
            "forecast_trips",
        )
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, more_than: int = 50, restarts: int = 4
) -> DataFrame:
    """Cluster pickup locations with over ``more_than`` trips by their share of trips in each hour of the day.

    K-means runs to convergence from several seeds, and the lowest-cost result is used. Clusters are numbered in
    order of peak hour. ``centre_distance`` is the Euclidean distance from a zone's profile to its cluster centre.
    """
    valid_trips = trips.filter(F.isnotnull("pickup_location_id"))
    hourly = aggregate_trips(
        valid_trips, F.col("pickup_location_id").alias("location_id"), "trip_hour"
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(
            F.try_element_at("by_hour", hour) / F.col("trips"), F.lit(0.0)
        ),
    )
    # K-means initialisation depends on partitioning and row order, so derive both from the location ids alone.
    profiles = checkpoint(
        hourly.groupBy("location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trip_hour", "trips"))).alias(
                "by_hour"
            ),
            F.sum("trips").alias("trips"),
        )
        .filter(F.col("trips") > more_than)
        .select("location_id", "trips", shares.alias("features"))
        .repartition(num_clusters, "location_id")
        .sortWithinPartitions("location_id")
    )

    centres = _select_best_centres(profiles, num_clusters, restarts)
    distances = F.transform(
        F.lit(centres).cast("array<array<double>>"),
        lambda centre: F.aggregate(
            F.zip_with("features", centre, lambda x, y: (x - y) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
            F.sqrt,
        ),
    )
    return profiles.withColumn("distances", distances).select(
        "location_id",
        "trips",
        (F.array_position("features", F.array_max("features")) - 1)
        .cast("int")
        .alias("peak_hour"),
        (F.array_position("distances", F.array_min("distances")) - 1)
        .cast("int")
        .alias("cluster_id"),
        F.array_min("distances").alias("centre_distance"),
    )


def _select_best_centres(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> list[list[float]]:
    distinct = [
        row.features
        for row in profiles.select("features").distinct().take(num_clusters + 1)
    ]
    centres = (
        distinct
        if len(distinct) <= num_clusters
        else _fit_kmeans_centres(profiles, num_clusters, restarts)
    )
    return sorted(centres, key=lambda shares: (shares.index(max(shares)), shares))


def _fit_kmeans_centres(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> list[list[float]]:
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=4, tol=0.0, maxIter=500)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    # Round the costs so that floating-point summation order cannot break ties between equivalent models.
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            round(model.summary.trainingCost, 12),
        ),
    )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _count_hourly_pickups(trips: DataFrame) -> DataFrame:
    keys = (F.col("pickup_location_id").alias("location_id"), "trip_date", "trip_hour")
    counts = aggregate_trips(trips.filter(F.isnotnull("pickup_location_id")), *keys)
    return counts.select("location_id", "trip_date", "trip_hour", "trips")


def _weighted_median(weekly: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Return the weighted median of weekly ``trips`` per key.

    ``exposure`` is the total weight, including missing weeks, which count as 0 trips.
    """
    cum_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy(F.desc("trips"))
    )
    candidates = weekly.withColumn(
        "trips", F.when(cum_weight > F.col("exposure") / 2, F.col("trips")).otherwise(0)
    )
    return candidates.groupBy(*keys).agg(F.max("trips").alias(output_col))
