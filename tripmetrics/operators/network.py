"""Graph algorithms with zones as nodes and routes as edges.

Trips are scanned once and aggregated to one row per route. Iterations run on those rows and checkpoint
their results, which truncates the lineage and limits recomputation after executor loss to one iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import broadcast_if_small, fits_broadcast, join_on
from tripmetrics.operators.routes import (
    ROUTE,
    duration_histogram,
    duration_percentile,
    with_both_ends,
)
from tripmetrics.session import checkpoint

_STEPS_PER_CHECKPOINT = 6


def fastest_zone_paths(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zone ids by typical travel time.

    Each edge is weighted by the lower median duration of its regular trips. Ties go to the fewest hops.

    Each iteration doubles the maximum path length. Given the shortest paths of up to k hops, any new one of
    up to 2k hops is a k-hop path followed by another known path. The search stops when no path has k hops.
    """
    interzone_trips = trips.filter(
        F.col("pickup_location_id") != F.col("dropoff_location_id")
    )
    edges = (
        duration_histogram(interzone_trips).groupBy(*ROUTE).agg(duration_percentile(50))
    )
    # Pack minutes into the high 32 bits and hops into the low 32, so costs add and compare as a single number.
    edge_cost = F.shiftleft(F.col("direct_minutes").cast("bigint"), 32) + 1
    hops = F.col("cost").bitwiseAND(0xFFFFFFFF)
    paths = checkpoint(
        edges.toDF("origin", "destination", "direct_minutes").withColumn(
            "cost", edge_cost
        )
    )

    max_hops = 1
    while not (frontier := paths.filter(hops == max_hops)).isEmpty():
        prefixes = frontier.selectExpr(
            "origin AS start", "destination AS origin", "cost AS cost_so_far"
        )
        # Repartition by destination so that the join output is distributed and can be aggregated locally.
        extended_paths = (
            paths.repartition(
                trips.sparkSession.sparkContext.defaultParallelism, "destination"
            )
            .join(broadcast_if_small(prefixes), "origin")
            .filter(F.col("start") != F.col("destination"))
            .selectExpr("start AS origin", "destination", "cost_so_far + cost AS cost")
            .groupBy("origin", "destination")
            .agg(F.min("cost").alias("cost"))
        )
        paths = checkpoint(
            paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy("origin", "destination")
            .agg(
                F.max("direct_minutes").alias("direct_minutes"),
                F.min("cost").alias("cost"),
            )
        )
        max_hops *= 2

    return paths.select(
        F.col("origin").alias("from_location_id"),
        F.col("destination").alias("to_location_id"),
        F.shiftright("cost", 32).alias("minutes"),
        hops.cast("int").alias("legs"),
        "direct_minutes",
    )


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank of each zone id, with edges weighted by trip count.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, and always from a zone
    without pickups, it teleports to a random zone. The L1 error of the scores is at most ``tolerance``.
    """
    routes = checkpoint(
        with_both_ends(trips)
        .groupBy(*ROUTE)
        .count()
        .toDF("origin", "destination", "trips")
    )
    zones = checkpoint(
        routes.selectExpr(
            "stack(2, origin, trips, 0L, destination, 0L, trips) AS (location_id, out, in)"
        )
        .groupBy("location_id")
        .agg(F.sum("out").alias("pickups"), F.sum("in").alias("dropoffs"))
    )
    zone_count = zones.count()
    if zone_count == 0:
        return zones.withColumn("score", F.lit(0.0))

    # Lower bound on the zones' total probability mass; the teleport hub holds the rest.
    min_zone_mass = damping / (1 + damping)
    ranks = _stationary_distribution(
        checkpoint(_transition_probabilities(routes, zones, zone_count, damping)),
        start=zones.select(
            F.col("location_id").alias("origin"), F.lit(1 / zone_count).alias("visits")
        ),
        shrink=damping,
        tolerance=tolerance * min_zone_mass / 2,
    )
    zone_ranks = zones.join(
        ranks.withColumnRenamed("origin", "location_id"), "location_id"
    )
    zone_mass = zone_ranks.agg(F.sum("visits")).first()[0]
    return zone_ranks.select(
        *zones.columns, (F.col("visits") / zone_mass).alias("score")
    )


def _transition_probabilities(
    routes: DataFrame, zones: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix. Teleports go through a virtual hub (null id) to avoid all-pairs edges.

    The hub has a self-loop with the same teleport probability as a zone, which prevents oscillation.
    """
    hub = F.lit(None).cast("bigint")
    trip_edges = routes.join(zones, F.col("origin") == F.col("location_id")).select(
        "origin",
        "destination",
        (damping * F.col("trips") / F.col("pickups")).alias("chance"),
    )
    to_hub = zones.select(
        "location_id", hub, F.when(F.col("pickups") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = zones.select(hub, "location_id", F.lit(damping / zone_count))
    self_loop = zones.sparkSession.range(1, numPartitions=1).select(
        hub, hub, F.lit(1 - damping)
    )
    return trip_edges.union(to_hub).union(from_hub).union(self_loop)


def _stationary_distribution(
    edges: DataFrame, start: DataFrame, shrink: float, tolerance: float
) -> DataFrame:
    """Run power iteration from ``start`` until convergence. ``shrink`` is the error contraction factor per step."""
    # Every step has one row per node, so the initial size determines whether all steps can be broadcast.
    add_hint = F.broadcast if fits_broadcast(start) else lambda df: df
    edges = edges.repartition("destination").persist()
    shrink **= _STEPS_PER_CHECKPOINT
    ranks = start
    try:
        for _ in range(math.ceil(math.log(tolerance / 2, shrink))):
            prev_ranks = ranks
            for _ in range(_STEPS_PER_CHECKPOINT):
                inbound = join_on(
                    edges, add_hint(ranks), ["origin"], "inner", nulls_match=True
                ).groupBy("destination")
                ranks = inbound.agg(F.expr("sum(visits * chance)")).toDF(
                    "origin", "visits"
                )
            ranks = checkpoint(ranks)
            if _l1_distance(prev_ranks, ranks) * shrink / (1 - shrink) <= tolerance:
                break
        return ranks
    finally:
        edges.unpersist()


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    """Return the sum of absolute differences between two ``visits`` distributions."""
    signed_ranks = current.union(previous.select("origin", -F.col("visits")))
    return (
        signed_ranks.groupBy("origin")
        .agg(F.abs(F.sum("visits")).alias("gap"))
        .agg(F.sum("gap"))
        .first()[0]
    )
