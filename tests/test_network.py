"""Compare shortest paths and flow ranks (PageRank) with single-machine reference implementations."""

import heapq
from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows, fetch_sql_rows
from tests.rows import trip, make_trips_df
from tripmetrics.operators.network import fastest_zone_paths, zone_flow_rank
from tripmetrics.plans import analyses


def make_route_trip(
    origin: int | None, destination: int | None, minutes: int = 10
) -> dict:
    return trip(
        minutes=minutes, pickup_location_id=origin, dropoff_location_id=destination
    )


def dijkstra_shortest_paths(edges: list[tuple[int, int, int]]) -> list[tuple]:
    """Compute all-pairs shortest paths by running Dijkstra's algorithm from every origin."""
    adjacency = defaultdict(dict)
    for origin, destination, minutes in edges:
        adjacency[origin][destination] = minutes
    paths = []
    for source in list(adjacency):
        min_costs, frontier = {}, [(0, 0, source)]
        while frontier:
            minutes, hops, zone = heapq.heappop(frontier)
            if zone not in min_costs:
                min_costs[zone] = (minutes, hops)
                for destination, edge_minutes in adjacency[zone].items():
                    heapq.heappush(
                        frontier, (minutes + edge_minutes, hops + 1, destination)
                    )
        paths += [
            (source, target, *cost, adjacency[source].get(target))
            for target, cost in min_costs.items()
            if target != source
        ]
    return sorted(paths)


def solve_stationary_distribution(
    routes: list[tuple[int, int, int]],
) -> dict[int, float]:
    """Return each zone's stationary probability by solving the PageRank linear system."""
    zone_ids = sorted({zone_id for route in routes for zone_id in route[:2]})
    transitions = np.zeros((len(zone_ids), len(zone_ids)))
    for origin, destination, trip_count in routes:
        transitions[zone_ids.index(origin), zone_ids.index(destination)] = trip_count
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transitions.T,
        np.full(len(zone_ids), 0.15 / len(zone_ids)),
    )
    return dict(zip(zone_ids, scores, strict=True))


def test_fastest_paths_match_dijkstra(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir,
        """SELECT pickup_location_id, dropoff_location_id, list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2]
           FROM trips WHERE pickup_location_id <> dropoff_location_id AND trip_duration_minutes BETWEEN 5 AND 120
           GROUP BY ALL""",
    )
    assert collect_sorted_rows(
        analyses.fastest_zone_paths(spark, data_dir)
    ) == dijkstra_shortest_paths(edges)


def test_fastest_paths_handle_long_chains_and_break_ties_by_fewest_hops(
    spark, no_broadcasts
):
    edges = [(zone, (zone + 1) % 20, 5) for zone in range(20)] + [
        (0, 2, 10),
        (0, 19, 120),
        (40, 41, 7),
    ]
    ignored_trips = [
        make_route_trip(5, 5),
        make_route_trip(None, 3),
        make_route_trip(3, 1, minutes=4),
    ]
    paths_df = fastest_zone_paths(
        make_trips_df(spark, [make_route_trip(*edge) for edge in edges] + ignored_trips)
    )
    assert collect_sorted_rows(paths_df) == dijkstra_shortest_paths(edges)
    assert collect_sorted_rows(paths_df.filter("direct_minutes IN (10, 120)")) == [
        (0, 2, 10, 1, 10),
        (0, 19, 95, 18, 120),
    ]


def test_flow_ranks_match_stationary_distribution(spark, data_dir):
    routes = fetch_sql_rows(
        data_dir,
        """SELECT pickup_location_id, dropoff_location_id, count(*) FROM trips
           WHERE pickup_location_id NOTNULL AND dropoff_location_id NOTNULL GROUP BY ALL""",
    )
    ranks_df = analyses.zone_flow_rank(spark, data_dir)
    assert dict(collect_sorted_rows(ranks_df, "location_id", "score")) == pytest.approx(
        solve_stationary_distribution(routes), abs=1e-9
    )


def test_flow_ranks_converge_with_cycles_dangling_nodes_and_disconnected_components(
    spark,
):
    min_long = -(2**63)
    routes = [(1, 2, 3), (2, 1, 1), (min_long, 1, 1), (min_long, 4, 2), (9, 9, 1)]
    rows = [
        make_route_trip(origin, destination)
        for origin, destination, trip_count in routes
        for _ in range(trip_count)
    ]
    ranks_df = zone_flow_rank(make_trips_df(spark, [*rows, make_route_trip(7, None)]))
    assert dict(collect_sorted_rows(ranks_df, "location_id", "score")) == pytest.approx(
        solve_stationary_distribution(routes), abs=1e-9
    )
    counts = collect_sorted_rows(ranks_df, "location_id", "pickups", "dropoffs")
    assert counts == [(min_long, 3, 0), (1, 3, 2), (2, 1, 3), (4, 0, 2), (9, 1, 1)]
