"""Graph analytics on zones. Trips are aggregated to routes once, before any iteration."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions.clock import DAY
from tripmart.functions.sql import aggregate
from tripmart.operators import graphs
from tripmart.operators.running import exact_quantiles
from tripmart.runtime import materialize
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.warehouse.staging import valid_trips

_EDGE_KEYS = ["source", "target"]


def zone_rank(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank on the route graph, with edges weighted by trip count."""
    edges = materialize(
        aggregate(_build_trip_edges(raw).groupBy(*_EDGE_KEYS), weight="count(*)")
    )
    ranks = graphs.page_rank(edges, damping).join(graphs.degrees(edges), "node")
    return ranks.selectExpr(
        "node AS locationid", "score", "outward departures", "inward arrivals"
    )


def zone_travel_times(raw: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest path by travel time between every reachable pair of zones.

    Each edge is a route with at least ``min_trips`` trips, weighted by their median duration.
    """
    interzone_trips = _build_trip_edges(raw).filter("source <> target")
    medians = exact_quantiles(
        interzone_trips, _EDGE_KEYS, "seconds", {"weight": Fraction(1, 2)}, DAY
    )
    edges = materialize(medians.filter(f"size >= {min_trips}").drop("size"))
    return (
        graphs.shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct_seconds"), _EDGE_KEYS, "left")
        .selectExpr(
            "source AS from_locationid",
            "target AS to_locationid",
            "weight AS best_seconds",
            "hops AS legs",
            "direct_seconds",
        )
    )


def zone_communities(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones densely connected by trips, using boroughs as initial labels."""
    undirected_edges = (
        _build_trip_edges(raw)
        .filter("source <> target")
        .selectExpr("stack(2, source, target, target, source) AS (source, target)")
    )
    edges = materialize(
        aggregate(undirected_edges.groupBy(*_EDGE_KEYS), weight="count(*)")
    )
    communities = graphs.detect_communities(
        edges, zones.selectExpr("locationid AS node", "borough AS label")
    )
    return communities.withColumnRenamed("node", "locationid")


def _build_trip_edges(raw: DataFrame) -> DataFrame:
    trips = valid_trips(raw).dropna(subset=LOCATION_ID_COLUMNS)
    return trips.selectExpr(
        "pulocationid AS source", "dolocationid AS target", "seconds"
    )
