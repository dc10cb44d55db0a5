"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.frames import materialise_to_parquet
from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted. In each iteration, every node picks the minimum of its smaller
    neighbours as its parent and shortcuts to its grandparent, while its other edges move to the parents of their
    endpoints (Liu and Tarjan, 2019). Path lengths halve, and the edge count never increases.
    """
    src, dst = map(F.col, edge_list_df.columns)
    oriented_df = edge_list_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges_df = materialise_to_parquet(
        oriented_df.filter("high > low").distinct().withColumn("moved", F.lit(True)),
        "links",
    )
    while edges_df.agg(F.max("moved")).first()[0]:
        edges_df = materialise_to_parquet(_contract_edges(edges_df), "links")
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def with_component(
    df: DataFrame,
    node_col: str,
    components_df: DataFrame,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Add the component of each row's ``node_col`` as ``output_col``. Skewed join keys are salted by ``spread_by``."""
    joined_df = join_lookup(
        df, components_df.toDF(node_col, output_col), [node_col], spread_by=spread_by
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, node_col))


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = checkpoint(edges_df.groupBy("high").agg(F.min("low")))
    with_parents_df = with_component(
        edges_df, "high", parents_df, "high_parent", spread_by="low"
    )
    with_parents_df = with_component(
        with_parents_df, "low", parents_df, "low_parent", spread_by="high"
    )
    endpoint = F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
        F.col("high_parent")
    )
    high = F.greatest(endpoint, "low_parent")
    low = F.least(endpoint, "low_parent")
    is_changed = (high != F.col("high")) | (low != F.col("low"))
    return (
        with_parents_df.filter(high > low)
        .groupBy(high.alias("high"), low.alias("low"))
        .agg(F.max(is_changed).alias("moved"))
    )
