"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from furrow.operators.joins import lookup_join
from furrow.session import Intermediates, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never increases, and a chain of n nodes takes about log n iterations.
    """
    with Intermediates() as intermediates:
        edges = materialize(_canonicalise_edges(edges))
        while not _is_star_forest(edges):
            edges = intermediates.supersede(_large_star(edges))
            edges = intermediates.supersede(_small_star(edges))
        return intermediates.keep(edges).toDF("node", "root")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    return ordered.filter(col("node") != col("other")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's neighbourhood minimum, pre-aggregated and joined back to avoid skew on high-degree nodes."""
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"], no_larger_than=edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional_edges).filter(
        col("other") > col("node")
    )
    return _canonicalise_edges(larger_neighbours.select("other", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return _canonicalise_edges(
        _with_min_neighbour(edges).select(source_node.alias("linked"), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
