"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from postlens.operators.joins import lookup_join
from postlens.session import materialise


def star_components(input_edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its smallest reachable id as `component`.

    The smallest node of each component is omitted. Edges are undirected and may be duplicated;
    self-loops and edges with a null endpoint are ignored. No step collects a node's neighbours: minima
    are aggregated before the shuffle, and joins split hot keys. Each iteration is materialised to
    shared storage, and a component of n nodes takes O(log^2 n) iterations.
    """
    valid_edges = input_edges.toDF("one", "other").filter("one != other")
    edges = materialise(
        valid_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct(),
        "stars",
    )
    while not _is_star_forest(edges):
        edge_count = edges.count()
        edges = materialise(
            _small_star(_large_star(edges, edge_count), edge_count).distinct(), "stars"
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges,
        _smallest_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
        edge_count,
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges), "high", "inner", edge_count
    )
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return nodes.filter("is_leaf AND edges > 1").isEmpty()
