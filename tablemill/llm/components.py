"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize_with_metrics


def connected_components(edge_list: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``node`` of a two-column edge list with the ``root`` of its component, plus the result's row count.

    The root is the smallest node and has no row of its own. Self-loops and edges with a null endpoint are ignored.

    Each step needs only the smallest neighbour of every node, computed with an aggregation and a join, so no task
    collects the neighbours of a high-degree node. The edge count never grows, and each iteration is checkpointed.
    """
    endpoints = list(map(column, edge_list.columns))
    directed_edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    edges, metrics = materialize_with_metrics(
        directed_edges.distinct(), edges="count(*)", moved="count(*)"
    )
    while metrics["moved"]:
        updated_edges = _small_star(
            _large_star(edges, metrics["edges"]), metrics["edges"]
        )
        deduplicated = updated_edges.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            deduplicated, edges="count(*)", moved="count_if(moved)"
        )
    return edges.select("node", "root"), metrics["edges"]


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = lookup(
        edges.select("node", "root"), min_neighbours, "root", table_rows=edge_count
    )
    return joined.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("lowest")),
        "node",
        table_rows=edge_count,
    )
    return joined.selectExpr(
        "if(root = lowest, node, root)", "lowest", "moved OR root != lowest"
    ).toDF(*edges.columns)
