"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import with_group_aggregates
from shoplens.sources.outputs import OutputFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two long columns. The number of iterations is logarithmic in component size. Each iteration's
    edges are written as a table to shared storage, because checkpoints would retain the joins' size estimates,
    whose digit count multiplies with every iteration.
    """
    output_folder = OutputFolder.open(edges.sparkSession, None)
    current_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    for iteration in count():
        current_edges = output_folder.write(
            f"links-{iteration}", current_edges.distinct()
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node)").toDF(
        "node", "neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.where("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("neighbour").alias("least")
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", min_neighbour
    ).where("neighbour > node")
    return edges_with_min.selectExpr("neighbour", "least(node, least)").toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(edges, "node", F.min("root").alias("least"))
    return edges_with_min.selectExpr("if(root = least, node, root)", "least").toDF(
        "node", "root"
    )
