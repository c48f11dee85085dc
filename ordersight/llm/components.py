"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frames import stage, with_group_totals


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, parent)`` with ``parent < node``.

    The smallest node of a component has no output row. Each step is staged, so at most one step is recomputed after an
    executor failure. The neighbours of a high-degree node are never collected in a single task.
    """
    edges = edges.distinct()
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return (
        nodes.where(
            (F.col("smallest") < F.col("centre")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    with_min = with_group_totals(
        _symmetrize_edges(edges),
        "centre",
        F.min("neighbour").alias("least"),
        spread_by=["neighbour"],
    )
    larger_neighbours = with_min.where(F.col("neighbour") > F.col("centre"))
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("centre", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min = with_group_totals(
        edges, "node", F.min("parent").alias("least"), spread_by=["parent"]
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()
