"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.ordering import Materializer
from hireloom.sources.scratch import Scratch, materialize


def connected_components(
    edges: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration links every node to its smallest neighbour, applies path compression
    and contracts the trees, so the graph shrinks geometrically. All steps aggregate or join materialized tables, so a
    high-degree node's edges are partially aggregated or split by adaptive execution, never sent to a single task.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(_canonicalize_edges(edges))
        roots = edges.toDF("node", "root").limit(0)
        while not edges.isEmpty():
            parents = _compress_paths(
                edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")),
                scratch,
            )
            roots = _replace_with_parents(roots, "root", parents).unionByName(parents)
            edges = scratch.keep(
                _canonicalize_edges(
                    _replace_with_parents(
                        _replace_with_parents(edges, "a", parents), "b", parents
                    )
                )
            )
        return keep(roots)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node ``a`` to its smaller node ``b``, and deduplicate."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _replace_with_parents(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    targets = parents.select(
        F.col("node").alias(column), F.col("root").alias("_target")
    )
    return (
        rows.join(targets, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .select(*rows.columns)
    )


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every node directly at its root by pointer jumping, which halves the tree depth on each iteration."""
    parents = scratch.keep(parents)
    while (
        not parents.select("node")
        .intersect(parents.select("root").distinct())
        .isEmpty()
    ):
        parents = scratch.keep(_replace_with_parents(parents, "root", parents))
    return parents
