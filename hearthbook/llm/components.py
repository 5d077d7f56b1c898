"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.scaling import skew_aware_join
from hearthbook.sources.scratch import materialize

_EDGE_COLUMNS = ("node", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return materialize(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one smaller neighbour, which has no smaller neighbour itself."""
    endpoints = F.array(
        *(
            F.struct(
                F.col(col_name).alias("node"),
                F.lit(col_name == "root").alias("is_root"),
            )
            for col_name in _EDGE_COLUMNS
        )
    )
    endpoints_by_node = edges.select(F.inline(endpoints)).groupBy("node")
    return (
        endpoints_by_node.agg(
            (F.count_if(~F.col("is_root")) + F.max("is_root").cast("int")).alias("n")
        )
        .filter("n > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each iteration takes a node's smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent (pointer jumping), and every other edge is replaced by one between its endpoints'
    parents. Path lengths halve and the edge count never grows. Each iteration is materialized to
    truncate lineage and limit recomputation after an executor is lost.
    """
    edges = _orient_edges(edges, src_col, dst_col)
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("beyond")
        )
        edges_with_parents = skew_aware_join(edges, root_parents, "root", "left").join(
            parents, "node"
        )
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = _orient_edges(
            edges_with_parents.select(
                new_src.alias("near"), F.coalesce("beyond", "root").alias("far")
            ),
            "near",
            "far",
        )
    return edges
