"""Union-find over an edge table, implemented with DataFrame joins and aggregations.

Alternates hooking and path compression of parent pointers, as in Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). No step collects an adjacency list, so components can be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.scratch import materialize_step
from patronage.sources.storage import ScratchScope


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (left, right) edges to its ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. The result is a scratch table.
    """
    pointers = edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    with ScratchScope() as scratch:
        pointers = materialize_step(
            pointers.filter("node != root").distinct(), "pointers"
        )
        while not _has_converged(pointers):
            previous, pointers = pointers, materialize_step(
                _hook_to_min_parent(_compress_paths(pointers)), "pointers"
            )
            scratch.release(previous)
        return scratch.keep(pointers)


def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update a ``find_roots`` result with new edges. Only affected components are recomputed."""
    merged = find_roots(
        with_root(with_root(new_edges, roots, "left", "left"), roots, "right", "right")
    )
    return materialize_step(
        merged.unionByName(with_root(roots, merged, "root", "root")), "roots"
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Set ``root_col`` to the root of ``node_col``. A node missing from ``roots`` is its own root."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(root_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _min_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("root"))


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its target's smallest parent."""
    return with_root(pointers, _min_parents(pointers), "root", "root")


def _hook_to_min_parent(pointers: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach the node's other parents to it."""
    pointers = with_root(pointers, _min_parents(pointers), "node", "least")
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return pointers.select(child.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(pointers: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = pointers.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    is_unresolved = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )
