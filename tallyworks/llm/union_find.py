"""Union-find on DataFrames, using hooking and pointer jumping (Shiloach and Vishkin, 1982).

A *forest* has one row of ``node`` and ``root`` for every non-root node. Only materialized tables are joined,
so Spark splits the rows of a large set across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.frames import store
from tallyworks.sources.folders import release


def find(
    df: DataFrame, forest: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Look up the root of each row's node and write it to ``root_col``, which may be the same as ``node_col``."""
    parents = forest.select(
        F.col("node").alias(node_col), F.col("root").alias("_parent")
    )
    return (
        df.join(parents, node_col, "left")
        .withColumn(root_col, F.coalesce("_parent", node_col))
        .drop("_parent")
    )


def flatten(parents: DataFrame) -> DataFrame:
    """Compress the acyclic parent pointers in ``root`` into a materialized forest. Each iteration halves all paths."""
    forest = store(parents)
    while True:
        compressed = store(
            find(forest.select("node", F.col("root").alias("parent")), forest, "parent")
        )
        release(forest)
        forest = compressed
        if forest.filter(F.col("root") != F.col("parent")).isEmpty():
            return forest


def _resolve_edges_to_roots(edges: DataFrame, forest: DataFrame) -> DataFrame:
    return store(
        find(find(edges, forest, "a", "a"), forest, "b", "b").filter(
            F.col("a") != F.col("b")
        )
    )


def union_sets(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the sets of ``a`` and ``b`` for each edge. The result replaces the input forest, which may be released.

    Every root hooks onto its smallest neighbour with a lower id. A root that neither hooks nor is hooked onto has a
    smaller neighbour in the next iteration, so the number of roots with edges at least halves every two iterations.
    """
    edges = _resolve_edges_to_roots(edges, forest)
    while not edges.isEmpty():
        hooks = flatten(
            edges.groupBy(F.greatest("a", "b").alias("node")).agg(
                F.min(F.least("a", "b")).alias("root")
            )
        )
        stale_dfs = forest, edges, hooks
        reparented = find(forest, hooks, "root").select("node", "root")
        forest = store(reparented.union(hooks.select("node", "root")))
        edges = _resolve_edges_to_roots(edges, hooks)
        release(*stale_dfs)
    release(edges)
    return forest
