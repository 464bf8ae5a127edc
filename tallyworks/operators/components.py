"""Connected components by randomised contraction, following Bögeholz, Brand and Todor (ICDE 2020).

Each iteration assigns every node a leader: the node with the smallest hash in any of its task-local
components. The graph is then contracted onto the leaders. On average this removes at least a constant fraction
of the nodes, so even a long chain converges in O(log n) iterations, and most graphs need two or three.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.joins import skew_join
from tallyworks.sources.folders import advance_state, materialize, release

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_CHUNK = 1 << 20

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its component, using hooking and pointer jumping."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        labels_differ = labels[a] != labels[b]
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
    return labels


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _propose_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the node with the smallest hash in its local component."""
    a, b, a_hash, b_hash = (column.to_numpy() for column in edges.columns)
    # Hashing a single 64-bit integer is collision-free, so indexing the hashes also indexes the nodes.
    _, first_indices, node_indices = np.unique(
        np.concatenate([a_hash, b_hash]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "offer": nodes[
                _min_component_labels(*np.split(node_indices, 2), len(nodes))
            ],
        }
    )


def _elect_leaders(edges: DataFrame, iteration: int, chunk_size: int) -> DataFrame:
    """Select each node's ``leader``: the candidate with the smallest hash across all chunks."""
    hashed = edges.select(
        "a", "b", F.xxhash64(F.lit(iteration), "a"), F.xxhash64(F.lit(iteration), "b")
    )
    candidates = hashed.mapInArrow(
        lambda batches: map(_propose_leaders, _iter_chunks(batches, chunk_size)),
        "node BIGINT, offer BIGINT",
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(iteration), "offer")).alias("leader")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    endpoints = F.least("a", "b").cast("bigint").alias("a"), F.greatest("a", "b").cast(
        "bigint"
    ).alias("b")
    return non_loop_edges.select(*endpoints).distinct()


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are unchanged."""
    lookup = leaders.select(F.col("node").alias(column), F.col("leader").alias("_next"))
    joined = skew_join(df, lookup, [column], "left", skewed_like=skewed_like)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each integer ``node`` with its ``component`` (the smallest node ID in it) and the component's ``size``.

    ``edges`` must have the columns ``a`` and ``b``.
    """
    leader_maps = [nodes.select("node", F.col("node").alias("leader"))]
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, len(leader_maps), chunk_size))
        edges = advance_state(
            edges,
            lambda current: _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(current, "a", leaders), "b", leaders, current
                )
            ),
        )
        leader_maps.append(leaders)
    # Compose the leader mappings in reverse, smallest first, to keep the total work linear.
    roots = leader_maps.pop()
    while leader_maps:
        roots = advance_state(
            roots,
            lambda current: _replace_with_leaders(leader_maps[-1], "leader", current),
        )
        release(leader_maps.pop())
    aggregates = {"component": F.min("node"), "size": F.count("*")}
    return with_group_aggregates(
        roots, ["leader"], aggregates, spread_by=["node"]
    ).drop("leader")


def components_by_shared_group(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Find connected components of members, treating members of the same group as connected.

    Each member is linked only to its group's smallest member, which gives the same components as linking all pairs.
    """
    star_edges = with_group_aggregates(
        memberships.select(member_col, group_col),
        [group_col],
        {"b": F.min(member_col)},
        spread_by=[member_col],
    )
    nodes = memberships.select(F.col(member_col).alias("node")).distinct()
    return connected_components(
        nodes, star_edges.select(F.col(member_col).alias("a"), "b")
    )
