from collections import Counter
from itertools import pairwise
from random import Random

from tallyworks.operators.components import (
    connected_components,
    components_by_shared_group,
)
from tallyworks.session import settings
from tests.support import assert_rows, make_df


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())
    return [
        (node, component_id, sizes[component_id])
        for node, component_id in labels.items()
    ]


def test_connected_components_match_reference_with_small_batches(spark):
    rng = Random(6)
    nodes = [2**63 - 1, -(2**63), *rng.sample(range(-1000, 1000), 700)]
    chain = list(pairwise(nodes[:300]))
    star = [(nodes[300], node) for node in nodes[300:450]]
    edges = (
        chain
        + star
        + [tuple(rng.choices(nodes[450:], k=2)) for _ in range(130)]
        + chain[:5]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
        result = connected_components(
            make_df(spark, "node BIGINT", zip(nodes)),
            make_df(spark, "a BIGINT, b BIGINT", edges),
            60,
        )
    assert_rows(result, reference_components(nodes, edges))


def test_members_are_linked_through_shared_groups(spark):
    memberships = make_df(
        spark,
        "who BIGINT, what STRING",
        [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (1, "c")],
    )
    assert_rows(
        components_by_shared_group(memberships, "who", "what"),
        [(3, 3, 3), (5, 3, 3), (9, 3, 3), (1, 1, 1)],
    )
