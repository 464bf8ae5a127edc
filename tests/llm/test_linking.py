import random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import union_find
from tallyworks.llm.frames import store
from tallyworks.llm.linking import Linker, choose_lsh_params, find_shared_buckets
from tests.llm.corpus import brute_force_clusters
from tests.support import make_df, collect_rows


def make_linker(spark, shingle_sets, **options) -> Linker:
    """Build a Linker with all shingle sets in a single LSH bucket."""
    nodes_df = make_df(
        spark,
        "node BIGINT, content ARRAY<BIGINT>",
        [(node, list(hashes)) for node, hashes in shingle_sets.items()],
    )
    signatures_df = nodes_df.selectExpr("*", "array(0L) AS buckets", "0L AS tag")
    items_df = store(
        find_shared_buckets(signatures_df).join(signatures_df.drop("buckets"), "node")
    )
    return Linker(items_df, 0.8, lambda a, b: a == b, **options)


def get_component_min_ids(nodes, forest) -> dict:
    roots = {node: node for node in nodes} | dict(
        collect_rows(forest.select("node", "root"))
    )
    min_id_by_root = {root: node for node, root in sorted(roots.items(), reverse=True)}
    return {node: min_id_by_root[root] for node, root in roots.items()}


def shingles(rng, count) -> list[int]:
    return [rng.getrandbits(64) - 2**63 for _ in range(count)]


def test_lsh_params_maximize_band_size_within_false_negative_rate():
    assert choose_lsh_params(256, 0.85, 1e-5) == (36, 7)
    assert choose_lsh_params(256, 0.8, 1e-5) == (42, 6)
    assert choose_lsh_params(256, 1, 1e-5) == (1, 256)


def test_union_find_merges_long_chains_and_large_stars(spark, as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    forest = union_find.flatten(
        make_df(spark, "node BIGINT, root BIGINT", [(5000, 6000), (6000, 6001)])
    )
    forest = union_find.union_sets(forest, make_df(spark, "a BIGINT, b BIGINT", edges))
    star = [*range(1000, 3000), 5000, 6000, 6001]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys(star, 1000) | {7000: 7000}
    assert get_component_min_ids(expected, forest) == expected


@pytest.mark.parametrize(
    "few_outsiders", [0, 10_000], ids=["by rare shingles", "by tiles"]
)
def test_large_bucket_clusters_match_brute_force(spark, few_outsiders):
    rng = random.Random(1)
    core = shingles(rng, 40)
    extras = shingles(rng, 60)
    shingle_sets = {
        n: {
            *rng.sample(core, rng.randint(28, 38)),
            *rng.sample(extras, rng.randint(0, 6)),
        }
        for n in range(700)
    }
    expected = brute_force_clusters(shingle_sets, "0.8")
    assert 300 < len(set(expected.values())) < 650
    assert (
        get_component_min_ids(
            shingle_sets,
            make_linker(spark, shingle_sets, few_outsiders=few_outsiders).forest(),
        )
        == expected
    )


def test_shared_template_alone_does_not_create_candidate_pairs(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(2), []
    template = shingles(rng, 40)
    shingle_sets = {node: {*template, *shingles(rng, 6)} for node in range(3000)}
    shingle_sets[3000] = shingle_sets[17] - {template[0]}

    def spy_tiled_comparison(self, entries, original=Linker._meet_in_tiles):
        max_bucket_sizes.append(entries.agg(F.max("members")).first()[0] or 0)
        return original(self, entries)

    monkeypatch.setattr(Linker, "_meet_in_tiles", spy_tiled_comparison)
    assert get_component_min_ids(
        shingle_sets, make_linker(spark, shingle_sets).forest()
    ) == {node: node for node in shingle_sets} | {3000: 17}
    assert max(max_bucket_sizes) <= 2


def test_deduplicates_buckets_and_prunes_candidate_pairs(spark):
    rows = [
        (1, [10, 11, 12], 0),
        (2, [10, 11, 12], 0),
        (3, [12, 13], 7),
        (4, [13, 14], 8),
        (5, [15], 0),
    ]
    signatures_df = make_df(
        spark, "node BIGINT, buckets ARRAY<BIGINT>, tag BIGINT", rows
    )
    signatures_df = signatures_df.union(
        spark.range(100, 20_000).selectExpr("id", "array(id)", "0L")
    )

    def collect_bucket_members(shared_df) -> list[list[int]]:
        buckets = shared_df.select(
            "node", F.explode("buckets").alias("bucket")
        ).groupBy("bucket")
        return sorted(
            sorted(nodes) for _, nodes in buckets.agg(F.collect_list("node")).collect()
        )

    assert collect_bucket_members(find_shared_buckets(signatures_df)) == [
        [1, 2],
        [1, 2, 3],
        [3, 4],
    ]
    assert collect_bucket_members(
        find_shared_buckets(signatures_df, lambda a, b: a == b)
    ) == [[1, 2], [1, 2, 3]]
