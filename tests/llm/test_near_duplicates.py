import random

import numpy as np
import pytest

from tallyworks.llm import hyperminhash, queries, sql
from tallyworks.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    brute_force_clusters,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_matches_sql


def shingles(text):
    words = tokenize(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def sketch_pairs(set_size, intersection_size, num_pairs):
    hashes = np.random.default_rng(set_size).integers(
        2**64, size=(num_pairs, 2 * set_size - intersection_size), dtype=np.uint64
    )
    set_indices = np.repeat(np.arange(num_pairs), set_size)
    return [
        hyperminhash.registers(side.ravel(), set_indices, num_pairs)
        for side in (hashes[:, :set_size], hashes[:, -set_size:])
    ]


@pytest.mark.parametrize(("size", "common"), [(9, 8), (180, 160), (4500, 4000)])
def test_register_and_band_match_rates_track_jaccard_similarity(size, common):
    a, b = sketch_pairs(size, common, 200)
    sizes = np.full(200, size)
    assert hyperminhash.estimate_jaccard(a, b, sizes, sizes)[0].mean() == pytest.approx(
        0.8, abs=0.01
    )
    band_matches = hyperminhash.band_hashes(a, 42, 6) == hyperminhash.band_hashes(
        b, 42, 6
    )
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.02)


def test_jaccard_estimate_corrects_for_random_collisions():
    a, b = sketch_pairs(1000, 0, 4000)
    sizes = np.full(4000, 1000)
    assert (a == b)[a > 0].sum() == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), rel=0.15
    )
    assert abs(hyperminhash.estimate_jaccard(a, b, sizes, sizes)[0].mean()) < 1e-4


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_clusters_match_brute_force(spark, as_if_large, threshold):
    rng = random.Random(7)
    base = generate_text(rng, 140)
    template = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "one two three",
        long_text,
        apply_random_edits(rng, long_text, 20),
        *[base] * 20,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(120)]
    texts += [
        template + " " + generate_text(rng, rng.randint(6, 30)) for _ in range(80)
    ]
    edited_text = generate_text(rng, 100)
    texts += [edited_text := apply_random_edits(rng, edited_text, 1) for _ in range(40)]
    # These pairs share 17/20 and 16/20 shingles, exactly matching the two Jaccard thresholds.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("ppqq", (21, 24, 20, 24))
    ]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    component_ids = brute_force_clusters(shingle_sets, threshold)
    rows = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts), float(threshold))
    )
    assert [row[2:] for row in rows] == [
        (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_handles_null_ids_and_duplicate_rows(spark):
    texts = ["a b", "a b", "c d", "C  D", "a b", "e", None]
    ids = [1, 1, 2, 2, None, None, None]
    rows = find_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    ).collect()
    actual = [(row.doc_id, row.component_id, row.kept) for row in rows]
    expected = (
        [(1, 1, True)] * 2
        + [(2, 2, True), (2, 2, False), (None, 1, False)]
        + [(None, None, True)] * 2
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_sql(spark, sample_tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_tables),
        sample_tables,
        sql.NEAR_DUPLICATE_GROUPS,
    )
