from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import sequences
from tests.support import assert_rows, make_df

POINTS_SCHEMA = "key INT, pos BIGINT, val BIGINT"


def make_vectors_df(spark, *vectors):
    return make_df(
        spark,
        POINTS_SCHEMA,
        [
            (key, pos, val)
            for key, vector in enumerate(vectors)
            for pos, val in enumerate(vector)
        ],
    )


@pytest.fixture(scope="module")
def points():
    """Return (key, pos, val) rows for vectors with long runs, gaps, nulls and negative positions."""
    rng, rows = Random(4), []
    for key in range(25):
        value = 0
        for pos in range(rng.randint(-9, 3), rng.randint(4, 70)):
            value = rng.choice([0, 1, 2, None]) if rng.random() < key / 40 else value
            rows += [(key, pos, value)] * (rng.random() < 0.95)
    return rows


@pytest.mark.parametrize("span", [1, 4, 1000])
def test_run_length_encode_is_independent_of_bucket_boundaries(spark, points, span):
    expected = []
    for key, vector in groupby(points, lambda point: point[0]):
        runs = groupby(
            enumerate(vector), lambda entry: (entry[1][1] - entry[0], entry[1][2])
        )
        for run_number, (_, run) in enumerate(runs, start=1):
            run_points = [point for _, point in run]
            expected.append(
                (key, run_number, run_points[0][1], run_points[0][2], len(run_points))
            )
    assert_rows(
        sequences.run_length_encode(
            make_df(spark, POINTS_SCHEMA, points), ["key"], "pos", "val", span
        ),
        expected,
    )


def test_frequency_encode_ranks_by_first_occurrence_and_by_value(
    spark, points, as_if_large
):
    non_null_points = [point for point in points if point[2] is not None]
    expected = []
    for key, vector in groupby(non_null_points, lambda point: point[0]):
        vector = list(vector)
        counts = Counter(val for _, _, val in vector)
        for occurrence_rank, val in enumerate(counts, start=1):
            first_pos = min(pos for _, pos, other in vector if other == val)
            expected.append(
                (
                    key,
                    val,
                    counts[val],
                    first_pos,
                    occurrence_rank,
                    sorted(counts).index(val) + 1,
                )
            )
    assert_rows(
        sequences.frequency_encode(
            make_df(spark, POINTS_SCHEMA, non_null_points),
            ["key"],
            "pos",
            "val",
            span=4,
        ),
        expected,
    )


def test_non_consecutive_repeat_starts_new_run(spark):
    runs = sequences.run_length_encode(
        make_vectors_df(spark, [7, 7, 4, 7]), ["key"], "pos", "val"
    )
    assert_rows(runs, [(0, 1, 0, 7, 2), (0, 2, 2, 4, 1), (0, 3, 3, 7, 1)])


def test_max_after_zero_requires_consecutive_positions(spark):
    df = make_vectors_df(spark, [9, 0, 0, 4, 8, 0], [0, -3], [5, 0], [0, 1, 9]).filter(
        "key < 3 OR pos <> 1"
    )
    assert_rows(
        sequences.max_after_zero(df, ["key"], "pos", "val"),
        [(0, 4), (1, -3), (2, None), (3, None)],
    )


def test_replace_max_replaces_all_occurrences(spark):
    replaced = sequences.replace_max(
        make_vectors_df(spark, [2, 9, 9], [-5, -1]), ["key"], "pos", "val", "new"
    )
    assert_rows(
        replaced.select("key", "pos", "new"),
        [(0, 0, 2), (0, 1, 0), (0, 2, 0), (1, 0, -5), (1, 1, 0)],
    )


def test_match_multisets_handles_fingerprint_collisions(spark, monkeypatch):
    original_fingerprint = sequences._fingerprint
    monkeypatch.setattr(
        sequences,
        "_fingerprint",
        lambda value, attempt: (
            original_fingerprint(value, attempt) if attempt else F.lit(0)
        ),
    )
    df = make_vectors_df(spark, [3, 8, 8, 5], [3, 8, 5, 5], [5, 8, 3, 8], [3])
    assert_rows(
        sequences.match_multisets(df, "key", "val"),
        [(0, 4, 0, 2), (1, 4, 1, 1), (2, 4, 0, 2), (3, 1, 3, 1)],
    )


def test_same_multiset_compares_tables_per_key(spark):
    left = make_vectors_df(spark, [3, 8, 8], [3, 8, 8], [1])
    right = make_vectors_df(spark, [8, 3, 8], [3, 3, 8])
    assert_rows(
        sequences.same_multiset(left, right, ["key"], "val"),
        [(0, True), (1, False), (2, False)],
    )
