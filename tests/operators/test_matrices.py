import itertools
import math
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tallyworks.operators import matrices
from tallyworks.operators.kmeans import kmeans
from tallyworks.operators.neighbours import approx_nearest_neighbours
from tests.support import assert_rows, make_df, collect_rows

KEY = ["key"]


def table(spark, *samples):
    """Build a DataFrame with one key per sample. Row numbers have gaps after the first eight rows."""
    rows = [
        (key, row_no(index), list(vals))
        for key, sample in enumerate(samples)
        for index, vals in enumerate(sample)
    ]
    return make_df(spark, "key INT, row_no BIGINT, vals ARRAY<BIGINT>", rows)


def row_no(index):
    return index if index < 8 else 3 * index


def squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_cartesian_product_matches_itertools(spark):
    samples = [[[1, 1, 2], [9], [4, 5]], [[7]], [[1, 2], []], [list(range(30))] * 3]
    expected = [
        (key, index, list(combination))
        for key, sample in enumerate(samples)
        for index, combination in enumerate(itertools.product(*sample))
    ]
    assert_rows(matrices.cartesian_product(table(spark, *samples), KEY), expected)


def test_cartesian_product_raises_on_size_overflow_unless_empty(spark):
    assert matrices.cartesian_product(table(spark, [[0, 1]] * 70 + [[]]), KEY).isEmpty()
    with pytest.raises(Exception, match="more combinations"):
        matrices.cartesian_product(table(spark, [[0, 1]] * 70), KEY).count()


def test_diagonal_product_skips_zeros_and_avoids_integer_overflow(spark):
    large_value = 4_000_000_000
    samples = (
        [[2, 9, 9], [9, 0, 9], [9, 9, -3], [9, 9, 9]],
        [[0]],
        [[large_value] * 3] * 3,
    )
    assert_rows(
        matrices.diagonal_product(table(spark, *samples), KEY),
        [(0, 2, -6.0), (1, 0, 1.0), (2, 3, float(large_value**3))],
    )


def test_rows_must_overlap_every_required_row(spark):
    df = table(spark, [[1, 2], [2, 4], [3]], [[1]], [[1]])
    required_df = table(spark, [[2, 3], [3, 4]], [[]])
    assert_rows(
        matrices.rows_overlapping_all(df, required_df, KEY),
        [(0, 1, [2, 4]), (0, 2, [3]), (2, 0, [1])],
    )


def test_nearest_rows_ranks_distances_beyond_double_precision(spark):
    offset = 4_000_000_000
    x = table(spark, [[offset, 2], [offset, 1], [-offset, 1], [offset, 0], [5]])
    y = table(spark, [[0, 0]])
    assert_rows(
        matrices.nearest_rows(x, y, KEY, 3).select("place", "x_row"),
        [(1, 3), (2, 1), (3, 2)],
    )


def exact_kmeans(points, initial_centroids, iterations):
    """Run Lloyd's algorithm with rational arithmetic and return each point's cluster ID and centroid distance."""
    centroids = dict(enumerate(initial_centroids))
    for _ in range(iterations + 1):
        candidates_by_point = [
            [
                (squared_distance(p, c), cluster_id)
                for cluster_id, c in centroids.items()
                if len(c) == len(p)
            ]
            for p in points
        ]
        assignments = [
            min(candidates, default=None) for candidates in candidates_by_point
        ]
        for cluster_id in centroids:
            if members := [
                point
                for point, assignment in zip(points, assignments)
                if assignment and assignment[1] == cluster_id
            ]:
                centroids[cluster_id] = [
                    Fraction(sum(coords), len(members)) for coords in zip(*members)
                ]
    return {
        index: (assignment[1], math.sqrt(assignment[0]))
        for index, assignment in enumerate(assignments)
        if assignment
    }


@pytest.mark.parametrize(
    ("block_rows", "iterations"),
    [(4096, 10), (16, 10), (16, 2), (1, 2)],
    ids=["one block", "many blocks", "stopped early", "more centres than a block"],
)
def test_kmeans_matches_exact_reference(spark, block_rows, iterations):
    rng = Random(8)

    def generate_points(count, num_dims, centre=0, spread=9):
        return [
            [centre + rng.randint(-spread, spread) for _ in range(num_dims)]
            for _ in range(count)
        ]

    samples = [
        (generate_points(90, 2), generate_points(4, 2)),
        (
            generate_points(40, 3, centre=2**60, spread=2),
            generate_points(3, 3, centre=2**60, spread=2),
        ),
        (
            generate_points(3, 1)
            + generate_points(30, 2)
            + generate_points(2, 5)
            + [[]] * 20,
            [[0, 0], [0, 0], [900, 900], [1], [], []],
        ),
        (generate_points(3, 2), []),
    ]
    expected = [
        (key, row_no(index), *result)
        for key, (points, initial_centroids) in enumerate(samples)
        for index, result in exact_kmeans(points, initial_centroids, iterations).items()
    ]
    points, initial_centroids = (
        table(spark, *point_sets) for point_sets in zip(*samples)
    )
    assert_rows(
        kmeans(points, initial_centroids, KEY, iterations, block_rows), expected
    )


def test_approx_nearest_neighbours_is_exact_for_small_samples(spark):
    large_value = 2**62
    samples = (
        [[1, 1], [9, 9], [1, 1], [4]],
        [[large_value], [large_value + 3], [-large_value], [-large_value - 1]],
        [[], []],
        [[7]],
    )
    assert_rows(
        approx_nearest_neighbours(table(spark, *samples), KEY),
        [
            (0, 0, 2, 0.0),
            (0, 1, 0, 128**0.5),
            (0, 2, 0, 0.0),
            (2, 0, 1, 0.0),
            (2, 1, 0, 0.0),
        ]
        + [(1, 0, 1, 3.0), (1, 1, 0, 3.0), (1, 2, 3, 1.0), (1, 3, 2, 1.0)],
    )


def test_approx_nearest_neighbours_meets_accuracy_target_for_large_samples(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    clustered = rng.integers(-200, 200, (9, 8))[
        rng.integers(0, 9, 1500)
    ] + rng.integers(-9, 9, (1500, 8))
    uniform = rng.integers(-500, 500, (1500, 12))
    identical = np.ones((257, 2), int)
    samples = [clustered + 4_000_000_000, uniform, identical, np.ones((200, 0), int)]
    rows = collect_rows(
        approx_nearest_neighbours(
            table(spark, *[sample.tolist() for sample in samples]), KEY, leaf_rows=128
        )
    )
    assert sorted(row[:2] for row in rows) == [
        (key, row_no(index)) for key, s in enumerate(samples) for index in range(len(s))
    ]
    for key, sample in enumerate(samples):
        index_by_row_no = {row_no(index): index for index in range(len(sample))}
        distances = np.linalg.norm(sample[:, None] - sample, axis=2) + np.diag(
            [np.inf] * len(sample)
        )
        pairs = [
            (index_by_row_no[row], index_by_row_no[neighbour], distance)
            for sample_key, row, neighbour, distance in rows
            if sample_key == key
        ]
        assert all(
            row != neighbour and math.isclose(distance, distances[row, neighbour])
            for row, neighbour, distance in pairs
        )
        assert (
            np.mean(
                [distance <= 1.2 * distances[row].min() for row, _, distance in pairs]
            )
            >= 0.9
        )
