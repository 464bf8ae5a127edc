"""Tests on small examples with known results."""

import pytest

from tallyworks.operators import matrices, sequences
from tallyworks.plans.series.jobs import distribution_report
from tests.support import assert_rows, make_df

# Frequency table for 77 breakfast cereals: calories per serving -> number of cereals.
CALORIES = {
    50: 3,
    70: 2,
    80: 1,
    90: 7,
    100: 17,
    110: 29,
    120: 10,
    130: 2,
    140: 3,
    150: 2,
    160: 1,
}


def make_vector_df(spark, *values):
    return make_df(
        spark,
        "key INT, pos BIGINT, val BIGINT",
        [(0, pos, val) for pos, val in enumerate(values)],
    )


def make_matrix_df(spark, *rows):
    return make_df(
        spark,
        "key INT, row_no BIGINT, vals ARRAY<BIGINT>",
        [(0, i, row) for i, row in enumerate(rows)],
    )


def test_distribution_report_on_cereal_calories(spark):
    calories_df = make_vector_df(
        spark, *[calories for calories, count in CALORIES.items() for _ in range(count)]
    )
    assert distribution_report(calories_df).first().asDict() == pytest.approx(
        {"n": 77, "mean": 106.883117, "mean_gap": 46.883117, "std": 19.357185}
        | {"p3": 55.6, "p4": 70, "p5": 70, "p10": 90, "p25": 100, "median": 110}
        | {"first_percentile_above": 4, "percent_above": 96.103896}
    )


def test_sequence_operators(spark):
    columns = ["key"], "pos", "val"
    assert_rows(
        sequences.max_after_zero(
            make_vector_df(spark, 6, 2, 0, 3, 0, 0, 5, 7, 0), *columns
        ),
        [(0, 5)],
    )
    runs = sequences.run_length_encode(
        make_vector_df(spark, 2, 2, 2, 3, 3, 3, 5), *columns
    )
    assert_rows(runs.select("val", "run_length"), [(2, 3), (3, 3), (5, 1)])
    permutations = make_vector_df(spark, 1, 2, 2, 4), make_vector_df(spark, 4, 2, 1, 2)
    assert_rows(sequences.same_multiset(*permutations, ["key"], "val"), [(0, True)])


def test_matrix_operators(spark):
    matrix_df = make_matrix_df(spark, [1, 0, 1], [2, 0, 2], [3, 0, 3], [4, 4, 4])
    assert_rows(matrices.diagonal_product(matrix_df, ["key"]), [(0, 2, 3.0)])
    assert_rows(
        matrices.non_constant_rows(make_matrix_df(spark, [2, 2, 3], [3, 3, 3])),
        [(0, 0, [2, 2, 3])],
    )
    product_df = matrices.cartesian_product(
        make_matrix_df(spark, [1, 2, 3], [4, 5], [6, 7]), ["key"]
    )
    assert_rows(
        product_df.filter("combination_no NOT BETWEEN 1 AND 10"),
        [(0, 0, [1, 4, 6]), (0, 11, [3, 5, 7])],
    )
