from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.groups import (
    filter_groups,
    groups_with_distinct,
    rows_at_max,
    value_counts,
)
from tallyworks.operators.learning import area_under_roc
from tallyworks.operators.percentiles import (
    compare_with_benchmark,
    describe,
    percentiles,
)
from tallyworks.operators.sketches import (
    approximate_percentiles,
    distinct_rollup,
    frequent_values,
)
from tests.support import assert_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def measurements():
    rng = Random(3)
    rows = [
        (rng.choice([0, 0, rng.randrange(30)]), rng.randrange(-40, 200) / 4)
        for _ in range(900)
    ]
    return [*rows, (99, 1.0)]


def test_describe_matches_pandas(spark, measurements, as_if_large):
    expected = (
        pd.DataFrame(measurements)
        .groupby(0)[1]
        .describe()
        .astype(object)
        .replace({np.nan: None})
    )
    df = make_df(spark, "key INT, x DOUBLE", [*measurements, (0, None), (100, None)])
    assert_rows(
        describe(df, "x", ["key"]),
        [(key, int(count), *stats) for key, count, *stats in expected.itertuples()]
        + [(100, 0, *[None] * 7)],
    )


def test_percentiles_match_numpy(spark, measurements, as_if_large):
    percents = [0, 0.1, 33.3, 50, 99, 100]
    result = percentiles(
        make_df(spark, "key INT, x DOUBLE", measurements),
        "x",
        {f"p{index}": p for index, p in enumerate(percents)},
    )
    assert_rows(
        result, [np.percentile([x for _, x in measurements], percents).tolist()]
    )


def test_stddev_is_numerically_stable_for_large_values(spark):
    stats_df = describe(
        make_df(spark, "x BIGINT", [(10**15 + x,) for x in (1, 2, 4, 4, 9, 9, 9)]), "x"
    )
    assert stats_df.first()["std"] == pytest.approx(
        np.std([1, 2, 4, 4, 9, 9, 9], ddof=1), rel=1e-12
    )


def first_percent_above(values, benchmark):
    sorted_values = [*sorted(values), max(values)]
    for percent in range(101):
        rank, remainder = divmod((len(values) - 1) * percent, 100)
        value = sorted_values[rank] + (
            sorted_values[rank + 1] - sorted_values[rank]
        ) * Fraction(remainder, 100)
        if value > benchmark:
            return percent, float(value)
    return None, None


@pytest.mark.parametrize("benchmark", [60, 59.5])
def test_first_percentile_above_matches_brute_force(spark, as_if_large, benchmark):
    rng = Random(5)
    groups = [
        rng.choices([0, 10, 35, 50, 59, 60, 61, 70, 100, 160], k=rng.randint(1, 12))
        for _ in range(300)
    ]
    df = make_df(
        spark,
        "key INT, x BIGINT",
        [(key, x) for key, group in enumerate(groups) for x in group],
    )
    result = compare_with_benchmark(df, "x", benchmark, {}, ["key"])
    assert_rows(
        result.select("key", "first_percentile_above", "percentile_value"),
        [
            (key, *first_percent_above(group, benchmark))
            for key, group in enumerate(groups)
        ],
    )


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Return values whose cardinality exceeds sketch capacity, some too large to represent exactly as doubles."""
    uniform = F.pmod(F.xxhash64("id"), F.lit(10**9)) / 10**9
    value = F.when(F.col("id") % 2 == 0, F.exp(7 * uniform).cast("bigint")).otherwise(
        F.col("id") + 2**60
    )
    return spark.range(0, 400_000, numPartitions=6).select(value.alias("x"))


def test_approximate_percentiles_are_within_rank_error_bound(long_tailed):
    values = np.sort(long_tailed.toArrow()["x"].to_numpy())
    estimates = sorted(
        collect_rows(approximate_percentiles(long_tailed, "x", range(1, 100)))
    )
    assert [p for p, _, _ in estimates] == list(range(1, 100))
    for p, estimate, n in estimates:
        lower_rank = np.searchsorted(values, estimate)
        upper_rank = np.searchsorted(values, estimate, "right")
        assert n == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (p / 100 + 0.001) * n and upper_rank >= (p / 100 - 0.001) * n
        )


def test_frequent_values_finds_all_heavy_hitters_with_bounded_count_error(long_tailed):
    counts = Counter(long_tailed.toArrow()["x"].to_pylist())
    n = counts.total()
    estimates = {
        value: estimate
        for value, estimate, _ in collect_rows(frequent_values(long_tailed, "x", 0.002))
    }
    assert (
        estimates.keys()
        >= {value for value, count in counts.items() if count >= 0.002 * n}
        != set()
    )
    assert all(
        counts[value] >= 0.001 * n
        and abs(estimates[value] - counts[value]) < 0.00025 * n
        for value in estimates
    )


def test_sketches_return_no_rows_for_empty_input(long_tailed):
    empty_df = long_tailed.where("x < 0")
    assert (
        approximate_percentiles(empty_df, "x", [50]).isEmpty()
        and frequent_values(empty_df, "x", 0.1).isEmpty()
    )


def test_distinct_rollup_merges_estimates_across_periods(spark):
    visits = spark.range(300_000).selectExpr(
        "id % 2 AS key", "id % 3 AS period", "pmod(xxhash64(id), 70000) AS who"
    )
    exact_df = (
        visits.rollup("key", "period")
        .agg(F.count("*"), F.count_distinct("who"))
        .where("key IS NOT NULL")
    )
    expected = {
        (key, period): counts for key, period, *counts in collect_rows(exact_df)
    }
    estimates = collect_rows(distinct_rollup(visits, ["key"], "period", "who"))
    assert len(estimates) == len(expected)
    for key, period, count, estimate in estimates:
        assert count == expected[key, period][0] and estimate == pytest.approx(
            expected[key, period][1], rel=0.03
        )


def test_area_under_roc_matches_pairwise_concordance(spark, as_if_large):
    rng = Random(2)
    samples = [
        (score, rng.random() < (score or 0) / 20)
        for score in rng.choices([None, *range(20)], k=300)
    ]
    positive_scores, negative_scores = (
        [
            -1 if score is None else score
            for score, label in samples
            if label == target_label
        ]
        for target_label in (True, False)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert_rows(
        area_under_roc(make_df(spark, "s INT, l BOOLEAN", samples), "s", "l"),
        [(300, u_statistic / len(positive_scores) / len(negative_scores))],
    )


def test_group_operators(spark, as_if_large):
    df = make_df(
        spark,
        "key STRING, x INT",
        [("a", 1), ("a", 3), ("a", 3), ("b", 2), ("b", None), (None, 9)],
    )
    assert_rows(rows_at_max(df, "x"), [(None, 9)])
    assert_rows(
        rows_at_max(df, "x", ["key"]), [("a", 3), ("a", 3), ("b", 2), (None, 9)]
    )
    assert_rows(filter_groups(df, ["key"], F.min("x") > 1), [("b", 2), ("b", None)])
    assert_rows(groups_with_distinct(df, ["key"], "x", 2), [("a",)])
    assert collect_rows(value_counts(df, ["key"])) == [
        ("key", "a", 3, 0.6),
        ("key", "b", 2, 0.4),
    ]
