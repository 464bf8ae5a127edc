import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyworks.operators.expansion import replicate_rows
from tallyworks.operators.ordering import (
    number_by_position,
    number_rows,
    salted_sort,
    with_global_index,
    with_preceding_sum,
)
from tallyworks.operators.ranking import top_k, top_k_with_ties
from tallyworks.session import settings
from tests.support import assert_rows, make_df, get_executed_plan, collect_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with many small groups and two large ones (null and 5) that each span several partitions."""
    row_id = F.col("id")
    group = F.when(row_id % 3 == 0, 5).when(row_id % 3 == 1, row_id % 40)
    return spark.range(3000).select(
        group.alias("group"), "id", (F.xxhash64("id") % 50).alias("score")
    )


def get_partition_sizes(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_preceding_sum_and_aggregates_match_window_functions(rows, as_if_large):
    order_by = [F.desc("score"), "id"]
    score = F.col("score")
    window = Window.partitionBy("group")
    expected = rows.select(
        "*",
        F.sum(score).over(window.orderBy(*order_by)) - score,
        F.min("id").over(window),
    )
    result = with_preceding_sum(
        rows, ["group"], order_by, score, "before", {"first": (F.min, F.col("id"))}
    )
    assert_rows(result, collect_rows(expected))


def test_number_rows_splits_large_group_across_partitions(spark, as_if_large):
    single_group_df = spark.range(20_000).withColumn("group", F.col("id") * 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = number_rows(single_group_df, ["group"], ["id"], "number").filter(
            "number = id + 1"
        )
        sizes = get_partition_sizes(numbered_df)
    assert sum(sizes) == 20_000 and max(sizes) < 2_000


def test_number_by_position_matches_row_number_across_buckets(rows, as_if_large):
    df = rows.filter("group IS NOT NULL").withColumn("id", F.col("id") - 1000)
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy("group").orderBy("id"))
    )
    assert_rows(
        number_by_position(df, ["group"], "id", "number", span=64),
        collect_rows(expected),
    )


def test_global_index_is_contiguous_across_partitions(rows, as_if_large):
    sorted_rows = sorted(collect_rows(rows), key=lambda row: (row[2], row[1]))
    assert_rows(
        with_global_index(rows, ["score", "id"], "at"),
        [(*row, index) for index, row in enumerate(sorted_rows)],
    )


def test_salted_sort_distributes_equal_keys_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 8000, numPartitions=8).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("x")
    )
    sorted_df = salted_sort(skewed_df, ["x"])
    assert collect_rows(sorted_df) == sorted(collect_rows(skewed_df))
    assert max(get_partition_sizes(sorted_df)) < 4000


@pytest.mark.parametrize(
    ("scores", "dense", "places"),
    [
        ([5, 5, 4, 3, 3], False, [1, 1, 3]),
        ([5, 4, 3, 3], False, [1, 2, 3, 3]),
        ([5, 5, 4, 3, 3, 2], True, [1, 1, 2, 3, 3]),
        ([1, None, None], False, [1, 2, 2]),
    ],
)
def test_top_k_with_ties_keeps_tied_rows(spark, scores, dense, places):
    assert_rows(
        top_k_with_ties(
            make_df(spark, "score INT", zip(scores)), "score", 3, dense=dense
        ),
        zip(places, scores),
    )


def test_top_k_with_ties_per_group_matches_window_rank(rows, as_if_large):
    ranked = rows.select(
        F.rank()
        .over(Window.partitionBy("group").orderBy(F.desc("score")))
        .alias("place"),
        "*",
    )
    assert_rows(
        top_k_with_ties(rows, "score", 3, ["group"]),
        collect_rows(ranked.filter("place <= 3")),
    )


def test_top_k_applies_limit_before_shuffle(rows):
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(rows, ["score", "id"], 3))
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(rows, ["score", "id"], 3, ["group"])
    )


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts_df = make_df(
        spark,
        "key INT, n BIGINT",
        [(1, 0), (2, 1), (3, 16_384), (4, 300_001), (5, None)],
    )
    replicated_df = replicate_rows(counts_df, ["key"], "n", "number")
    summary_df = replicated_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("number"), F.min("number"), F.max("number")
    )
    assert_rows(
        summary_df,
        [
            (2, 1, 1, 0, 0),
            (3, 16_384, 16_384, 0, 16_383),
            (4, 300_001, 300_001, 0, 300_000),
        ],
    )
    assert max(get_partition_sizes(replicated_df)) < 200_000
