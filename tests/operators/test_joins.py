import pytest
from pyspark.sql import functions as F

from tallyworks.operators.joins import (
    SPLIT_TASK_FRACTION,
    count_children,
    grid_join,
    find_hot_keys,
    skew_join,
    semi_join,
    anti_join,
)
from tallyworks.operators.matrices import nearest_rows, pairwise_distances
from tallyworks.session import settings
from tests.support import assert_rows, make_df, get_executed_plan, collect_rows

NUM_ROWS = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(0, NUM_ROWS, numPartitions=16).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key BIGINT, label STRING",
        [(key, f"k{key}") for key in [None, *range(500)]],
    )


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_unsalted_join(facts, lookup, as_if_large, how):
    joined = skew_join(facts, lookup, ["key"], how, spread_by=["id"])
    assert "_salt" in get_executed_plan(joined)
    assert_rows(joined, collect_rows(facts.join(lookup, "key", how)))


def test_null_safe_join_matches_null_keys(facts, lookup, as_if_large):
    joined = skew_join(facts, lookup, ["key"], null_safe=True)
    assert joined.filter("label = 'kNone'").count() == NUM_ROWS // 6


@pytest.mark.parametrize("spread_by", [["id"], []])
def test_hot_keys_are_distributed_across_partitions(
    spark, facts, lookup, as_if_large, spread_by
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_task_share(facts.join(lookup, "key", "left")) > 0.5
        assert (
            largest_task_share(
                skew_join(facts, lookup, ["key"], "left", spread_by=spread_by)
            )
            < 0.2
        )


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = get_executed_plan(skew_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_key_count_is_bounded_by_task_count(spark, facts):
    assert {key["key"] for key, _ in collect_rows(find_hot_keys(facts, ["key"]))} == {
        0,
        None,
    }
    for cardinality in (10, 17, 1000):
        uniform_df = spark.range(NUM_ROWS).select(
            (F.col("id") % cardinality).alias("key")
        )
        assert find_hot_keys(uniform_df, ["key"]).count() < 4 / SPLIT_TASK_FRACTION


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="salted join"):
        skew_join(facts, lookup, ["key"], "full")


def test_grid_join_matches_each_pair_once_when_both_sides_are_skewed(
    spark, as_if_large
):
    left = spark.range(1500).select(
        (F.col("id") % 5 == 0).alias("key"), F.col("id").alias("l")
    )
    right = spark.range(900).select(
        (F.col("id") % 3 == 0).alias("key"), F.col("id").alias("r")
    )
    checksum = F.count("*"), F.bit_xor(F.xxhash64("l", "r"))
    joined = grid_join(left, right, ["key"], "l", "r")
    assert collect_rows(joined.agg(*checksum)) == collect_rows(
        left.join(right, "key").agg(*checksum)
    )
    assert largest_task_share(joined) < 0.4


def test_pairwise_distances_balances_partitions_for_single_small_file(spark, tmp_path):
    sample = spark.range(3000, numPartitions=1).selectExpr(
        "0 AS set_id", "id AS row_no", "array(id) AS vals"
    )
    sample.write.save(f"{tmp_path}/x")
    df = spark.read.load(f"{tmp_path}/x")
    assert largest_task_share(pairwise_distances(df, df, ["set_id"])) < 1.3 / 4
    assert "_right_salt" in get_executed_plan(nearest_rows(df, df, ["set_id"], 5))


def test_semi_join_anti_join_and_count_children(spark):
    parents = make_df(spark, "name STRING, key INT", [("a", 1), ("b", 2), ("c", None)])
    children = make_df(spark, "key INT", [(1,), (1,), (3,), (None,)])
    assert_rows(semi_join(parents, children, ["key"]), [("a", 1)])
    assert_rows(anti_join(parents, children, ["key"]), [("b", 2), ("c", None)])
    assert_rows(
        count_children(parents, children, ["key"], {"n": F.count("*")}),
        [(1, "a", 2), (2, "b", 0), (None, "c", 0)],
    )
