"""Test that partitioning is deterministic: tasks retried after executor loss must send each row to the same partition."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.expansion import replicate_rows
from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordering import number_rows, salted_sort
from tests.support import assert_rows, collect_rows

OPERATORS = {
    "salted join": lambda df: skew_join(df, df.groupBy("key").count(), ["key"]),
    "even sort": lambda df: salted_sort(df, ["key"]),
    "numbering": lambda df: number_rows(df, ["key"], ["id"], "number"),
    "counting out": lambda df: replicate_rows(df, ["id"], "key", "number"),
}


def simulate_shuffle_output_loss(spark) -> int:
    """Unregister the first map output of every completed shuffle and return the number of outputs removed."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    num_removed = 0
    for shuffle_id in list(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            tracker.shuffleStatuses()
        ).keySet()
    ):
        shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
        if (
            shuffle_status.isDefined()
            and len(map_statuses := shuffle_status.get().mapStatuses())
            and map_statuses[0] is not None
        ):
            shuffle_status.get().removeMapOutput(0, map_statuses[0].location())
            num_removed += 1
    return num_removed


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, as_if_large, operator):
    df = spark.range(0, 9000, numPartitions=6).withColumn(
        "key", F.greatest(F.col("id") % 9 - 4, F.lit(0))
    )
    result = OPERATORS[operator](df)
    expected = collect_rows(result)
    assert simulate_shuffle_output_loss(spark) > 0
    assert_rows(result, expected)
