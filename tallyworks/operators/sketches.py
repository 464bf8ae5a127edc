"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many buckets, so the final task merges only one sketch per bucket.
MERGE_BUCKETS = 256

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _group_by_merge_bucket(df: DataFrame, column: str) -> GroupedData:
    values = df.select(column).filter(F.col(column).isNotNull())
    return values.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "_lane"
    )


def approximate_percentiles(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per percentile ``p``, with an ``estimate`` that occurs in the integer column and the exact ``n``."""
    bucket_sketches = _group_by_merge_bucket(df, column).agg(
        F.kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("n"),
    )
    merged = bucket_sketches.agg(
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.sum("n").alias("n"),
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    percentile_rows = F.inline(F.arrays_zip(F.lit(list(percents)), estimates)).alias(
        "p", "estimate"
    )
    return merged.filter(F.col("n") > 0).select(percentile_rows, "n")


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values with a relative frequency of at least ``support``, with ``estimated_count`` and the exact ``n``.

    Values below ``support / 2`` are never returned, and the count error is less than ``support * n / 8``.
    """
    if not 0 < support <= 1:
        raise ValueError(f"support is a share of the rows, not {support}")
    # The sketch overcounts by at most 2.7 * n / max_items_tracked.
    max_items_tracked = F.lit(math.ceil(22 / support))
    k = F.lit(math.ceil(2 / support))
    bucket_sketches = _group_by_merge_bucket(df, column).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n").alias("n"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    counts = merged.select(F.inline(top_items).alias(column, "estimated_count"), "n")
    return counts.filter(F.col("estimated_count") >= 0.75 * support * F.col("n"))


def distinct_rollup(
    df: DataFrame, keys: Sequence[str], period: str, column: str
) -> DataFrame:
    """Return the exact row ``count`` and a distinct count ``estimate`` per group and non-null period.

    Each group also gets a rollup row with a null period, computed by merging the sketches of all its periods.
    """
    sketches = df.groupBy(*keys, period).agg(
        F.count("*").alias("count"),
        F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches.withColumn(period, F.explode(F.array(period, F.lit(None))))
        .groupBy(*keys, period)
        .agg(
            F.sum("count").alias("count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )
