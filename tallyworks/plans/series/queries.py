"""Series queries over a folder containing the ``series_points`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import numbers
from tallyworks.operators import sequences, sketches
from tallyworks.operators.ordering import with_global_index
from tallyworks.operators.percentiles import compare_with_benchmark
from tallyworks.plans.series.jobs import BENCHMARK
from tallyworks.plans.series.tables import SERIES_POINTS

SERIES_KEYS = ("series_id",)


def negate_between(
    spark: SparkSession, folder: str, low: int = 3, high: int = 8
) -> DataFrame:
    """Add ``new_val``, negating the values that lie strictly between the bounds."""
    return SERIES_POINTS.read(spark, folder).withColumn(
        "new_val", numbers.negate_between(F.col("val"), low, high)
    )


def replace_max(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``new_val``, replacing each series' maximum value with 0."""
    return sequences.replace_max(
        SERIES_POINTS.read(spark, folder), SERIES_KEYS, "pos", "val", "new_val"
    )


def matching_multisets(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the series that are permutations of each other."""
    return sequences.match_multisets(
        SERIES_POINTS.read(spark, folder), "series_id", "val"
    )


def neighbours_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each series with the next for multiset equality, and count the unmatched values on each side."""
    return sequences.compare_with_next(
        SERIES_POINTS.read(spark, folder), "series_id", "val"
    )


def max_after_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' maximum value immediately following a zero."""
    return sequences.max_after_zero(
        SERIES_POINTS.read(spark, folder), SERIES_KEYS, "pos", "val"
    )


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each distinct value per series."""
    return sequences.frequency_encode(
        SERIES_POINTS.read(spark, folder), SERIES_KEYS, "pos", "val"
    )


def run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Run-length encode each series."""
    return sequences.run_length_encode(
        SERIES_POINTS.read(spark, folder), SERIES_KEYS, "pos", "val"
    )


def sorted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point a global index in ascending value order, keeping its series id and original position."""
    sort_cols = ["val", "series_id", "pos"]
    return with_global_index(
        SERIES_POINTS.read(spark, folder), sort_cols, "sorted_pos"
    ).select("sorted_pos", *sort_cols)


def first_percentile_above(
    spark: SparkSession, folder: str, benchmark: float = BENCHMARK
) -> DataFrame:
    """Return each series' median, lowest integer percentile above the benchmark and percentage of values above it."""
    compared = compare_with_benchmark(
        SERIES_POINTS.read(spark, folder), "val", benchmark, {"median": 50}, SERIES_KEYS
    )
    return compared.drop("mean", "mean_gap", "std")


def approximate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of all values in a single pass."""
    return sketches.approximate_percentiles(
        SERIES_POINTS.read(spark, folder), "val", range(1, 100)
    )


def frequent_values(
    spark: SparkSession, folder: str, min_support: float = 0.002
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support`` and estimate their counts in a single pass."""
    return sketches.frequent_values(
        SERIES_POINTS.read(spark, folder), "val", min_support
    )
