"""Operators on matrices stored as one record per matrix row: key columns, ``row_no`` and the array ``vals``.

Operators that take two DataFrames match their matrices by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.functions.vectors import (
    distance_sort_keys,
    element_or_null,
    squared_distance,
    is_non_constant,
)
from tallyworks.operators.expansion import replicate_rows
from tallyworks.operators.groups import filter_groups
from tallyworks.operators.joins import grid_join, skew_join
from tallyworks.operators.ordering import number_rows
from tallyworks.operators.ranking import top_k


def non_constant_rows(df: DataFrame) -> DataFrame:
    """Return the rows that contain at least two distinct values."""
    return df.filter(is_non_constant(F.col("vals")))


def unique_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each matrix's rows, count their ``copies`` and number them from 0 in lexicographic order."""
    distinct = df.groupBy(*keys, "vals").agg(F.count("*").alias("copies"))
    return number_rows(distinct, keys, ["vals"], "new_row_no", start=0).select(
        *keys, "new_row_no", "vals", "copies"
    )


def diagonal_product(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count of each matrix's non-zero diagonal entries and their product as a double (1 if none)."""
    factor = F.nullif(element_or_null(F.col("vals"), F.col("row_no")), F.lit(0))
    return df.groupBy(*keys).agg(
        F.count(factor).alias("factors"),
        F.coalesce(F.product(factor), F.lit(1.0)).alias("diagonal_product"),
    )


def rows_overlapping_all(
    df: DataFrame, required: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that share a value with every row of the ``required`` matrix, or all rows if it has none."""
    required_sets = required.select(
        *keys, F.array_sort(F.array_distinct("vals")).alias("_needed")
    ).distinct()
    is_disjoint = ~F.arrays_overlap("vals", "_needed")
    return skew_join(
        df, required_sets, keys, "anti", also=is_disjoint, spread_by=["row_no"]
    )


def _count_combinations(rows: Column) -> Column:
    return F.aggregate(
        rows, F.lit(1).cast("bigint"), lambda product, row: product * F.size(row.vals)
    )


def cartesian_product(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate every ``combination`` of one element from each row of a matrix, with the last row varying fastest.

    Instead of joining rows, this generates ``combination_no`` across the cluster and decodes it as a
    mixed-radix number whose digits index the elements. A matrix is collected into an array only if its product
    is non-empty, which bounds its size to one combination plus at most 62 rows with multiple elements.
    """
    overflow_error = F.raise_error(
        "a matrix has more combinations than can be numbered"
    )
    has_result = F.when(F.min(F.size("vals")) == 0, False).when(
        F.sum(F.log2(F.size("vals"))) <= 62, True
    )
    multi_value_rows = F.col("_choices")
    strides = F.transform(
        "_rows",
        lambda row: _count_combinations(
            F.filter(multi_value_rows, lambda other: other.row_no > row.row_no)
        ),
    )
    matrices = (
        filter_groups(df, keys, has_result.otherwise(overflow_error))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("row_no", "vals"))).alias("_rows"))
        .withColumn("_choices", F.filter("_rows", lambda row: F.size(row.vals) > 1))
        .withColumns(
            {
                "_arrays": F.col("_rows.vals"),
                "_strides": strides,
                "_count": _count_combinations(multi_value_rows),
            }
        )
    )

    def select_element(array: Column, stride: Column) -> Column:
        return element_or_null(
            array, integer_divide(F.col("combination_no"), stride) % F.size(array)
        )

    replicated = replicate_rows(matrices, keys, "_count", "combination_no")
    return replicated.select(
        *keys,
        "combination_no",
        F.zip_with("_arrays", "_strides", select_element).alias("combination"),
    )


def _join_with_squared_distance(
    x: DataFrame, y: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of x to every row of y with the same keys and length, adding their ``_squared`` distance."""

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            F.size("vals").alias("_width"),
            F.col("row_no").alias(f"{name}_row"),
            F.col("vals").alias(f"_{name}"),
        )

    pairs = grid_join(
        prepare_side(x, "x"), prepare_side(y, "y"), [*keys, "_width"], "x_row", "y_row"
    )
    return pairs.withColumn("_squared", squared_distance(F.col("_x"), F.col("_y")))


def pairwise_distances(x: DataFrame, y: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the Euclidean distance matrix between two samples as ``x_row``, ``y_row`` and ``distance``."""
    return _join_with_squared_distance(x, y, keys).select(
        *keys, "x_row", "y_row", F.sqrt("_squared").alias("distance")
    )


def nearest_rows(x: DataFrame, y: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Find the k nearest integer-valued rows of x for each row of y. Exact ties go to the lower row number."""
    coarse_key, fine_key = distance_sort_keys(
        F.col("_x"), F.col("_y"), F.col("_squared")
    )
    distances = (
        _join_with_squared_distance(x, y, keys)
        .withColumns({"_coarse": coarse_key, "_fine": fine_key})
        .drop("_x", "_y")
    )
    nearest = top_k(distances, ["_coarse", "_fine", "x_row"], k, [*keys, "y_row"])
    return nearest.select(
        *keys, "y_row", "place", "x_row", F.sqrt("_squared").alias("distance")
    )
