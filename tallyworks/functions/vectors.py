"""Expressions for vectors stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles represent every integer below this limit exactly.
MAX_EXACT_DOUBLE_INT = 2**53


def is_non_constant(vector: Column) -> Column:
    """Return whether the vector contains at least two distinct values."""
    return F.coalesce(F.array_min(vector) < F.array_max(vector), F.lit(False))


def element_or_null(vector: Column, index: Column) -> Column:
    """Return the element at a zero-based 64-bit index, or null if it is out of bounds."""
    return F.get(vector, index.try_cast("int"))


def difference(x: Column, y: Column) -> Column:
    """Return ``x - y`` as a double, subtracting before casting to preserve precision for large, close integers."""
    return F.coalesce(
        F.try_subtract(x, y).cast("double"), x.cast("double") - y.cast("double")
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance as a double."""
    return F.aggregate(
        F.zip_with(a, b, difference), F.lit(0.0), lambda acc, diff: acc + diff * diff
    )


def distance_sort_keys(a: Column, b: Column, sq_dist: Column) -> list[Column]:
    """Return sort keys that order integer vectors by exact distance, given their ``squared_distance``.

    The first key is sufficient where doubles are exact. Larger distances are recomputed as decimals, falling
    back to doubles only beyond the 38-digit decimal limit.
    """
    diffs = F.zip_with(
        a, b, lambda x, y: x.cast("decimal(20,0)") - y.cast("decimal(20,0)")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    exact_sum = F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )
    needs_decimals = sq_dist.between(float(MAX_EXACT_DOUBLE_INT), 9e37)
    return [
        F.when(needs_decimals, float(MAX_EXACT_DOUBLE_INT)).otherwise(sq_dist),
        F.when(needs_decimals, exact_sum),
    ]
