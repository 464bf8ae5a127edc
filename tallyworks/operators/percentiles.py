"""Exact percentiles and summary statistics for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task's memory. Here values are counted
first and then ranked slice by slice, and each percentile is interpolated from the rows at its two ranks.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.ordering import GroupAggregate, with_preceding_sum

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}


def _ranked_values(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    position: str | None = None,
    **aggregates: GroupAggregate,
) -> DataFrame:
    """Return each ``_value`` in a group with its count (``_copies``), zero-based rank (``_below``) and group aggregates."""
    frequency = F.col("_copies")
    value = F.col("_value").cast("double")
    # Sum the high- and low-order parts separately, so small values are not lost when large ones cancel.
    high_part = F.rint(value / 2**32) * 2**32
    sums = {
        "_n": frequency,
        "_leading": high_part * frequency,
        "_trailing": F.nanvl(value - high_part, F.lit(0.0)) * frequency,
    }
    aggregates = {name: (F.sum, term) for name, term in sums.items()} | aggregates
    if position:
        ranked = df.select(*keys, column, F.lit(1), position).toDF(
            *keys, "_value", "_copies", "_below"
        )
        return with_group_aggregates(
            ranked,
            keys,
            {name: agg_fn(value) for name, (agg_fn, value) in aggregates.items()},
        )
    counts = df.groupBy(*keys, F.col(column).alias("_value")).agg(
        F.count(column).alias("_copies")
    )
    return with_preceding_sum(counts, keys, ["_value"], frequency, "_below", aggregates)


def _percentile(percent: Column | float) -> Column:
    """Linearly interpolate the sorted values at position ``(n - 1) * percent / 100``."""
    if not isinstance(percent, Column):
        if not 0 <= percent <= 100:
            raise ValueError(f"a percentile lies from 0 to 100, not at {percent}")
        percent = F.lit(percent if isinstance(percent, int) else Decimal(str(percent)))

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("_below") <= rank, F.col("_value"))).cast("double")

    scaled_rank = (F.col("_n") - 1) * percent
    rank = integer_divide(scaled_rank, 100)
    low, high = value_at(rank), value_at(rank + 1)
    remainder = F.max(scaled_rank % 100).cast("double")
    return F.when((remainder == 0) | (low == high), low).otherwise(
        low + (high - low) * remainder / 100
    )


def _count() -> Column:
    return F.coalesce(F.sum("_copies"), F.lit(0))


def _total_value_sum() -> Column:
    return F.col("_leading") + F.col("_trailing")


def _mean() -> Column:
    return F.try_divide(F.max(_total_value_sum()), _count())


def _stddev(ddof: int) -> Column:
    """Compute the corrected two-pass standard deviation, which is accurate for large values with low variance."""
    deviation = F.col("_value") - F.try_divide(_total_value_sum(), "_n")
    weighted = deviation * F.col("_copies")
    sum_squares = F.sum(weighted * deviation) - F.try_divide(
        F.sum(weighted) ** 2, _count()
    )
    return F.when(
        _count() > ddof,
        F.sqrt(F.try_divide(F.greatest(sum_squares, F.lit(0.0)), _count() - ddof)),
    )


def percentiles(
    df: DataFrame, column: str, percents: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the named percentiles of each group's non-null values."""
    percentile_cols = [
        _percentile(percent).alias(name) for name, percent in percents.items()
    ]
    return _ranked_values(df, column, keys).groupBy(*keys).agg(*percentile_cols)


def describe(
    df: DataFrame, column: str, keys: Sequence[str] = (), ddof: int = 1
) -> DataFrame:
    """Compute ``n``, ``mean``, ``std``, ``min``, the quartiles and ``max`` of each group's non-null values.

    ``ddof`` is 1 for the sample standard deviation and 0 for the population standard deviation.
    """
    return (
        _ranked_values(df, column, keys)
        .groupBy(*keys)
        .agg(
            _count().alias("n"),
            _mean().alias("mean"),
            _stddev(ddof).alias("std"),
            F.min("_value").alias("min"),
            *[_percentile(percent).alias(name) for name, percent in QUARTILES.items()],
            F.max("_value").alias("max"),
        )
    )


def _first_percentile_above(benchmark: float) -> Column:
    """Compute, in closed form, the smallest integer p whose percentile exceeds the benchmark.

    The percentile curve crosses the benchmark between the last value at or below it and the first value above.
    The crossing is computed in integer hundredths of a rank, so a percentile that equals the
    benchmark is never treated as exceeding it.
    """
    low = F.col("_last_within")
    high = F.col("_first_above")
    threshold = F.lit(benchmark)
    exact_low, exact_high, exact_threshold = (
        value.try_cast("decimal(33,13)") for value in (low, high, threshold)
    )
    scaled_fraction = F.coalesce(
        integer_divide(
            100 * (exact_threshold - exact_low),
            F.nullif(exact_high - exact_low, F.lit(0)),
        ),
        F.floor(100 * (threshold - low.cast("double")) / (high - low.cast("double"))),
    )
    scaled_rank = 100 * (F.col("_within") - 1) + scaled_fraction
    return (
        F.when(high.isNull(), None)
        .when(low.isNull(), 0)
        .otherwise(integer_divide(scaled_rank, F.col("_n") - 1) + 1)
    )


def compare_with_benchmark(
    df: DataFrame,
    column: str,
    benchmark: float,
    percents: Mapping[str, float],
    keys: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Compare each group's distribution with a benchmark.

    Returns ``n``, ``mean``, its ``mean_gap`` to the benchmark, the population ``std``, the named percentiles,
    the ``first_percentile_above`` the benchmark with its ``percentile_value``, and ``percent_above``.
    If no value is null, pass a column of zero-based sorted positions in the group as ``position`` to skip the sort.
    """
    value = F.col("_value")
    frequency = F.col("_copies")
    ranked = _ranked_values(
        df,
        column,
        keys,
        position,
        _within=(F.sum, F.when(value <= benchmark, frequency).otherwise(0)),
        _last_within=(F.max, F.when(value <= benchmark, value)),
        _first_above=(F.min, F.when(value > benchmark, value)),
    )
    return (
        ranked.withColumn("_percent", _first_percentile_above(benchmark))
        .groupBy(*keys)
        .agg(
            _count().alias("n"),
            _mean().alias("mean"),
            (_mean() - benchmark).alias("mean_gap"),
            _stddev(0).alias("std"),
            *[_percentile(percent).alias(name) for name, percent in percents.items()],
            F.max("_percent").cast("int").alias("first_percentile_above"),
            _percentile(F.col("_percent")).alias("percentile_value"),
            F.try_divide(100 * (_count() - F.max("_within")), _count()).alias(
                "percent_above"
            ),
        )
    )
