"""Group-level aggregation and filtering.

A window function would shuffle all rows of a group into one task. These operators aggregate first and join
the results back, so they scale to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_join
from tallyworks.sources.folders import materialize


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add group aggregates to each row. Null keys form a group; empty ``keys`` aggregates the whole table."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if not keys:
        return df.withColumn("_figures", df.agg(F.struct(*agg_exprs)).scalar()).select(
            *df.columns, "_figures.*"
        )
    groups = df.groupBy(*keys).agg(*agg_exprs)
    return skew_join(df, groups, keys, spread_by=spread_by, null_safe=True).select(
        *df.columns, *aggregates
    )


def filter_groups(
    df: DataFrame, keys: Sequence[str], condition: Column, size: str | None = None
) -> DataFrame:
    """Return all rows of the groups that satisfy an aggregate condition.

    If given, ``size`` names an added column with the group's row count. Rows with a null key are dropped.
    """
    groups = df.groupBy(*keys).agg(
        condition.alias("_passes"), F.count("*").alias(size or "_size")
    )
    filtered = skew_join(df, groups.filter("_passes"), keys)
    return filtered.select(df.columns + [size] if size else df.columns)


def rows_at_max(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the rows where ``column`` equals its group's maximum, including ties."""
    with_max = with_group_aggregates(df, keys, {"_max": F.max(column)})
    return with_max.filter(F.col(column) == F.col("_max")).drop("_max")


def groups_with_distinct(
    df: DataFrame, keys: Sequence[str], column: str, count: int
) -> DataFrame:
    """Return the keys of groups with exactly ``count`` distinct non-null values in ``column``."""
    groups = df.groupBy(*keys).agg(F.count_distinct(column).alias("_distinct"))
    return groups.filter(F.col("_distinct") == count).drop("_distinct")


def value_counts(
    df: DataFrame, columns: Sequence[str], ignore: Sequence = ()
) -> DataFrame:
    """Count values in columns of the same type in a single pass, excluding nulls and values in ``ignore``.

    Returns ``column_name``, ``value``, ``count`` and the value's ``share`` of its column, most frequent first.
    """
    values = df.unpivot([], list(columns), "column_name", "value")
    counts = materialize(values.groupBy("column_name", "value").count())
    counts = counts.filter(F.col("value").isNotNull() & ~F.col("value").isin(*ignore))
    return (
        with_group_aggregates(
            counts, ["column_name"], {"total": F.sum("count")}, spread_by=["value"]
        )
        .select(
            "column_name",
            "value",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
        .orderBy(F.desc("count"), "column_name", "value")
    )
