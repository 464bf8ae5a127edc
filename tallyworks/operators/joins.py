"""Equi-joins that handle data skew by distributing hot keys across tasks.

Spark's adaptive skew handling only splits a join whose two sides come straight from a shuffle. It skips
the usual case here, where one side has just been aggregated, so these joins salt hot keys themselves.
"""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import is_file_scan, is_broadcastable, get_shuffle_partitions
from tallyworks.sources.folders import materialize

# Fraction of rows sampled to detect hot keys. Affects load balancing, never the join result.
PROBE_FRACTION = 0.01

# Target size of each hot-key split, as a fraction of the average rows per task.
SPLIT_TASK_FRACTION = 0.25

# Grid join sizing: the target number of tiles per task and the minimum number of matches per tile.
TILES_PER_TASK, SMALLEST_TILE = 64, 1 << 13

# Keys with at most this many matches are faster to process in one task than to tile.
MIN_TILE_MATCHES = 1 << 16


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys too frequent for one task as ``_key``, with the number of splits for each as ``_ways``.

    Each hot key accounts for a minimum fraction of the rows, so at any input size there are fewer than
    ``get_shuffle_partitions(spark) / SPLIT_TASK_FRACTION`` of them, and they can always be broadcast.
    """
    counts = (
        df.select(F.struct(*keys).alias("_key"))
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    rows_per_split = (
        counts.agg(F.sum("count")).scalar()
        * SPLIT_TASK_FRACTION
        / get_shuffle_partitions(df.sparkSession)
    )
    num_splits = F.ceil(F.col("count") / rows_per_split).alias("_ways")
    return materialize(counts.select("_key", num_splits).filter(F.col("_ways") > 1))


def _salt_join_sides(
    split_side: DataFrame,
    replicated_side: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``split_side`` row and copy each ``replicated_side`` row for every salt of its key."""

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_key"), "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop("_key", "_ways")

    num_splits = F.coalesce("_ways", F.lit(1))
    # A retried task rereads the same input partition, so both options produce stable salts.
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    return with_salt(split_side, F.pmod(salt_source, num_splits)), with_salt(
        replicated_side, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )


def _check_lookup_size(lookup: DataFrame, facts: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup to join with and whether both sides exceed the broadcast threshold.

    Spark greatly overestimates the output of filters, joins and aggregates, so a derived lookup that
    appears too large is materialized to measure its actual size.
    """
    if is_broadcastable(facts) or is_broadcastable(lookup):
        return lookup, False
    if is_file_scan(lookup):
        return lookup, True
    materialized = materialize(lookup)
    return materialized, not is_broadcastable(materialized)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    also: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping the left key columns. ``also`` adds a join condition; ``null_safe`` matches nulls."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equal = F.equal_null if null_safe else operator.eq
    conditions = [
        equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
    **join_options,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup with few rows per key.

    Uses a plain join if either side is within the broadcast threshold. Otherwise, hot keys are salted.

    Args:
        spread_by: Columns that distinguish fact rows with the same key, hashed to derive the salt. If empty,
            rows are salted by input partition, which also distributes identical rows.
        skewed_like: The table that ``facts`` was derived from. If given, it is sampled for hot keys instead,
            which avoids computing ``facts`` twice.
        join_options: Keyword arguments passed to ``equi_join``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join is inner, left, semi or anti, not {how!r}")
    sample_source = facts if skewed_like is None else skewed_like
    lookup, both_large = _check_lookup_size(lookup, sample_source)
    if not both_large or (hot_keys := find_hot_keys(sample_source, keys)).isEmpty():
        return equi_join(facts, lookup, keys, how, **join_options)
    facts, lookup = _salt_join_sides(facts, lookup, hot_keys, keys, spread_by, "_salt")
    return equi_join(facts, lookup, [*keys, "_salt"], how, **join_options).drop("_salt")


def _plan_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_key`` that needs multiple tiles, with its ``_left`` and ``_right`` split counts.

    A tile covers a fixed fraction of all matches, so at most
    ``get_shuffle_partitions(spark) * TILES_PER_TASK`` keys are returned.
    """
    key = F.struct(*keys).alias("_key")
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = tagged_keys.groupBy("_key").agg(
        F.expr("count_if(is_left) AS left"), F.expr("count_if(NOT is_left) AS right")
    )
    num_matches = F.col("left").cast("double") * F.col("right")
    target_tile_size = counts.agg(F.sum(num_matches)).scalar() / (
        get_shuffle_partitions(left.sparkSession) * TILES_PER_TASK
    )
    ideal_left_splits = F.ceil(F.sqrt(F.col("tiles") * F.col("left") / F.col("right")))
    return materialize(
        counts.filter(num_matches > MIN_TILE_MATCHES)
        .withColumn(
            "tiles",
            F.ceil(num_matches / F.greatest(target_tile_size, F.lit(SMALLEST_TILE))),
        )
        .filter("tiles > 1")
        .withColumn("_left", F.least(ideal_left_splits, "tiles"))
        .select(
            "_key", "_left", F.ceil(F.col("tiles") / F.col("_left")).alias("_right")
        )
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, splitting each hot key's matches into tiles distributed across tasks.

    Tiling is based on the number of matches, which can be very large even when both inputs are small.
    """
    tile_plan = _plan_tiles(left, right, keys)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if tile_plan.isEmpty():
        return left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys), list(keys)
        )
    left_splits, right_splits = (
        tile_plan.select("_key", F.col(side).alias("_ways"))
        for side in ("_left", "_right")
    )
    left, right = _salt_join_sides(
        left, right, left_splits, keys, [left_id], "_left_salt"
    )
    right, left = _salt_join_sides(
        right, left, right_splits, keys, [right_id], "_right_salt"
    )
    tile_keys = [*keys, "_left_salt", "_right_salt"]
    return (
        left.repartition(num_partitions, *tile_keys)
        .join(right.repartition(num_partitions, *tile_keys), tile_keys)
        .drop(*tile_keys[-2:])
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a matching key in ``right``."""
    return skew_join(left, right.select(*keys).distinct(), keys, "semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no matching key in ``right``."""
    return skew_join(left, right.select(*keys).distinct(), keys, "anti")


def count_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add counts or sums over child rows to each parent, defaulting to 0 for parents without children.

    The children are aggregated before the join, so a parent may have any number of them.
    """
    totals = children.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return parents.join(totals, list(keys), "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in aggregates}
    )
