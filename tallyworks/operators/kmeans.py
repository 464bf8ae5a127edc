"""Lloyd's k-means for many samples in parallel, each with its own initial centres.

Rows are packed into blocks of bounded size, and the strategy depends on the size of the sample:

* One block: all iterations run within one task, so millions of small samples need only a single pass.
* Multiple blocks: centres are joined to the blocks in place, and only per-centre sums are shuffled.
* More centres than fit in a block: rows are joined to centres, and neither is collected into one task.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tallyworks.functions.numbers import integer_divide
from tallyworks.functions.vectors import difference, squared_distance
from tallyworks.operators.joins import grid_join, skew_join, semi_join, anti_join
from tallyworks.sources.folders import advance_state, materialize, release

BLOCK_ROWS = 4096

# Squared distances within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9

# Maximum number of coordinate differences a task holds in memory at a time.
_MAX_CELLS = 1 << 22

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unpack_block(block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's points and centres relative to its origin, so means of large values keep their precision."""
    rows = block.vals.reshape(len(block.rows), -1)
    approx_offsets = rows.astype(np.float64) - block.origin
    points = np.where(
        np.abs(approx_offsets) < 2**62, rows - block.origin, approx_offsets
    )
    return points, block.centres.reshape(len(block.names), -1)


def _assign_to_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    chunk_size = max(1, _MAX_CELLS // max(1, centres.size))
    labels = []
    for start in range(0, len(points), chunk_size):
        offsets = points[start : start + chunk_size, None] - centres
        squared_dist = np.einsum("pcd,pcd->pc", offsets, offsets)
        labels.append(
            (
                squared_dist <= squared_dist.min(axis=1, keepdims=True) + TIE_TOLERANCE
            ).argmax(axis=1)
        )
    return np.concatenate(labels)


def _cluster_totals(
    points: np.ndarray, labels: np.ndarray, num_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the points assigned to each centre."""
    sums = np.zeros((num_centres, points.shape[1]))
    np.add.at(sums, labels, points)
    return sums, np.bincount(labels, minlength=num_centres)[:, None]


@F.pandas_udf(
    StructType()
    .add("sums", ArrayType(DoubleType()))
    .add("counts", ArrayType(LongType()))
)
def _block_totals(blocks: pd.DataFrame) -> pd.DataFrame:
    """Compute each block's partial sums and counts for every centre coordinate."""
    totals = []
    for block in blocks.itertuples():
        points, centres = _unpack_block(block)
        sums, counts = _cluster_totals(
            points, _assign_to_centres(points, centres), len(centres)
        )
        totals.append((sums.ravel(), counts.repeat(centres.shape[1])))
    return pd.DataFrame(totals, columns=["sums", "counts"])


@F.pandas_udf(
    StructType()
    .add("centres", ArrayType(LongType()))
    .add("distances", ArrayType(DoubleType()))
)
def _finish_block(blocks: pd.DataFrame, iterations: pd.Series) -> pd.DataFrame:
    """Run the remaining iterations locally on each block and assign its rows to centres."""
    assignments = []
    for block, remaining in zip(blocks.itertuples(), iterations):
        points, centres = _unpack_block(block)
        labels = _assign_to_centres(points, centres)
        for _ in range(remaining):
            sums, counts = _cluster_totals(points, labels, len(centres))
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
            labels, previous_labels = _assign_to_centres(points, centres), labels
            if np.array_equal(labels, previous_labels):
                break
        assignments.append(
            (block.names[labels], np.linalg.norm(points - centres[labels], axis=1))
        )
    return pd.DataFrame(assignments, columns=["centres", "distances"])


def _block_with_model() -> Column:
    return F.struct("rows", "vals", "names", "origin", "centres")


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect a group into an array of structs sorted by ``order_col``. The group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))


def _init_models(seeds: DataFrame, sample_keys: Sequence[str]) -> DataFrame:
    """Build each sample's model: centre IDs (``names``) and flattened offsets from the first seed (``origin``)."""
    origin = F.col("seeds")[0].vals
    centres = F.flatten(
        F.transform("seeds", lambda seed: F.zip_with(seed.vals, origin, difference))
    )
    return (
        seeds.groupBy(*sample_keys)
        .agg(_collect_ordered("row_no", "vals").alias("seeds"))
        .select(
            *sample_keys,
            F.col("seeds.row_no").alias("names"),
            origin.alias("origin"),
            centres.alias("centres")
        )
    )


def _update_centres(
    blocks: DataFrame, models: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Run one distributed iteration. ``moved`` flags the models whose centres changed."""
    joined = skew_join(blocks, models, sample_keys, spread_by=["_block"])
    means = (
        joined.select(*sample_keys, _block_totals(_block_with_model()).alias("totals"))
        .select(
            *sample_keys,
            F.posexplode(F.arrays_zip("totals.sums", "totals.counts")).alias(
                "slot", "part"
            )
        )
        .groupBy(*sample_keys, "slot")
        .agg(F.try_divide(F.sum("part.sums"), F.sum("part.counts")).alias("mean"))
        .groupBy(*sample_keys)
        .agg(_collect_ordered("slot", "mean")["mean"].alias("means"))
    )
    centres = F.zip_with("means", "centres", lambda mean, old: F.coalesce(mean, old))
    updates = {"moved": centres != F.col("centres"), "centres": centres}
    return models.join(means, list(sample_keys)).withColumns(updates).drop("means")


def _iterate_over_blocks(
    blocks: DataFrame, models: DataFrame, sample_keys: Sequence[str], iterations: int
) -> DataFrame:
    blocks = materialize(
        semi_join(blocks, models, sample_keys).repartition(*sample_keys, "_block")
    )
    for _ in range(iterations):
        models = advance_state(
            models, lambda current: _update_centres(blocks, current, sample_keys)
        )
        if models.where("moved").isEmpty():
            break
    release(blocks)
    return models.drop("moved")


def _cluster_in_blocks(
    rows: DataFrame,
    seeds: DataFrame,
    sample_keys: Sequence[str],
    iterations: int,
    block_rows: int,
) -> DataFrame:
    ordered_rows = _collect_ordered("row_no", "vals")
    grouped = rows.groupBy(
        *sample_keys, integer_divide(F.col("row_no"), block_rows).alias("_block")
    )
    blocks = materialize(
        grouped.agg(
            ordered_rows.row_no.alias("rows"),
            F.flatten(ordered_rows.vals).alias("vals"),
        )
    )
    is_distributed = (F.count("*") > 1) & (F.col("_width") > 0)
    distributed_flags = blocks.groupBy(*sample_keys).agg(is_distributed.alias("spread"))
    models = materialize(
        _init_models(seeds, sample_keys).join(distributed_flags, list(sample_keys))
    )
    if not models.where("spread").isEmpty():
        fitted = _iterate_over_blocks(
            blocks, models.where("spread"), sample_keys, iterations
        )
        models = models.where("not spread").unionByName(fitted)
    assignments = _finish_block(
        _block_with_model(), F.when(F.col("spread"), 0).otherwise(iterations)
    )
    output_cols = F.inline(F.arrays_zip("rows", "to.centres", "to.distances")).alias(
        "row_no", "centre", "distance"
    )
    return (
        skew_join(blocks, models, sample_keys, spread_by=["_block"])
        .withColumn("to", assignments)
        .select(*sample_keys, output_cols)
    )


def _assign_by_join(
    points: DataFrame, centres: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Add each point's ``centre`` and ``distance`` in two passes: find the minimum distance, then break ties."""
    squared_dist = squared_distance(F.col("vals"), F.col("place"))
    pairs = grid_join(points, centres, sample_keys, "row_no", "centre")
    min_distances = materialize(
        pairs.groupBy(*points.columns).agg(F.min(squared_dist).alias("least"))
    )
    candidates = grid_join(
        min_distances, centres, sample_keys, "row_no", "centre"
    ).where(squared_dist <= F.col("least") + TIE_TOLERANCE)
    agg_exprs = F.min("centre").alias("centre"), F.sqrt(
        F.min_by(squared_dist, "centre")
    ).alias("distance")
    return candidates.groupBy(*points.columns).agg(*agg_exprs)


def _update_centres_by_join(
    points: DataFrame, centres: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    means = (
        _assign_by_join(points, centres, sample_keys)
        .select(*sample_keys, "centre", F.posexplode("vals").alias("axis", "value"))
        .groupBy(*sample_keys, "centre", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy(*sample_keys, "centre")
        .agg(_collect_ordered("axis", "mean")["mean"].alias("means"))
    )
    joined = centres.join(means, [*sample_keys, "centre"], "left")
    return joined.withColumn("place", F.coalesce("means", "place")).drop("means")


def _cluster_by_joins(
    rows: DataFrame, seeds: DataFrame, sample_keys: Sequence[str], iterations: int
) -> DataFrame:
    origins = seeds.groupBy(*sample_keys).agg(
        F.min_by("vals", "row_no").alias("origin")
    )
    shifted = F.zip_with("vals", "origin", difference).alias("vals")
    points, centres = (
        materialize(
            skew_join(df, origins, sample_keys, spread_by=["row_no"]).select(
                *sample_keys, "row_no", shifted
            )
        )
        for df in (rows, seeds)
    )
    centres = centres.toDF(*sample_keys, "centre", "place")
    for _ in range(iterations):
        centres = advance_state(
            centres,
            lambda current: _update_centres_by_join(points, current, sample_keys),
        )
    return _assign_by_join(points, centres, sample_keys).drop("vals")


def kmeans(
    rows: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    iterations: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster each sample, using the seeds with the same keys and vector length as initial centres.

    Returns each row's ``centre``, identified by the seed's ``row_no``, and its ``distance`` to that centre.
    Rows without a matching seed are dropped. Ties go to the lowest ID, and empty clusters keep their centre.
    """
    sample_keys = [*keys, "_width"]
    rows, seeds = (
        matrix.select(
            *keys,
            F.size("vals").alias("_width"),
            F.col("row_no").cast("bigint"),
            "vals"
        )
        for matrix in (rows, seeds)
    )
    large_k_samples = (
        seeds.groupBy(*sample_keys).count().where(F.col("count") > block_rows)
    )
    if large_k_samples.isEmpty():
        return _cluster_in_blocks(
            rows, seeds, sample_keys, iterations, block_rows
        ).drop("_width")
    block_assignments = _cluster_in_blocks(
        rows,
        anti_join(seeds, large_k_samples, sample_keys),
        sample_keys,
        iterations,
        block_rows,
    )
    join_assignments = _cluster_by_joins(
        rows, semi_join(seeds, large_k_samples, sample_keys), sample_keys, iterations
    )
    return block_assignments.unionByName(join_assignments).drop("_width")
