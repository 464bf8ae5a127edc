"""Approximate nearest neighbour search for samples too large for a full distance matrix.

A large sample is sorted along several shifted Z-order curves, which tend to keep nearby rows together,
and each curve is split into leaves that are searched by brute force. The result is audited against the exact
neighbours of a subset of rows, and curves are added until the audit passes. Single-leaf samples are exact.
"""

import itertools
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from tallyworks.functions.aggregates import share
from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.joins import skew_join, semi_join
from tallyworks.operators.ranking import top_k
from tallyworks.sources.folders import materialize, release, scratch_scope

LEAF_ROWS = 1024
CURVES_PER_PASS = 3
AUDIT_SAMPLE_SIZE = 400

# Pickle this module's functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _abs_diff(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return ``|a - b|`` as doubles. The subtraction is exact for any 64-bit integers."""
    return (np.maximum(a, b) - np.minimum(a, b)).view(np.uint64).astype(np.float64)


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    origin = np.minimum(queries.min(axis=0), points.min(axis=0))
    q = _abs_diff(queries, origin)
    p = _abs_diff(points, origin)
    q_norms = (q * q).sum(axis=1)
    p_norms = (p * p).sum(axis=1)
    if max(q_norms.max(), p_norms.max()) < 2**51:
        # The matrix product is much faster, and exact while its sums stay in a double's exact integer range.
        squared = (-2 * q) @ p.T
        squared += p_norms
        squared += q_norms[:, None]
        return squared
    return sum(_abs_diff(a[:, None], b) ** 2 for a, b in zip(queries.T, points.T))


@F.pandas_udf(
    StructType()
    .add("rows", ArrayType(LongType()))
    .add("distances", ArrayType(DoubleType()))
)
def _nearest_in_leaf(
    query_rows: pd.Series,
    query_vals: pd.Series,
    leaf_ids: pd.Series,
    leaf_vals: pd.Series,
) -> pd.DataFrame:
    results = []
    for query_ids, queries, ids, points in zip(
        query_rows, query_vals, leaf_ids, leaf_vals
    ):
        squared = _squared_distances(
            queries.reshape(len(query_ids), -1), points.reshape(len(ids), -1)
        )
        squared[query_ids[:, None] == ids] = np.inf
        nearest = squared.argmin(axis=1)
        results.append(
            (ids[nearest], np.sqrt(squared[np.arange(len(query_ids)), nearest]))
        )
    return pd.DataFrame(results, columns=["rows", "distances"])


@F.pandas_udf(BinaryType())
def _z_order_key(vals: pd.Series, curves: pd.Series) -> pd.Series:
    """Interleave the coordinate bits after randomly permuting and shifting the axes, seeded by the curve id."""
    z_keys = np.empty(len(vals), dtype=object)
    for (width, curve), indices in vals.groupby(
        [vals.map(len), curves]
    ).indices.items():
        rng = np.random.default_rng(curve)
        points = np.stack(vals.to_numpy()[indices])[:, rng.permutation(width)].astype(
            np.uint64
        )
        shifted = np.ascontiguousarray(
            points + rng.integers(1 << 62, 1 << 63, width, np.uint64), ">u8"
        )
        bits = np.unpackbits(
            shifted.view(np.uint8).reshape(len(indices), width, 8), axis=2
        )
        z_keys[indices] = [
            key.tobytes()
            for key in np.packbits(
                bits.transpose(0, 2, 1).reshape(len(indices), -1), axis=1
            )
        ]
    return pd.Series(z_keys)


def _pack_points(
    points: DataFrame, sample_keys: Sequence[str], name: str, *extra_keys: Column | str
) -> DataFrame:
    """Group by the sample and extra keys, collecting each group's ``rows`` and flattened ``vals`` into a struct."""
    members = F.sort_array(F.collect_list(F.struct("row_no", "vals")))
    grouped = points.groupBy(*sample_keys, *extra_keys).agg(members.alias(name))
    packed = F.struct(
        F.col(name).row_no.alias("rows"), F.flatten(F.col(name).vals).alias("vals")
    )
    return grouped.select(*sample_keys, packed.alias(name))


def _search_leaves(
    leaves: DataFrame, sample_keys: Sequence[str], query_col: str = "leaf"
) -> DataFrame:
    """Find each packed query row's nearest other row in its paired leaf. The distance is infinite if there is none."""
    nearest = _nearest_in_leaf(
        f"{query_col}.rows", f"{query_col}.vals", "leaf.rows", "leaf.vals"
    )
    results = leaves.select(
        *sample_keys, F.col(query_col).rows.alias("asking"), nearest.alias("found")
    )
    triples = F.arrays_zip("asking", "found.rows", "found.distances")
    return results.select(
        *sample_keys, F.inline(triples).alias("row_no", "neighbour_row", "distance")
    )


def _search_curves(
    points: DataFrame, sample_keys: Sequence[str], curves: range, leaf_rows: int
) -> DataFrame:
    curve_points = points.withColumn("_curve", F.explode(F.lit(list(curves))))
    curve_points = materialize(
        curve_points.withColumn("_place", _z_order_key("vals", "_curve"))
    )
    sorted_points = curve_points.orderBy(
        *sample_keys, "_curve", "_place", F.xxhash64("_curve", "row_no")
    )
    leaves = sorted_points.withColumn(
        "_leaf", integer_divide(F.monotonically_increasing_id(), leaf_rows)
    )
    return _search_leaves(
        _pack_points(leaves, sample_keys, "leaf", "_curve", "_leaf"), sample_keys
    )


def _sample_exact_distances(
    points: DataFrame, sample_keys: Sequence[str], leaf_rows: int
) -> DataFrame:
    """Compute the exact nearest neighbour distance for ``AUDIT_SAMPLE_SIZE`` hash-selected rows of each sample."""
    uniform_hash = F.xxhash64("row_no") / 2.0**64 + 0.5
    candidates = points.where(uniform_hash < 2 * AUDIT_SAMPLE_SIZE / F.col("_size"))
    audit_points = _pack_points(
        top_k(candidates, [uniform_hash], AUDIT_SAMPLE_SIZE, sample_keys),
        sample_keys,
        "audited",
    )
    leaves = _pack_points(
        points, sample_keys, "leaf", integer_divide(F.col("row_no"), leaf_rows)
    )
    neighbours = _search_leaves(
        skew_join(leaves, audit_points, sample_keys, skewed_like=points),
        sample_keys,
        "audited",
    )
    return neighbours.groupBy(*sample_keys, "row_no").agg(
        F.min("distance").alias("true_distance")
    )


def _search_until_audit_passes(
    points: DataFrame,
    sample_keys: Sequence[str],
    approx_factor: float,
    recall: float,
    leaf_rows: int,
) -> DataFrame:
    ground_truth = materialize(_sample_exact_distances(points, sample_keys, leaf_rows))
    # Require three standard errors above the target recall, since the audit covers only a subset of rows.
    recall_threshold = min(
        1.0, recall + 3 * math.sqrt(recall * (1 - recall) / AUDIT_SAMPLE_SIZE)
    )
    observed_recall = share(F.col("distance") <= approx_factor * F.col("true_distance"))
    audit_failed = (observed_recall < recall_threshold) | (
        F.max("distance") == math.inf
    )
    nearest_aggs = F.min_by("neighbour_row", "distance").alias("neighbour_row"), F.min(
        "distance"
    ).alias("distance")
    previous, pending = [], points
    for first_curve in itertools.count(step=CURVES_PER_PASS):
        with scratch_scope() as retained:
            # Increase the leaf size on each pass, so leaf boundaries do not repeatedly isolate the same row.
            candidates = _search_curves(
                pending,
                sample_keys,
                range(first_curve, first_curve + CURVES_PER_PASS),
                leaf_rows + first_curve,
            )
            best = materialize(
                (candidates.union(*previous) if previous else candidates)
                .groupBy(*sample_keys, "row_no")
                .agg(*nearest_aggs)
            )
            retained.append(best)
        release(*previous)
        previous = retained
        audit = (
            best.join(ground_truth, [*sample_keys, "row_no"], "left")
            .groupBy(*sample_keys)
            .agg(audit_failed.alias("fails"))
        )
        if audit.where("fails").isEmpty():
            return best
        pending = semi_join(points, audit.where("fails"), sample_keys)


def approx_nearest_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    approx_factor: float = 1.2,
    recall: float = 0.9,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """For each integer vector, find a ``neighbour_row`` with the same keys and width, and its exact ``distance``.

    In each sample, a fraction ``recall`` of the rows get a neighbour within ``approx_factor`` times the distance
    to their nearest neighbour. Single-row samples are omitted.
    """
    if approx_factor < 1 or not 0 <= recall <= 1:
        raise ValueError("slack is a factor of at least 1, and recall a share")
    sample_keys = [*keys, "_width"]
    points = df.select(
        *keys,
        F.size("vals").alias("_width"),
        F.col("row_no").cast("bigint"),
        F.col("vals").cast("array<bigint>"),
    )
    large_samples = materialize(
        points.groupBy(*sample_keys)
        .agg(F.count("*").alias("_size"))
        .where(F.col("_size") > leaf_rows)
    )
    small_samples = _pack_points(
        skew_join(points, large_samples, sample_keys, "anti", spread_by=["row_no"]),
        sample_keys,
        "leaf",
    )
    neighbours = _search_leaves(
        small_samples.where(F.size("leaf.rows") > 1), sample_keys
    )
    if not large_samples.isEmpty():
        large_sample_points = materialize(
            skew_join(points, large_samples, sample_keys, spread_by=["row_no"])
        )
        neighbours = neighbours.union(
            _search_until_audit_passes(
                large_sample_points, sample_keys, approx_factor, recall, leaf_rows
            )
        )
    return neighbours.drop("_width")
