"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in a quarter of the space.

A hash's leading bits select one of 256 buckets. Each bucket's register encodes its minimum hash like a
floating-point number: a six-bit exponent for the position of the leading one bit, and a ten-bit mantissa.
"""

import numpy as np

from tallyworks.llm.arrays import chain, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used after the bucket bits. A double represents them exactly.
_VALUE_BITS = 52


def registers(hashes: np.ndarray, set_ids: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set, given the set ID of each hash. Empty buckets are 0."""
    min_values = np.full(num_sets * BUCKETS, np.inf)
    values = (hashes << BUCKET_BITS >> 64 - _VALUE_BITS | 1) / 2.0**_VALUE_BITS
    np.minimum.at(
        min_values,
        set_ids * BUCKETS + (hashes >> 64 - BUCKET_BITS).view(np.int64),
        values,
    )
    non_empty = np.isfinite(min_values)
    mantissa, exponent = np.frexp(min_values[non_empty])
    packed = np.zeros(len(min_values), np.uint16)
    packed[non_empty] = (1 - exponent << MANTISSA_BITS) + (
        (2 * mantissa - 1) * 2**MANTISSA_BITS
    ).astype(np.int32)
    return packed.reshape(num_sets, BUCKETS)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill each empty bucket from the first non-empty one it probes.

    Each bucket has its own fixed probe sequence (Shrivastava, 2017), so the probability that two small sets
    match in a bucket still equals their similarity.
    """
    tagged = np.where(
        sketches > 0, np.arange(BUCKETS, dtype=np.uint64) << 16 | sketches, 0
    )
    probe_order = (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    dense = tagged.copy()
    row, bucket = np.nonzero((sketches == 0) & sketches.any(axis=1, keepdims=True))
    for probe in probe_order:
        if not len(row):
            break
        dense[row, bucket] = fill_values = tagged[row, probe[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return dense


def band_hashes(sketches: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return the LSH band hashes of each sketch, using ``rows_per_band`` registers per band."""
    dense = _densify(sketches)
    hashes = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(sketches), 1))
    for row in range(rows_per_band):
        hashes = chain(hashes, dense[:, row * num_bands : (row + 1) * num_bands])
    return hashes


def expected_collisions(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    edges = np.log1p(-(2.0 ** -np.arange(BUCKET_BITS, BUCKET_BITS + _VALUE_BITS)))
    a, b = (np.diff(np.exp(sizes[:, None] * edges)) for sizes in (sizes_a, sizes_b))
    return (a * b).sum(axis=1) * BUCKETS / 2**MANTISSA_BITS


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise, collision-corrected Jaccard similarity and the number of buckets used to estimate it."""
    num_used = np.maximum(np.count_nonzero(a | b, axis=1), 1)
    num_matches = np.count_nonzero((a == b) & (a > 0), axis=1)
    return (num_matches - expected_collisions(sizes_a, sizes_b)) / num_used, num_used
