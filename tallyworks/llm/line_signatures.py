"""NumPy MinHash signatures for ``line_dedup``, using one hash function per signature value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    chain,
    to_list_array,
    mix64,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
)
from tallyworks.llm.workers import batch_udf

# Keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15


def _compute_minhashes(lines: list[str], width: int, num_hashes: int) -> np.ndarray:
    """Return each line's minimum shingle hash under each of ``num_hashes`` independent hash functions."""
    padded = [line.ljust(width, "\n") for line in lines]
    code_points = np.frombuffer(
        "".join([*padded, "\n" * (width - 1)]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    line_offsets = counts_to_offsets([len(line) for line in padded])
    window_hashes = np.ones(line_offsets[-1], np.uint64)
    for offset in range(width):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += code_points[offset : offset + len(window_hashes)]
    shingle_counts = np.diff(line_offsets) - width + 1
    shingles = mix64(window_hashes[concat_ranges(line_offsets[:-1], shingle_counts)])
    starts = counts_to_offsets(shingle_counts)[:-1]
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
    # A product's low bits are determined by the shingle's low bits, so mix them before they are used in a tag.
    return mix64(
        np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
    )


def compute_line_signatures(
    lines: DataFrame, width: int, bands: int, rows: int, num_tag_values: int
) -> DataFrame:
    """Return each ``node`` with its line's LSH ``buckets`` and a ``tag`` of ``num_tag_values`` 3-bit MinHashes."""

    @batch_udf("buckets ARRAY<BIGINT>, tag BIGINT")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches):
            chunks = iter_chunks([texts], _CHUNK_BYTES)
            minhashes = np.concatenate(
                [
                    _compute_minhashes(chunk.to_pylist(), width, bands * rows)
                    for chunk in chunks
                ]
            )
            buckets = np.arange(1, bands + 1, dtype=np.uint64)
            for row in np.hsplit(minhashes, rows):
                buckets = chain(buckets, row)
            tag_bits = (minhashes[:, :num_tag_values] & 7).astype(np.int64)
            columns = {
                "buckets": to_list_array(
                    np.arange(len(texts) + 1) * bands, buckets.ravel().view(np.int64)
                ),
                "tag": (tag_bits << 3 * np.arange(tag_bits.shape[1])).sum(axis=1),
            }
            yield pa.record_batch(columns).to_struct_array()

    return lines.select("node", compute_signatures("line").alias("signature")).select(
        "node", "signature.*"
    )
