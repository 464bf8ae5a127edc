"""Sharded hash-to-count tables, aggregated by Spark into sorted arrays that workers memory-map.

A hash's leading bits select its shard, and its low 48 bits are the key within that shard. With a million entries
per shard, one lookup in 250 million hits a key collision. Rows of counts are highly repetitive, so they are
dictionary-encoded per shard, which brings each entry down to seven or eight bytes.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_starts
from tallyworks.llm.frames import store
from tallyworks.llm.workers import map_batches
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.folders import qualify_path, release

# An array of hashes and the value columns aligned with it.
Entries = tuple[np.ndarray, Iterable[np.ndarray]]

# A task merges its buffered blocks once it has received more than this many new entries.
_MAX_BUFFERED_ENTRIES = 1 << 20

# Maximum number of shards that a task keeps memory-mapped per table.
_MAPPED_SHARDS = 8192


def _bytes_at(column: pa.Array, row: int) -> pa.Buffer:
    """Return a zero-copy view of a binary value. Reading it as a scalar would copy it."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )
    return data[bounds[column.offset + row] : bounds[column.offset + row + 1]]


class _Block(NamedTuple):
    """Entries sorted by their 48-bit keys, which are split into ``high`` and ``low`` bits."""

    high: np.ndarray
    low: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def pack(cls, keys: np.ndarray, values: np.ndarray) -> "_Block":
        row_type = pa.binary(values.itemsize * values.shape[1])
        encoded = pa.Array.from_buffers(
            row_type, len(keys), [None, pa.py_buffer(values)]
        ).dictionary_encode()
        rows = np.frombuffer(encoded.dictionary.buffers()[1]).reshape(
            -1, values.shape[1]
        )[: len(encoded.dictionary)]
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(rows)))
        return cls((keys >> 16).astype(np.uint32), keys.astype(np.uint16), codes, rows)

    @classmethod
    def view(cls, batch: pa.RecordBatch, row: int, width: int) -> "_Block":
        high, low, codes, rows = (_bytes_at(batch[name], row) for name in cls._fields)
        rows = np.frombuffer(rows).reshape(-1, width)
        codes = np.frombuffer(codes, np.min_scalar_type(len(rows)))
        return cls(
            np.frombuffer(high, np.uint32), np.frombuffer(low, np.uint16), codes, rows
        )

    def record(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in self._asdict().items()}

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the keys found in this block, with their value rows."""
        high = (keys >> 16).astype(np.uint32)
        low = keys.astype(np.uint16)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self.high, high)
        while len(pending) and len(self.high):
            high_matches = (self.high.take(positions, mode="clip") == high[pending]) & (
                positions < len(self.high)
            )
            pending = pending[high_matches]
            positions = positions[high_matches]
            found = self.low[positions] == low[pending]
            yield pending[found], self.rows.take(self.codes[positions[found]], axis=0)
            pending = pending[~found]
            positions = positions[~found] + 1


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and a row of sums for each. Only one input column is in memory at a time."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    sums = np.empty((len(unique_keys), width))
    for col_idx, column in enumerate(columns):
        sums[:, col_idx] = np.bincount(group_ids, column, len(unique_keys))
    return unique_keys, sums


def _merge_blocks(blocks: list[_Block], width: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(
        [block.high.astype(np.uint64) << 16 | block.low for block in blocks]
    )
    columns = (
        np.concatenate([block.rows[block.codes, col_idx] for block in blocks])
        for col_idx in range(width)
    )
    return _sum_by_key(keys, columns, width)


def _group_by_shard(
    hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group hashes by shard, yielding each shard ID with its input indices and 48-bit keys, sorted by key."""
    keys = hashes & (1 << 48) - 1
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(keys)
    order = order[np.argsort(shard_ids[order], kind="stable")]
    keys, shard_ids = keys[order], shard_ids[order]
    for start, end in pairwise([*run_starts(shard_ids), len(shard_ids)]):
        yield int(shard_ids[start]), order[start:end], keys[start:end]


def _mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for a ``file:`` URI, or None for remote storage."""
    return uri.removeprefix("file:") if urlparse(uri).scheme == "file" else None


@dataclass(frozen=True)
class HashArrays:
    """A table stored in a folder that maps each hash to ``width`` integers. Create instances with ``at``."""

    folder: str
    shards: int
    width: int
    _mapped: dict[int, _Block] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, shards: int, width: int
    ) -> "HashArrays":
        return cls(qualify_path(spark, folder), shards, width)

    def write(
        self,
        source_df: DataFrame,
        extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
        summarize: Callable[[np.ndarray], list[int]],
    ) -> list[int]:
        """Extract entries from the source batches, sum them by hash and write the table.

        Entries are pre-aggregated before the shuffle, so hot keys do not cause skew. Values may be fractional
        as long as their sums are integers. Returns the element-wise total of ``summarize`` over all shards.
        """
        spark = source_df.sparkSession
        schema = "shard INT, " + ", ".join(f"{name} BINARY" for name in _Block._fields)
        blocks_df = map_batches(
            source_df, lambda batches: self._deal(extract_entries(batches)), schema
        )
        all_shards_df = spark.range(self.shards, numPartitions=1).selectExpr(
            "int(id)", *["X''"] * len(_Block._fields)
        )
        partitioned_df = blocks_df.union(all_shards_df).repartitionById(
            min(self.shards, get_shuffle_partitions(spark)), F.col("shard")
        )

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, keys, values = self._merge(batches)
            self._save(shard, _Block.pack(keys, np.rint(values, out=values)))
            yield pa.record_batch(
                {"figures": pa.array([summarize(values)], pa.list_(pa.int64()))}
            )

        summaries_df = store(
            partitioned_df.groupBy("shard").applyInArrow(
                write_shard, "figures ARRAY<BIGINT>"
            )
        )
        totals = (
            summaries_df.select(F.posexplode("figures"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .collect()
        )
        release(summaries_df)
        return [total for _, total in sorted(totals)]

    def share(self, spark: SparkSession) -> "HashArrays":
        """Let workers memory-map the table: in place if its folder is mounted, else from a copy on each executor."""
        if not _mounted_path(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)
        return self

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or all zeros if the hash is not in the table."""
        values = np.zeros((len(hashes), self.width))
        for shard, indices, keys in _group_by_shard(hashes, self.shards):
            for found, rows in self._map(shard).find(keys):
                values[indices[found]] = rows
        return values

    def _deal(self, chunks: Iterator[Entries]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            hashes, values = _sum_by_key(*chunk, self.width)
            blocks = [
                {
                    "shard": np.int32(shard),
                    **_Block.pack(keys, values.take(indices, axis=0)).record(),
                }
                for shard, indices, keys in _group_by_shard(hashes, self.shards)
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    def _merge(
        self, batches: Iterator[pa.RecordBatch]
    ) -> tuple[int, np.ndarray, np.ndarray]:
        blocks, num_buffered = [], 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for row in range(len(batch)):
                blocks.append(_Block.view(batch, row, self.width))
                num_buffered += len(blocks[-1].high)
                if num_buffered > _MAX_BUFFERED_ENTRIES:
                    blocks = [_Block.pack(*_merge_blocks(blocks, self.width))]
                    num_buffered = 0
        return shard, *_merge_blocks(blocks, self.width)

    def _save(self, shard: int, block: _Block) -> None:
        """Write a shard to a temporary file, then rename it. All attempts write the same data, so retries are safe."""
        local_path = _mounted_path(self.folder)
        filesystem, folder = (
            (fs.LocalFileSystem(), local_path)
            if local_path
            else fs.FileSystem.from_uri(self.folder)
        )
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        batch = pa.RecordBatch.from_pylist([block.record()])
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def _map(self, shard: int) -> _Block:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAPPED_SHARDS:
                self._mapped.popitem()
            folder = _mounted_path(self.folder) or SparkFiles.get(
                posixpath.basename(self.folder)
            )
            with pa.memory_map(f"{folder}/{shard}.arrow") as file:
                self._mapped[shard] = _Block.view(
                    pa.ipc.open_file(file).get_batch(0), 0, self.width
                )
        return self._mapped[shard]
