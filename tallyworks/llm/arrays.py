"""Texts as NumPy arrays, for the work that tasks do on Arrow batches."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"

# Tasks take texts in portions of about this many bytes, which bounds their memory.
CHUNK_BYTES = 1 << 21


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Cut a batch into runs of whole texts with about ``size`` bytes each. A row counts 64 bytes itself."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    )
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(cuts) if start < end]


def iter_chunks(
    batches: Iterable[pa.Array], size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    return (texts[part] for texts in batches for part in chunk_slices(texts, size))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hashes of sequences, from those of their beginnings and of their last elements."""
    return mix64(earlier * 0x9E3779B97F4A7C15 + later)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view of the eight bytes from every position on, each as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words of some texts, as spans of one buffer. Those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Lower-case A-Z and split at some ASCII separators, the space among them. Null has no words."""
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        table = bytes.maketrans(separators + upper, b" " * len(separators) + lower)
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *raw, b" " * 8]).translate(table)
        edges = run_starts(np.frombuffer(data, np.uint8) != ord(" "))[1:]
        starts, ends = edges[0::2].copy(), edges[1::2]
        return cls(
            data,
            starts,
            ends - starts,
            np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in raw])),
        )

    def as_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.lengths)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = self._hash_eight(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        np.add.at(
            hashes,
            word,
            self._hash_eight(self.starts[word] + skipped, self.lengths[word] - skipped),
        )
        return hashes

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        own_bytes = sliding_uint64_view(self.data)[starts] << (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        return mix64(mix64(own_bytes) + remaining.view(np.uint64))
