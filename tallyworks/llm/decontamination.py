"""Benchmark contamination detection using Wu-Manber (1994) multi-pattern matching.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching is done at the
word level: each word is encoded as its ID in the benchmark vocabulary, so comparing IDs is exact.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    Words,
    chain,
    to_list_array,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
)
from tallyworks.llm.frames import extend, let, store
from tallyworks.llm.workers import batch_udf
from tallyworks.sources.folders import release

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Number of word positions each cursor scans in the vectorized search.
_LANE = 256


def _hash_ngrams(word_ids: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(n):
        hashes = chain(hashes, word_ids[starts + offset].astype(np.uint64))
    return hashes


class WuManber:
    """Matcher for distinct, equal-length patterns, given as the rows of a matrix of word IDs."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = len(patterns).bit_length() + 4
        word_ids = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        # Shift table: how far the search can advance before a block aligns with an occurrence in some pattern.
        max_shift = min(self.length - self.block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._last_block(word_ids, starts - shift)] = shift
        keys = self._bucket_keys(word_ids, starts)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def _last_block(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            _hash_ngrams(word_ids, starts + self.length - self.block, self.block)
            >> 64 - self.bits
        )

    def _bucket_keys(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the suffix hash (the bucket) with a prefix hash that limits candidates for common suffixes."""
        return (
            self._last_block(word_ids, starts) << 32
            | _hash_ngrams(word_ids, starts, self.length - self.block) >> 32
        )

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot skip."""
        cursors = np.arange(0, len(word_ids) - self.length + 1, _LANE)
        limits = np.minimum(cursors + _LANE, len(word_ids) - self.length + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._last_block(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        candidates = self.stops(word_ids)
        keys = self._bucket_keys(word_ids, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(candidates, counts)
        pattern_idx = self.bucketed[concat_ranges(bucket_starts, counts)]
        is_match = (
            word_ids[starts[:, None] + np.arange(self.length)]
            == self.patterns[pattern_idx]
        ).all(axis=1)
        return starts[is_match], pattern_idx[is_match]


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index for n-grams of one length. N-gram ``i`` occurs in ``items[bounds[i]:bounds[i + 1]]``."""

    matcher: WuManber
    items: np.ndarray
    bounds: np.ndarray


def _distinct_pairs(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique(
        np.concatenate(
            [np.empty(0, np.int64), *(a << 32 | b for a, b in zip(left, right))]
        )
    )
    return packed >> 32, packed & 0xFFFFFFFF


class _BenchmarkIndex:
    """Search index for benchmark items. Short items are indexed separately to avoid slowing other searches."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words = Words.split(texts, _SEPARATORS)
        encoded = words.as_arrow().dictionary_encode()
        self.ids = ids
        self.vocabulary = encoded.dictionary
        self.windows = []
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(words.bounds)
        ngram_lengths = np.minimum(word_counts, window)
        for length in np.unique(ngram_lengths[ngram_lengths > 0]):
            items = np.flatnonzero(ngram_lengths == length)
            counts = word_counts[items] - length + 1
            ngrams = word_ids[
                concat_ranges(words.bounds[items], counts)[:, None] + np.arange(length)
            ]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_idx, item_idx = _distinct_pairs(
                [pattern_idx], [np.repeat(items, counts)]
            )
            self.windows.append(
                _NgramIndex(
                    WuManber(patterns),
                    item_idx,
                    counts_to_offsets(np.bincount(pattern_idx)),
                )
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, _SEPARATORS)
        word_ids = (
            pc.index_in(words.as_arrow(), self.vocabulary).fill_null(-1).to_numpy()
        )
        hit_mask = np.zeros(len(word_ids), bool)
        docs = []
        items = []
        for ngram_index in self.windows:
            starts, pattern_idx = ngram_index.matcher.search(word_ids)
            doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = (
                starts + ngram_index.matcher.length <= words.bounds[doc_idx + 1]
            )
            hit_mask[
                starts[within_doc, None] + np.arange(ngram_index.matcher.length)
            ] = True
            doc_idx, pattern_idx = _distinct_pairs(
                [doc_idx[within_doc]], [pattern_idx[within_doc]]
            )
            counts = (
                ngram_index.bounds[pattern_idx + 1] - ngram_index.bounds[pattern_idx]
            )
            docs.append(np.repeat(doc_idx, counts))
            items.append(
                ngram_index.items[
                    concat_ranges(ngram_index.bounds[pattern_idx], counts)
                ]
            )
        docs, items = _distinct_pairs(docs, items)
        hits = np.flatnonzero(hit_mask)
        hit_bounds = np.searchsorted(hits, words.bounds)
        columns = {
            "n_words": np.diff(words.bounds),
            "hit_words": to_list_array(
                hit_bounds, hits - np.repeat(words.bounds[:-1], np.diff(hit_bounds))
            ),
            "item_ids": to_list_array(
                np.searchsorted(docs, np.arange(len(texts) + 1)), self.ids.take(items)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _scan(text_column: str, items: DataFrame, window: int) -> Column:
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(ids, texts, window)
    )

    @batch_udf("n_words BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_index.value.scan, iter_chunks(batches))

    return scan(text_column)


def _build_contamination_struct(scan_result: Column, merge_previous: bool) -> Column:
    def merge_array_field(name: str) -> Column:
        values = (
            F.concat(scan_result[name], name) if merge_previous else scan_result[name]
        )
        return F.sort_array(F.array_distinct(F.array_compact(values))).alias(name)

    contaminated = F.size(scan_result["hit_words"]) > 0
    return F.struct(
        scan_result["n_words"].alias("n_words"),
        merge_array_field("hit_words"),
        merge_array_field("item_ids"),
        (
            contaminated | F.col("contaminated") if merge_previous else contaminated
        ).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Search each document for all ``window``-word n-grams of a benchmark with ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``hit_words`` (zero-based positions of matched words), ``item_ids`` (matched IDs as sorted
    strings) and a ``contaminated`` flag. An item shorter than the window is treated as a single n-gram. Null texts
    and texts without words never match. Items with a null ID can match but are omitted from ``item_ids``, and
    duplicate IDs are listed once. Duplicate documents each keep their own row.

    Documents are never shuffled. To support benchmarks of any size, the benchmark is broadcast in blocks of about
    ``block_bytes`` of text, with one pass over the documents per block.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    previous_dfs = []
    for block in range(n_blocks):
        if block:
            docs = store(docs)
            release(*previous_dfs)
            previous_dfs = [docs]
        hits = _scan(
            text_column,
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            ),
            window,
        )
        docs = extend(
            docs,
            let(
                hits,
                lambda scan_result: _build_contamination_struct(scan_result, block > 0),
            ),
        )
    return docs
