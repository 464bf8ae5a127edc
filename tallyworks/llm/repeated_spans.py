"""Exact substring deduplication by prefix doubling over a sparse suffix array.

A *window* is any ``length`` consecutive bytes of a text. Every window that also occurs elsewhere is removed.
Sorting every suffix would shuffle the corpus many times, so only the relevant suffixes are sorted:

1. A window that contains a unique fingerprint is itself unique. The remaining windows form candidate *regions*.
   A region with an exact duplicate repeats in full, and only one copy of each distinct region is processed further.
2. Suffixes start at content-defined *anchors* (minimizers), so equal windows have equal anchors. The bytes up to
   a subsequent anchor form a *phrase*, and phrases are the alphabet of the suffix array.
3. Spark sorts the suffixes by their first phrase, then by pairs of ranks 1, 2, 4, ... phrases apart, reranking
   after each round (Manber and Myers, 1993). A suffix drops out once it is unique or its rank covers all the
   phrases within the length threshold.
4. Two windows are equal if their first anchors have the same rank and the few bytes flanking those phrases match.

Fingerprints are only used to prune unique windows. Comparisons rely on 64-bit hashes for the bytes in step 4 and
for the ranks of very frequent phrases (hot keys), which must not be shuffled to a single task.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    chain,
    sliding_uint64_view,
    to_list_array,
    counts_to_offsets,
    chunk_slices,
    run_starts,
)
from tallyworks.llm.frames import document_key, enrich_from_matches, let, store, text_of
from tallyworks.llm.workers import batch_udf, map_batches
from tallyworks.operators.joins import find_hot_keys
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.folders import release

# Long texts are split into overlapping pieces, each covering this many window start offsets.
PIECE_BYTES = 1 << 17

# Target number of windows per task in the final step.
_WINDOWS_PER_TASK = 1 << 19


def _pieces(
    docs: DataFrame, key: Column, data: Column, length: int, piece_bytes: int
) -> DataFrame:
    texts = docs.select(key.alias("doc"), data.alias("data")).filter(
        F.length("data") >= length
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.length("data") - length, F.lit(piece_bytes))
    )
    piece = F.substring("data", F.col("start") + 1, piece_bytes + length - 1)
    return texts.withColumn("start", starts).select("doc", "start", piece.alias("data"))


def _iter_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Yield chunks of rows with their concatenated ``data`` buffer and the row offsets into it."""
    for batch in batches:
        for chunk in chunk_slices(batch["data"], PIECE_BYTES):
            texts = batch["data"][chunk].to_pylist()
            yield batch[chunk].drop_columns("data"), b"".join(texts), counts_to_offsets(
                [len(text) for text in texts]
            )


def _minimizers(data: bytes, window_size: int) -> np.ndarray:
    """For each sliding window of ``window_size`` positions, return the start of the 8-byte run with the lowest hash."""
    keys = sliding_uint64_view(data) * 0x9E3779B97F4A7C15
    keys |= 0xFFFFFFFF
    # Break ties toward later positions, so that phrases stay long in periodic text.
    keys -= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (~keys & 0xFFFFFFFF).view(np.int64)


def _find_anchors(
    minimizers: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the anchors with at least ``min_bytes`` remaining in their row.

    Returns each anchor's position, its row index, and the first and last positions that have it as their minimizer.
    """
    first = run_starts(minimizers)
    last = np.append(first[1:], len(minimizers)) - 1
    anchors = minimizers[first]
    row_idx = np.searchsorted(offsets, anchors, "right") - 1
    valid = (last >= offsets[row_idx]) & (anchors + min_bytes <= offsets[row_idx + 1])
    return (
        anchors[valid],
        row_idx[valid],
        np.maximum(first, offsets[row_idx])[valid],
        last[valid],
    )


def _fingerprints(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield half-window hashes, each with the range ``[first, stop)`` of start offsets of its enclosing windows."""
    size = length // 2
    for rows, data, offsets in _iter_buffers(batches):
        anchors, row_idx, _, last = _find_anchors(
            _minimizers(data, size - 7), offsets, size
        )
        words = sliding_uint64_view(data)[anchors + np.arange(0, size - 7, 8)[:, None]]
        columns = {
            "fingerprint": reduce(chain, words).view(np.int64),
            "first": (anchors + size - length - offsets[row_idx]).astype(np.int32),
            "stop": (last + 1 - offsets[row_idx]).astype(np.int32),
        }
        yield pa.record_batch(
            {name: rows[name].take(row_idx) for name in rows.schema.names} | columns
        )


def _find_candidate_regions(pieces: DataFrame, length: int) -> DataFrame:
    """Return the regions covered by windows whose fingerprints all occur more than once."""
    keyed_pieces = pieces.withColumns(
        {"id": F.xxhash64("doc.id"), "digest": F.xxhash64("data")}
    )
    fingerprints = map_batches(
        keyed_pieces.select("id", "digest", "data"),
        partial(_fingerprints, length=length),
        "id BIGINT, digest BIGINT, fingerprint BIGINT, first INT, stop INT",
    )
    location_aggs = [
        F.min(name).alias(name) for name in ("id", "digest", "first", "stop")
    ]
    unique = (
        fingerprints.groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    excluded = unique.groupBy("id", "digest").agg(
        F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("out")
    )
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.coalesce("out.stop", F.array())).alias("first"),
        F.concat(
            F.coalesce("out.first", F.array()), F.array(F.length("data") - length + 1)
        ).alias("stop"),
    )
    return (
        keyed_pieces.join(excluded, ["id", "digest"], "left")
        .select("doc", "start", "data", F.inline(gaps))
        .filter(F.col("first") < F.col("stop"))
        .withColumn("size", F.col("stop") - F.col("first") + length - 1)
        .select(
            "doc",
            (F.col("start") + F.col("first")).alias("start"),
            "size",
            F.substring("data", F.col("first") + 1, F.col("size")).alias("data"),
        )
    )


def _phrases(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per suffix, in text order.

    ``depth`` is the number of the suffix's phrases contained in every window that has it as its first anchor.
    ``hops`` holds, for each doubling round, the row offset to the second half of its rank pair. Its ``windows``
    begin at consecutive offsets from ``start``, which is ``head`` bytes before the anchor. ``flanks`` holds the
    bytes of those windows that fall outside the phrases.
    """
    minimizer_window = min(64, length // 6)
    for rows, data, offsets in _iter_buffers(batches):
        minimizers = _minimizers(data, minimizer_window)
        anchors, row_idx, first, last = _find_anchors(
            minimizers, offsets, minimizer_window + 8
        )
        max_anchor = (
            np.minimum(anchors + length - minimizer_window + 1, offsets[row_idx + 1])
            - minimizer_window
            - 8
        )
        path = [anchors]
        depth = np.zeros(len(anchors), np.int32)
        while (active := path[-1] <= max_anchor).any():
            path.append(
                np.where(active, minimizers.take(path[-1] + 1, mode="clip"), path[-1])
            )
            depth += active
        spans = 1 << np.arange(len(path).bit_length())
        suffix_idx, level = np.nonzero(depth[:, None] > spans)
        partner = np.array(path)[
            np.minimum(spans[level], depth[suffix_idx] - spans[level]), suffix_idx
        ]
        hops = (np.searchsorted(anchors, partner) - suffix_idx).astype(np.int32)
        last = np.minimum(last, offsets[row_idx + 1] - length)
        bounds = np.stack([first, anchors, path[1], path[-1], last], axis=1).tolist()
        columns = {
            "doc": rows["doc"].take(row_idx),
            "phrase": pa.array(
                [data[anchor:next_anchor] for _, anchor, next_anchor, _, _ in bounds],
                pa.binary(),
            ),
            "depth": depth,
            "hops": to_list_array(
                np.searchsorted(suffix_idx, np.arange(len(anchors) + 1)), hops
            ),
            "start": rows["start"].to_numpy()[row_idx] + first - offsets[row_idx],
            "head": anchors - first,
            "windows": np.maximum(last - first + 1, 0).astype(np.int32),
            "flanks": pa.array(
                [
                    data[a:b] + data[c : d + length] if a <= d else b""
                    for a, b, _, c, d in bounds
                ]
            ),
        }
        yield pa.record_batch(columns)


def _build_suffixes(regions: DataFrame, length: int) -> DataFrame:
    columns = "phrase BINARY, depth INT, hops ARRAY<INT>, start BIGINT, head BIGINT, windows INT, flanks BINARY"
    schema = f"doc {regions.schema['doc'].dataType.simpleString()}, {columns}"
    suffixes = map_batches(
        regions.select("doc", "start", "data"), partial(_phrases, length=length), schema
    )
    return store(suffixes.withColumn("position", F.monotonically_increasing_id()))


def _rerank(suffixes: DataFrame, key: list[Column], is_hot: Column) -> DataFrame:
    """Group suffixes by key, rank each group by its minimum position, and drop the unique suffixes.

    To avoid skew, suffixes that begin with a hot phrase are not grouped. Their rank is a negative hash of the key.
    """
    key_window = Window.partitionBy(*key, F.when(is_hot, F.col("position")))
    rank = F.when(is_hot, F.xxhash64(*key).bitwiseOR(-(1 << 63))).otherwise(
        F.min("position").over(key_window)
    )
    is_shared = is_hot | (F.count("*").over(key_window) > 1)
    ranked = suffixes.select(
        "position", "depth", "hops", rank.alias("rank"), is_shared.alias("shared")
    )
    return store(ranked.filter("shared").drop("shared"))


def _rank_by_prefix_doubling(suffixes: DataFrame) -> list[DataFrame]:
    """Return one DataFrame of ranks per level, for the suffixes not unique in their first 1, 2, 4, ... phrases."""
    hot_keys = find_hot_keys(suffixes, ["phrase"])
    flagged = suffixes.join(
        F.broadcast(hot_keys), F.struct("phrase") == F.col("_key"), "left"
    )
    levels = [_rerank(flagged, [F.col("phrase")], F.col("_ways").isNotNull())]
    release(hot_keys)
    for level in count():
        ranks, span = levels[-1], 1 << level
        pending = ranks.filter(F.col("depth") > span)
        if pending.isEmpty():
            return levels
        partners = ranks.select(
            F.col("position").alias("partner"), F.col("rank").alias("partner_rank")
        )
        pairs = pending.withColumn(
            "partner", F.col("position") + F.get("hops", level)
        ).join(partners, "partner")
        key = [F.col("rank"), F.col("partner_rank"), F.least("depth", F.lit(2 * span))]
        levels.append(_rerank(pairs, key, F.col("rank") < 0))


def _find_unique_windows(suffixes: DataFrame) -> DataFrame:
    """Return a bitmask of unique windows, ``lone``, for each suffix that has any."""
    windows = suffixes.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    flank_bytes = F.substring(
        "flanks", F.col("shift") + 1, F.length("flanks") - F.col("windows") + 1
    )
    return (
        windows.groupBy(
            "rank", F.xxhash64("depth", F.col("head") - F.col("shift"), flank_bytes)
        )
        .agg(
            F.count("*").alias("copies"),
            F.min("position").alias("position"),
            F.min("shift").alias("shift"),
        )
        .filter("copies = 1")
        .groupBy("position")
        .agg(F.expr("bit_or(shiftleft(1L, shift))").alias("lone"))
    )


def _find_repeated_spans(suffixes: DataFrame, length: int) -> DataFrame:
    """Return the byte range ``[start, end)`` covered by each suffix's repeated windows. Releases ``suffixes``."""
    levels = _rank_by_prefix_doubling(suffixes)
    final_ranks = reduce(
        DataFrame.union,
        (ranks.filter(F.col("depth") <= 1 << n) for n, ranks in enumerate(levels)),
    )
    suffixes_with_windows = suffixes.filter("windows > 0").drop("phrase", "hops")
    ranked = store(
        suffixes_with_windows.join(final_ranks.select("position", "rank"), "position")
    )
    release(suffixes, *levels)
    n_windows = ranked.agg(F.sum("windows")).first()[0] or 0
    n_tasks = max(
        math.ceil(n_windows / _WINDOWS_PER_TASK),
        min(get_shuffle_partitions(ranked.sparkSession), 1 + (n_windows >> 14)),
    )
    # Explode windows after the shuffle, except for hot phrases, whose windows are pre-aggregated before it.
    unique_windows = _find_unique_windows(
        ranked.filter("rank >= 0").repartition(n_tasks, "rank")
    )
    unique_windows = unique_windows.union(
        _find_unique_windows(ranked.filter("rank < 0"))
    )
    shift_bounds = F.lit(0), F.col("windows") - 1
    repeated_shifts = F.filter(
        F.sequence(*shift_bounds), lambda shift: F.getbit("lone", shift) == 0
    )
    repeated_spans = store(
        ranked.join(unique_windows, "position", "left")
        .withColumn(
            "shifts",
            F.when(F.col("lone").isNull(), F.array(*shift_bounds)).otherwise(
                repeated_shifts
            ),
        )
        .filter(F.size("shifts") > 0)
        .select(
            "doc",
            (F.col("start") + F.array_min("shifts")).alias("start"),
            (F.col("start") + F.array_max("shifts") + length).alias("end"),
        )
    )
    release(ranked)
    return repeated_spans


def _merge_and_remove_spans(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Merge each text's sorted spans, packed as ``start << 32 | end``, and remove them from the text."""
    for texts, span_lists in batches:
        for chunk in chunk_slices(texts):
            packed = span_lists[chunk].flatten().to_numpy()
            offsets = counts_to_offsets(span_lists[chunk].value_lengths().to_numpy())
            removed_spans, kept_bytes = [], []
            for text, (first, stop) in zip(texts[chunk].to_pylist(), pairwise(offsets)):
                bounds = []
                for span in packed[first:stop].tolist():
                    if bounds and span >> 32 <= bounds[-1]:
                        bounds[-1] = max(bounds[-1], span & 0xFFFFFFFF)
                    else:
                        bounds += [span >> 32, span & 0xFFFFFFFF]
                removed_spans.append(list(zip(bounds[0::2], bounds[1::2])))
                kept_bytes.append(
                    b"".join(
                        text[a:b]
                        for a, b in zip([0, *bounds[1::2]], [*bounds[0::2], len(text)])
                    )
                )
            spans = pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            )
            yield pa.record_batch(
                {"removed_spans": spans, "kept_bytes": pa.array(kept_bytes)}
            ).to_struct_array()


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text: str = "text",
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs elsewhere, in the same text or another.

    Adds ``removed_spans`` (maximal byte ranges, end-exclusive), ``kept_bytes``, and their decoded form
    ``kept_text``, in which a partially removed character becomes U+FFFD. All occurrences are removed, including
    the first. They may overlap but never cross text boundaries. Null text is treated as empty. IDs may be
    duplicated or null, and duplicate rows count as repeats like any other copy.
    """
    if length < 16:
        raise ValueError("passages must be at least 16 bytes long")
    key = document_key(id_column, text)
    data = text_of(text).cast("binary")
    regions = store(
        _find_candidate_regions(_pieces(docs, key, data, length, piece_bytes), length)
    )
    distinct_regions = regions.groupBy("data").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start")).alias("first")
    )
    distinct_regions = store(distinct_regions.select("first.*", "data", "copies"))
    duplicate_regions = regions.join(
        distinct_regions.filter("copies = 1"), ["doc", "start"], "anti"
    )
    spans = _find_repeated_spans(_build_suffixes(distinct_regions, length), length)
    all_spans = spans.union(
        duplicate_regions.select("doc", "start", F.col("start") + F.col("size"))
    )
    packed = F.shiftleft("start", 32) + F.col("end")
    spans_by_doc = store(
        all_spans.groupBy("doc").agg(F.sort_array(F.collect_set(packed)).alias("spans"))
    )
    release(regions, distinct_regions, spans)
    remove_udf = batch_udf(
        "removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"
    )(_merge_and_remove_spans)

    def build_output(match: Column) -> Column:
        return let(
            remove_udf(data, F.coalesce(match["spans"], F.array())),
            lambda result: result.withField(
                "kept_text", F.make_valid_utf8(result["kept_bytes"].cast("string"))
            ),
        )

    return enrich_from_matches(docs, key, spans_by_doc, build_output)
