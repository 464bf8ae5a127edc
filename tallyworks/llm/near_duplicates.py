"""Near-duplicate document detection with HyperMinHash: LSH banding, similarity estimation, then exact verification.

Each document is represented by its distinct five-word shingles, or by a single shingle if it has fewer words. Text
is tokenized on ASCII whitespace, with A-Z lowercased, and each shingle is identified by a 64-bit hash.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import hyperminhash, union_find
from tallyworks.llm.arrays import (
    Words,
    chain,
    to_list_array,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
)
from tallyworks.llm.frames import (
    document_key,
    enrich_from_matches,
    join_aggregates,
    store,
)
from tallyworks.llm.linking import (
    PARITY_WORDS,
    Linker,
    choose_lsh_params,
    find_shared_buckets,
    join_pair_values,
)
from tallyworks.llm.workers import batch_udf
from tallyworks.sources.folders import release

# Maximum LSH false-negative rate for pairs exactly at the threshold. The rate falls quickly at higher similarity.
MISS_RATE = 1e-5

# A pair is verified unless its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6

# Use small chunks so that the registers of many short texts do not exceed a task's memory.
_CHUNK_BYTES = 1 << 19


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(texts)
    word_counts = np.diff(words.bounds)
    word_hashes = words.hashes()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = np.ones(len(starts), np.uint64)
    for offset in range(width):
        shingles = chain(
            shingles,
            word_hashes.take(starts + offset, mode="clip") * (offset < available_words),
        )
    sorted_shingles = [
        np.sort(shingles[start:end])
        for start, end in pairwise(counts_to_offsets(shingle_counts))
    ]
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.BUCKETS
    )


def _sketch(text: str, width: int) -> Column:
    @batch_udf("size BIGINT, digest BINARY, registers BINARY")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, _CHUNK_BYTES):
            sets = _shingle_sets(texts, width)
            sizes = np.array([len(shingles) for shingles in sets])
            registers = hyperminhash.registers(
                np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
            )
            columns = {
                "size": sizes,
                "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "registers": [row.tobytes() for row in registers],
            }
            yield pa.record_batch(columns).to_struct_array()

    return compute_sketches(text)


def _lsh_buckets(registers: Column, threshold: float) -> Column:
    bands, rows = choose_lsh_params(hyperminhash.BUCKETS, threshold, MISS_RATE)

    @batch_udf("ARRAY<BIGINT>")
    def compute_buckets(sketches: pa.Array) -> pa.Array:
        hashes = hyperminhash.band_hashes(_sketches_to_matrix(sketches), bands, rows)
        return to_list_array(
            np.arange(len(sketches) + 1) * bands, hashes.view(np.int64).ravel()
        )

    return compute_buckets(registers)


def _shingles(text: str, width: int) -> Column:
    @batch_udf("ARRAY<BIGINT>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, _CHUNK_BYTES):
            sets = _shingle_sets(texts, width)
            yield to_list_array(
                counts_to_offsets([len(hashes) for hashes in sets]),
                np.concatenate(sets).view(np.int64),
            )

    return compute_shingles(text)


def _filter_pairs_by_sketch(
    pairs: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    @batch_udf("BOOLEAN")
    def passes_sketch_filter(a: pa.Array, b: pa.Array) -> pa.Array:
        sketches = [_sketches_to_matrix(side.field("registers")) for side in (a, b)]
        estimate, num_used_registers = hyperminhash.estimate_jaccard(
            *sketches, a.field("size").to_numpy(), b.field("size").to_numpy()
        )
        return pa.array(
            estimate
            >= threshold
            - _STANDARD_ERRORS
            * np.sqrt(threshold * (1 - threshold) / num_used_registers)
        )

    return (
        join_pair_values(pairs, items, "sketch")
        .filter(passes_sketch_filter("of_a", "of_b"))
        .select("a", "b")
    )


def _passes_size_filter(a: Column, b: Column, threshold: float) -> Column:
    return F.least(a, b) >= F.floor(threshold * F.greatest(a, b))


def _parities(sets: DataFrame) -> DataFrame:
    @batch_udf("ARRAY<BIGINT>")
    def compute_parity(shingles: pa.Array) -> pa.Array:
        hashes = shingles.flatten().to_numpy()
        words = np.zeros(len(shingles) * PARITY_WORDS, np.int64)
        offsets = np.arange(len(shingles) + 1) * PARITY_WORDS
        word_indexes = (
            np.repeat(offsets[:-1], shingles.value_lengths().to_numpy())
            + (hashes >> 6) % PARITY_WORDS
        )
        np.bitwise_xor.at(words, word_indexes, 1 << (hashes & 63))
        return to_list_array(offsets, words)

    return sets.select("node", "size", compute_parity("set").alias("parity"))


def _select_canonical_docs(
    sketches: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Map each distinct shingle set's ``digest`` to the minimum document key in its component, as ``keeper``."""
    deduplicated = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("doc", "size", "registers")).alias("set"))
    )
    sets = store(
        deduplicated.select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "set.doc",
            F.struct("set.size", "set.registers").alias("sketch"),
            _lsh_buckets(F.col("set.registers"), threshold).alias("buckets"),
        )
    )
    candidates = find_shared_buckets(sets).join(
        sets.selectExpr("node", "doc", "sketch", "sketch.size AS tag"), "node"
    )
    with_text = candidates.join(texts, "doc").dropDuplicates(["node"])
    items = store(
        with_text.withColumn("content", _shingles("text", width)).drop("doc", "text")
    )
    size_filter = partial(_passes_size_filter, threshold=threshold)
    sketch_filter = partial(_filter_pairs_by_sketch, items=items, threshold=threshold)
    forest = Linker(
        items, threshold, size_filter, screen=sketch_filter, parities=_parities
    ).forest()
    with_roots = union_find.find(sets.select("node", "digest", "doc"), forest)
    canonical_by_root = with_roots.groupBy("root").agg(F.min("doc").alias("keeper"))
    canonical_docs = store(
        join_aggregates(with_roots, canonical_by_root, "root").select(
            "digest", "keeper"
        )
    )
    release(sets, items, forest)
    return canonical_docs


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, the component's minimum id as ``component_id``, and a ``kept`` flag for its canonical
    document. A text that is null or has no words matches nothing and is always kept. Null ids sort last. If several
    texts share the minimum id, one is kept; rows with the same id and text count as one document and get the same flag.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    key = document_key(id_column, text)
    texts = docs.select(key.alias("doc"), F.col(text).alias("text"))
    sketches = store(
        texts.select("doc", _sketch("text", shingle_words).alias("sketch")).select(
            "doc", "sketch.*"
        )
    )
    canonical_docs = _select_canonical_docs(sketches, texts, threshold, shingle_words)
    matches = store(
        sketches.join(canonical_docs, "digest")
        .select("doc", "size", "keeper")
        .distinct()
    )
    release(sketches, canonical_docs)

    def build_output_fields(match: Column) -> Column:
        return F.struct(
            F.coalesce(match["size"], F.lit(0)).alias("n_shingles"),
            F.coalesce(match["keeper"]["id"], F.col(id_column)).alias("component_id"),
            match["keeper"].eqNullSafe(match["doc"]).alias("kept"),
        )

    return enrich_from_matches(docs, key, matches, build_output_fields)
