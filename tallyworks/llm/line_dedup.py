"""Exact and near-duplicate line removal for a text corpus.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character shingles, LSH
banding generates candidate pairs, Jaccard similarity on the full shingle sets verifies them, and union-find merges
the matches into connected components. Lines and shingles are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import union_find
from tallyworks.llm.frames import document_key, enrich_from_matches, let, store
from tallyworks.llm.line_signatures import compute_line_signatures
from tallyworks.llm.linking import Linker, find_shared_buckets
from tallyworks.session import settings
from tallyworks.sources.folders import scratch_scope

# Lines are sliced as UTF-32, whose fixed width allows random access to characters.
_CHAR_BYTES = 4

# A line's tag packs three bits from each of _TAGGED signature values. A pair is verified unless the similarity
# estimated from its tags is more than _STANDARD_ERRORS standard errors below the threshold.
_TAGGED, _STANDARD_ERRORS = 21, 4

# With this many samples per signature bin, about one line in a thousand has an empty bin and needs a second pass.
_THROWS_PER_VALUE = 10

# Each sample's hash is split into bits that select a bin and bits that rank the sample within that bin.
_PICKING_BITS, _COMPETING_BITS = 24, 40

# This ratio of shared to other shingles nearly always confirms a match. Otherwise, the full sets are compared.
_SHARED_SHINGLE_RATIO = 6

_LINKING_CONF = {
    # The scratch tables mostly hold hashes, which do not benefit from dictionary encoding or compression.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "uncompressed",
    # Arithmetic on counts and offsets is far from overflowing, and ANSI overflow checks are slow.
    "spark.sql.ansi.enabled": "false",
    # Let AQE use a shuffled hash join for small partitions to avoid a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def _has_text(line: Column) -> Column:
    return (line >= "!") | line.rlike(r"[^\x20\x09-\x0D]")


def _encode_utf32(line: Column) -> Column:
    return F.encode(line, "UTF-32")


def _shingle_offsets(encoded: Column, width: int) -> Column:
    """Return the 1-based byte offset of each shingle. A line shorter than ``width`` is a single shingle."""
    return F.sequence(
        F.lit(1),
        F.greatest(F.length(encoded) - width * _CHAR_BYTES, F.lit(0)) + 1,
        F.lit(_CHAR_BYTES),
    )


def _hash_shingle(encoded: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, width * _CHAR_BYTES))


def shingle_hashes(line: Column, width: int) -> Column:
    """Return the hashes of a line's ``width``-character shingles."""
    return let(
        _encode_utf32(line),
        lambda encoded: F.transform(
            _shingle_offsets(encoded, width),
            lambda start: _hash_shingle(encoded, start, width),
        ),
    )


def _explode_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode the UTF-32 ``wide`` column into one row per shingle, with its ``start`` offset and ``shingle`` hash."""
    with_offsets = lines.withColumn(
        "start", F.explode(_shingle_offsets(F.col("wide"), width))
    )
    return with_offsets.withColumn(
        "shingle", _hash_shingle(F.col("wide"), F.col("start"), width)
    )


def _compute_signatures(
    shingles: DataFrame, bands: int, rows: int, num_tag_values: int
) -> DataFrame:
    """Materialize each node's ``buckets``, ``tag`` and ``open``, a bitmask of the bins left empty at its ``limit``.

    Each shingle is sampled once per round in ``turns``. Beyond the limit, only samples in ``wanted`` bins count.
    """
    num_bins = bands * rows
    round_index = F.col("turn")
    sample_hash = F.xxhash64("turn", "shingle")
    random_bin = F.shiftright(
        sample_hash.bitwiseAND((1 << _PICKING_BITS) - 1) * num_bins, _PICKING_BITS
    )
    sample_columns = {
        "target": F.call_function(
            "if", round_index < num_bins, random_bin, round_index - num_bins
        ),
        "value": F.shiftleft(round_index, _COMPETING_BITS).bitwiseOR(
            F.shiftrightunsigned(sample_hash, _PICKING_BITS)
        ),
    }
    # Exploding the bare column would make Spark recompute it in an inferred filter for empty arrays.
    samples = shingles.withColumn(
        "turn", F.explode(F.coalesce("turns", F.array()))
    ).withColumns(sample_columns)
    # Shifts wrap around, so one bit may represent several bins.
    is_eligible = (
        "value < limit OR wanted <> 0 AND (shiftleft(1L, int(target)) & wanted) <> 0"
    )
    # Keep each line's first shingle even if it is ineligible, so that no line is dropped.
    samples = samples.filter(f"{is_eligible} OR start = 1").withColumn(
        "target", F.expr(f"if({is_eligible}, target, -1)")
    )
    minhashes = [
        F.expr(f"min(value) FILTER (WHERE target = {bin_index})")
        for bin_index in range(num_bins)
    ]
    # Scalar columns are faster to write and read than an array.
    bucket_names = [f"bucket_{band}" for band in range(bands)]
    buckets = [
        F.xxhash64(*minhashes[band::bands]).alias(name)
        for band, name in enumerate(bucket_names)
    ]
    tag = sum(
        F.shiftleft(value.bitwiseAND(7), 3 * i)
        for i, value in enumerate(minhashes[:num_tag_values])
    )
    empty_bits = (
        F.shiftleft(value.isNull().cast("bigint"), i)
        for i, value in enumerate(minhashes)
    )
    empty_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), empty_bits)
    signatures = store(
        samples.groupBy("node").agg(
            *buckets, tag.alias("tag"), empty_mask.alias("open")
        )
    )
    return signatures.select(
        "node", F.array(*bucket_names).alias("buckets"), "tag", "open"
    )


def _compute_minhash_native(
    lines: DataFrame, width: int, bands: int, rows: int, num_tag_values: int
) -> DataFrame:
    """Compute each line's ``buckets`` (LSH band hashes) and ``tag``. The result is backed by materialized tables.

    Uses the fast MinHash of Dahlgaard, Knudsen and Thorup (2017). Each round rehashes every shingle and assigns it
    to one bin, which keeps the minimum hash from the earliest round. The first half of the rounds choose bins at
    random, and the rest target one bin each. Each shingle therefore determines a roughly equal share of the bins,
    even when there are few shingles, and one differing shingle rarely changes every band.

    Once all bins are filled, later rounds and larger hashes have no effect, so sampling stops when that is likely.
    A second pass runs all rounds over the line's distinct shingles to fill any bins that are still empty.
    """
    num_bins = bands * rows
    num_shingles = F.greatest(F.length("wide") / _CHAR_BYTES - width, F.lit(0)) + 1
    num_rounds = F.least(
        _THROWS_PER_VALUE * num_bins / num_shingles, F.lit(2 * num_bins)
    )
    limit = (num_rounds * float(1 << _COMPETING_BITS)).cast("bigint")
    rounds = F.sequence(F.lit(0), F.ceil(num_rounds) - 1)

    def prepare_shingles(df: DataFrame) -> DataFrame:
        encoded = df.withColumn("wide", _encode_utf32(F.col("line")))
        return _explode_shingles(
            encoded.withColumns({"limit": limit, "turns": rounds}), width
        )

    first_pass = _compute_signatures(
        prepare_shingles(lines).withColumn("wanted", F.lit(0)),
        bands,
        rows,
        num_tag_values,
    )
    empty_bins = first_pass.filter("open <> 0").selectExpr("node", "open AS wanted")
    retry_shingles = prepare_shingles(
        lines.join(empty_bins.hint("shuffle_hash"), "node")
    )
    distinct_shingles = retry_shingles.groupBy("node", "shingle").agg(
        *[F.min(name).alias(name) for name in ("start", "limit", "wanted")]
    )
    second_pass = _compute_signatures(
        distinct_shingles.withColumn(
            "turns", F.expr(f"sequence(0L, {2 * num_bins - 1})")
        ),
        bands,
        rows,
        num_tag_values,
    )
    return first_pass.filter("open = 0").union(second_pass).drop("open")


def _find_candidates(
    lines: DataFrame,
    threshold: float,
    width: int,
    bands: int,
    rows: int,
    sign_in_python: bool,
) -> DataFrame:
    """Materialize the lines that share an LSH bucket, with their text as ``content``."""
    signature_params = width, bands, rows, _TAGGED
    with scratch_scope() as retained:
        signatures = (
            store(compute_line_signatures(lines, *signature_params))
            if sign_in_python
            else _compute_minhash_native(lines, *signature_params)
        )
        shared_buckets = store(
            find_shared_buckets(signatures, partial(_tags_agree, threshold=threshold))
        )
        retained.append(
            store(
                lines.withColumnRenamed("line", "content").join(
                    shared_buckets.hint("shuffle_hash"), "node"
                )
            )
        )
    return retained[0]


def _tags_agree(
    a: Column, b: Column, threshold: float, standard_errors: float = _STANDARD_ERRORS
) -> Column:
    diff_bits = a.bitwiseXOR(b)
    mismatch_bits = diff_bits.bitwiseOR(F.shiftright(diff_bits, 1)).bitwiseOR(
        F.shiftright(diff_bits, 2)
    )
    mismatch_prob = (1 - threshold) * 7 / 8
    max_mismatches = _TAGGED * mismatch_prob + standard_errors * math.sqrt(
        _TAGGED * mismatch_prob * (1 - mismatch_prob)
    )
    return (
        F.bit_count(mismatch_bits.bitwiseAND(int("001" * _TAGGED, 2))) <= max_mismatches
    )


def _distinct_lines(docs: DataFrame, key: Column, text: str) -> DataFrame:
    """Return each distinct non-blank ``line``, with its hash as ``node`` and its first position as ``place``."""
    texts = docs.select(key.alias("doc"), F.col(text).alias("text"))
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("index", "line")
    )
    lines_by_hash = lines.filter(_has_text(F.col("line"))).groupBy(
        F.xxhash64("line").alias("node")
    )
    deduplicated = lines_by_hash.agg(
        F.first("line").alias("line"), F.min(F.struct("doc", "index")).alias("place")
    )
    return store(deduplicated, bucketed_by="node")


def _common_affix_bytes(
    x: Column, y: Column, most: Column, from_end: bool = False
) -> Column:
    """Binary-search the byte length, up to ``most``, of two UTF-32 lines' whole-character common prefix or suffix."""

    def binary_search(left: Column, right: Column) -> Column:
        def extend_match(length: Column, exponent: Column) -> Column:
            next_length = length + F.call_function(
                "shiftleft", F.lit(_CHAR_BYTES), exponent
            )
            start = -next_length if from_end else F.lit(1)
            is_match = (next_length <= most) & (
                F.substring(left, start, next_length)
                == F.substring(right, start, next_length)
            )
            return F.when(is_match, next_length).otherwise(length)

        return F.aggregate(
            F.sequence(F.log2(most / _CHAR_BYTES + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_match,
        )

    return let(x, lambda left: let(y, partial(binary_search, left)))


def _with_affix_and_middle_shingles(pairs: DataFrame, width: int) -> DataFrame:
    """Add the shingles of the common prefix and suffix (``ends``) of ``of_a`` and ``of_b``, and of each middle.

    Affixes much longer than the middles are truncated, which is flagged by ``abridged``.
    """
    x, y, min_length, prefix_bytes, suffix_bytes, affix_limit = map(
        F.col, ("x", "y", "shorter", "head", "tail", "enough")
    )
    overlap_bytes = (width - 1) * _CHAR_BYTES
    # Lengths, in bytes, of the ranges in which shingles start.
    spans = {
        "first": F.greatest(prefix_bytes - overlap_bytes, F.lit(0)),
        "last": F.greatest(suffix_bytes - overlap_bytes, F.lit(0)),
        "stop_x": F.greatest(F.length(x) - overlap_bytes, F.lit(_CHAR_BYTES)),
        "stop_y": F.greatest(F.length(y) - overlap_bytes, F.lit(_CHAR_BYTES)),
    }
    prefix_span, suffix_span, stop_x, stop_y = map(F.col, spans)
    total_middle_span = (stop_x - prefix_span - suffix_span).cast("bigint") + (
        stop_y - prefix_span - suffix_span
    )

    def get_offsets(begin: Column, stop: Column) -> Column:
        return F.when(
            begin < stop, F.sequence(begin + 1, stop, F.lit(_CHAR_BYTES))
        ).otherwise(F.array())

    def hash_shingles(encoded: Column, offsets: Column) -> Column:
        # Bind the line once to avoid copying it for every shingle.
        return let(
            encoded,
            lambda bound_line: F.transform(
                offsets, lambda start: _hash_shingle(bound_line, start, width)
            ),
        )

    affix_offsets = get_offsets(
        F.lit(0), F.least(prefix_span, affix_limit)
    ), get_offsets(stop_x - F.least(suffix_span, affix_limit - prefix_span), stop_x)
    shingle_columns = {
        "ends": F.concat(*[hash_shingles(x, offsets) for offsets in affix_offsets]),
        "abridged": prefix_span + suffix_span > affix_limit,
        "middle_a": hash_shingles(x, get_offsets(prefix_span, stop_x - suffix_span)),
        "middle_b": hash_shingles(y, get_offsets(prefix_span, stop_y - suffix_span)),
    }
    return (
        pairs.withColumns(
            {"x": _encode_utf32(F.col("of_a")), "y": _encode_utf32(F.col("of_b"))}
        )
        .withColumn("shorter", F.least(F.length(x), F.length(y)))
        .withColumn("head", _common_affix_bytes(x, y, min_length))
        .withColumn(
            "tail", _common_affix_bytes(x, y, min_length - prefix_bytes, from_end=True)
        )
        .withColumns(spans)
        .withColumn(
            "enough",
            F.least(
                prefix_span + suffix_span, total_middle_span * _SHARED_SHINGLE_RATIO
            ).cast("int"),
        )
        .withColumns(shingle_columns)
    )


@dataclass(frozen=True, kw_only=True)
class _LineLinker(Linker):
    """Linker for lines that usually avoids hashing every shingle in a pair's common prefix and suffix."""

    width: int

    def _judge(self, pairs: DataFrame) -> DataFrame:
        # array_distinct preserves order, so the positions of two sentinels give three set sizes in one pass.
        sentinels = [F.lit(value).cast("bigint") for value in range(2)]
        delimited = F.concat(
            "ends", F.array(sentinels[0]), "middle_a", F.array(sentinels[1]), "middle_b"
        )
        sizes = {
            "in_ends": F.array_position("merged", sentinels[0]) - 1,
            "in_a": F.array_position("merged", sentinels[1]) - 2,
            "in_either": F.size("merged") - 2,
        }
        sets = (
            _with_affix_and_middle_shingles(pairs, self.width)
            .withColumn("merged", F.array_distinct(delimited))
            .withColumns(sizes)
        )
        affix_size, size_a, union_size = map(F.col, sizes)

        def meets_threshold(size_b: Column) -> Column:
            return self._reaches(size_a + size_b - union_size, size_a + size_b)

        # Compute the exact size of b only when its lower and upper bounds are inconclusive.
        min_size_b = affix_size + union_size - size_a
        max_size_b = affix_size + F.size("middle_b")
        size_b = F.when(
            meets_threshold(max_size_b) & ~meets_threshold(min_size_b),
            F.size(F.array_union("ends", "middle_b")),
        ).otherwise(min_size_b)
        # More shared shingles only raise similarity, so truncated affixes can confirm a match but not rule one out.
        full_a, full_b = (self.shingles(F.col(name)) for name in ("of_a", "of_b"))
        total_size = F.size(F.array_distinct(full_a)) + F.size(F.array_distinct(full_b))
        full_sets_similar = self._reaches(
            F.size(F.array_intersect(full_a, full_b)), total_size
        )
        is_similar = (
            F.when(meets_threshold(F.col("in_b")), True)
            .when(F.col("abridged"), full_sets_similar)
            .otherwise(False)
        )
        return sets.withColumn("in_b", size_b).select(
            "a", "b", is_similar.alias("similar")
        )


def _first_position_per_group(
    items: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the first position (``place``) in each connected component of candidates, including singletons."""
    tag_filter = partial(_tags_agree, threshold=threshold)
    shingle_fn = partial(shingle_hashes, width=width)
    linker = _LineLinker(
        items,
        threshold,
        tag_filter,
        partial(tag_filter, standard_errors=1),
        shingle_fn,
        width=width,
    )
    with_roots = union_find.find(items.select("node", "place"), linker.forest())
    return with_roots.groupBy("root").agg(F.min("place").alias("place"))


def _retained_line_indexes(
    lines: DataFrame, items: DataFrame, first_positions: DataFrame
) -> DataFrame:
    """Return the ``indexes`` of the lines to retain for each ``doc``.

    Each position is one bit in an XOR bitmap. A distinct line sets it, a candidate clears it, and the first line
    of a component sets it again.
    """
    positions = reduce(
        DataFrame.union,
        (df.select("place.*") for df in (lines, items, first_positions)),
    )
    # A document's positions are spread across partitions, so map-side aggregation would not help.
    positions = positions.repartition("doc")
    bitmaps = positions.groupBy("doc", F.expr("index & -64 AS base")).agg(
        F.expr("bit_xor(shiftleft(1L, index)) AS word")
    )
    indexes = F.expr(
        "filter(sequence(base, base + length(bin(word)) - 1), index -> getbit(word, index - base) = 1)"
    )
    return bitmaps.groupBy("doc").agg(
        F.flatten(F.collect_list(indexes)).alias("indexes")
    )


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 8,
    rows: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
    sign_in_python: bool = False,
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first of each group by document id and then position.

    Text is split on line feeds and lines are compared without normalization. Two lines match if the Jaccard
    similarity of their shingles is at least ``threshold``, and matches are grouped transitively. Regardless of line
    length, the default bands miss about one pair in 300 at similarity 0.8, and one in 30,000 at 0.9.

    Adds ``n_lines``, ``n_removed_lines`` and the remaining lines as ``kept_text``. Blank lines are always kept and
    are not counted. A null text has no lines and stays null. Null ids sort last, and texts that share an id are
    ordered deterministically; rows with the same id and text count as one document and get the same result.

    Uses only native DataFrame functions by default. Set ``sign_in_python`` to compute signatures with NumPy.
    """
    if not 0 < threshold <= 1 or min(shingle_chars, bands, rows) < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and shingles and bands cannot be empty"
        )
    key = document_key(id_column, text)
    with scratch_scope() as retained:
        lines = _distinct_lines(docs, key, text)
        with settings(docs.sparkSession, _LINKING_CONF):
            candidates = _find_candidates(
                lines, threshold, shingle_chars, bands, rows, sign_in_python
            )
            first_positions = _first_position_per_group(
                candidates, threshold, shingle_chars
            )
            retained.append(
                line_indexes := store(
                    _retained_line_indexes(lines, candidates, first_positions)
                )
            )

    def build_output_fields(match: Column) -> Column:
        original_text = F.col(text)
        indexes = F.coalesce(match["indexes"], F.array())

        def build_result(doc_lines: Column, blank_indexes: Column) -> Column:
            n_lines = F.coalesce(
                F.array_size(doc_lines) - F.array_size(blank_indexes), F.lit(0)
            ).cast("bigint")
            retained_lines = F.transform(
                F.sort_array(F.concat(blank_indexes, indexes)),
                lambda index: doc_lines[index],
            )
            return F.struct(
                n_lines.alias("n_lines"),
                (n_lines - F.size(indexes)).alias("n_removed_lines"),
                F.when(n_lines > F.size(indexes), F.array_join(retained_lines, "\n"))
                .otherwise(original_text)
                .alias("kept_text"),
            )

        def find_blank_indexes(doc_lines: Column) -> Column:
            return F.array_compact(
                F.transform(
                    doc_lines, lambda line, index: F.when(~_has_text(line), index)
                )
            )

        return let(
            F.split(text, "\n"),
            lambda doc_lines: let(
                find_blank_indexes(doc_lines), partial(build_result, doc_lines)
            ),
        )

    return enrich_from_matches(docs, key, line_indexes, build_output_fields)
