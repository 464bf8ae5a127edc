"""Operators on vectors stored as one row per element: key columns, a position and a value.

Keys are never null, and positions are integers that are unique within a vector. A vector may be far
too large for a single task.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordering import (
    SLICE_COLUMN,
    unbounded_frame,
    preceding_frame,
    number_by_position,
    number_rows,
    slice_by_position,
    choose_slice_span,
)
from tallyworks.sources.folders import materialize


def replace_max(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    name: str,
    replacement: float = 0,
) -> DataFrame:
    """Add a copy of the value column in which every occurrence of the vector's maximum is replaced."""
    with_max = with_group_aggregates(
        df, keys, {name: F.max(value)}, spread_by=[position]
    )
    return with_max.withColumn(
        name, F.when(F.col(value) == F.col(name), replacement).otherwise(F.col(value))
    )


def max_after_zero(
    df: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Return each vector's largest value that immediately follows a zero, or null if there is none.

    Adjacent elements are matched by a self-join on key and position, so large vectors cannot cause skew.
    """
    after_zero = df.filter(F.col(value) == 0).select(
        *keys,
        F.try_add(position, F.lit(1)).alias(position),
        F.lit(True).alias("_after_zero"),
    )
    flagged = df.join(after_zero, [*keys, position], "left")
    return flagged.groupBy(*keys).agg(
        F.max(F.when(F.col("_after_zero"), F.col(value))).alias("max_after_zero")
    )


def frequency_encode(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    span: int | None = None,
) -> DataFrame:
    """Return each vector's distinct values with their ``occurrences`` and ``first_pos``.

    ``appearance_no`` numbers them from 1 by first position, and ``value_no`` by value.
    """
    counts = df.groupBy(*keys, value).agg(
        F.count("*").alias("occurrences"), F.min(position).alias("first_pos")
    )
    ranked_by_value = number_rows(counts, keys, [value], "value_no")
    ranked = number_by_position(
        ranked_by_value,
        keys,
        "first_pos",
        "appearance_no",
        span or choose_slice_span(df),
    )
    return ranked.select(*counts.columns, "appearance_no", "value_no")


def _runs_within_slices(
    sliced: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Find the runs in each slice, numbered from 1 in ``_piece`` and spanning positions ``_start`` to ``_end``."""
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(position)
    prev_pos = F.lag(position).over(window)
    continues_run = (prev_pos + 1 == F.col(position)) & F.equal_null(
        F.lag(value).over(window), F.col(value)
    )
    last_pos = F.max(position).over(unbounded_frame(window))
    flagged = sliced.withColumns(
        {
            "_before": prev_pos,
            "_opens": ~F.coalesce(continues_run, F.lit(False)),
            "_last": last_pos,
        }
    )
    # A run ends at the last position before the next run starts.
    return flagged.filter("_opens").select(
        *keys,
        SLICE_COLUMN,
        F.row_number().over(window).alias("_piece"),
        F.col(value).alias("_value"),
        F.col(position).alias("_start"),
        F.coalesce(F.lead("_before").over(window), "_last").alias("_end"),
    )


def _slice_boundary_adjustments(
    local_runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the adjustments that merge and renumber runs across slices, omitting slices that need none.

    ``_continued`` is true if the first run continues from the previous slice. ``_shift`` converts local run numbers
    to vector-wide ones. ``_far_end`` is the end of the last run (number ``_pieces``), if it is in a later slice.
    """
    summaries = local_runs.groupBy(*keys, SLICE_COLUMN).agg(
        F.max("_piece").alias("_pieces"),
        F.min("_start").alias("first_start"),
        F.min("_end").alias("first_end"),
        F.min_by("_value", "_piece").alias("first_value"),
        F.max("_end").alias("last_end"),
        F.max_by("_value", "_piece").alias("last_value"),
    )
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    following_window = preceding_frame(
        Window.partitionBy(*keys).orderBy(F.desc(SLICE_COLUMN))
    )
    adjacent = F.lag("last_end").over(window) + 1 == F.col("first_start")
    same_value = F.lag("last_value").over(window).eqNullSafe(F.col("first_value"))
    first_run_ends = (F.col("_pieces") > 1) | ~F.col("runs_on")
    cumulative_runs = F.sum(F.col("_pieces") - F.col("_continued").cast("int")).over(
        window
    )
    return (
        summaries.withColumn(
            "_continued", F.coalesce(adjacent & same_value, F.lit(False))
        )
        .withColumn("runs_on", F.lead("_continued", 1, False).over(window))
        .select(
            *keys,
            SLICE_COLUMN,
            "_pieces",
            "_continued",
            (cumulative_runs - F.col("_pieces")).alias("_shift"),
            F.when(
                F.col("runs_on"),
                F.min(F.when(first_run_ends, F.col("first_end"))).over(
                    following_window
                ),
            ).alias("_far_end"),
        )
        .filter(
            F.col("_continued") | (F.col("_shift") > 0) | F.col("_far_end").isNotNull()
        )
    )


def run_length_encode(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    span: int | None = None,
) -> DataFrame:
    """Return one row per run of equal values at consecutive positions: ``run_no``, ``start_pos``, ``run_length``.

    Runs are found within slices of ``span`` positions and then merged across slice boundaries, so the elements are
    shuffled only once.
    """
    sliced = slice_by_position(df, keys, position, span or choose_slice_span(df))
    local_runs = _runs_within_slices(sliced, keys, position, value)
    is_continuation = (F.col("_piece") == 1) & F.coalesce("_continued", F.lit(False))
    end_pos = F.coalesce(
        F.when(F.col("_piece") == F.col("_pieces"), F.col("_far_end")), "_end"
    )
    return (
        local_runs.join(
            _slice_boundary_adjustments(local_runs, keys), [*keys, SLICE_COLUMN], "left"
        )
        .filter(~is_continuation)
        .select(
            *keys,
            (F.col("_piece") + F.coalesce("_shift", F.lit(0))).alias("run_no"),
            F.col("_start").alias("start_pos"),
            F.col("_value").alias(value),
            (end_pos - F.col("_start") + 1).alias("run_length"),
        )
    )


def _fingerprint(value: str, attempt: int) -> Column:
    """Compute an order-independent 128-bit hash of a vector's value counts."""
    return F.array(
        *[
            F.bit_xor(F.xxhash64(F.lit(2 * attempt + half), value, "_copies"))
            for half in (0, 1)
        ]
    )


def match_multisets(df: DataFrame, key: str, value: str) -> DataFrame:
    """Group vectors that are equal as multisets.

    Returns each vector's length ``n``, the smallest matching key as ``first_match``, and the ``match_count``.
    Vectors are grouped by fingerprint, and each group is then verified: all members must share every value
    count. On a hash collision, the grouping is retried with different seeds.
    """
    counts = materialize(df.groupBy(key, value).agg(F.count("*").alias("_copies")))
    for attempt in itertools.count():
        fingerprints = counts.groupBy(key).agg(
            F.sum("_copies").alias("n"), _fingerprint(value, attempt).alias("_print")
        )
        aggregates = {"first_match": F.min(key), "match_count": F.count("*")}
        groups = materialize(
            with_group_aggregates(
                fingerprints, ["n", "_print"], aggregates, spread_by=[key]
            ).drop("_print")
        )
        candidates = skew_join(
            counts, groups.filter(F.col("match_count") > 1), [key], spread_by=[value]
        )
        member_counts = candidates.groupBy(
            "first_match", "match_count", value, "_copies"
        ).count()
        if member_counts.filter(F.col("count") != F.col("match_count")).isEmpty():
            return groups


def same_multiset(
    a: DataFrame, b: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """For each key in either table, report in ``same`` whether both have the same multiset of values."""
    weighted = a.select(*keys, value, F.lit(1).alias("_weight")).union(
        b.select(*keys, value, F.lit(-1))
    )
    count_diffs = weighted.groupBy(*keys, value).agg(F.sum("_weight").alias("_surplus"))
    return count_diffs.groupBy(*keys).agg(
        (F.count_if(F.col("_surplus") != 0) == 0).alias("same")
    )


def compare_with_next(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compare each vector ``x_id`` with the next vector in key order, ``y_id``, as multisets.

    ``only_in_x`` and ``only_in_y`` count the unmatched elements on each side.
    """
    numbered_keys = materialize(
        number_rows(df.select(key).distinct(), [], [key], "_number")
    )
    counts = skew_join(
        df.groupBy(key, value).count(),
        numbered_keys,
        [key],
        spread_by=[value],
        skewed_like=df,
    )

    def explode_pair_ids(numbered: DataFrame) -> DataFrame:
        """Assign vector n to two pairs: as x in pair n and as y in pair n - 1."""
        return numbered.withColumn(
            "_pair", F.explode(F.array("_number", F.col("_number") - 1))
        )

    signed_count = F.when(F.col("_pair") == F.col("_number"), F.col("count")).otherwise(
        -F.col("count")
    )
    count_diffs = (
        explode_pair_ids(counts)
        .groupBy("_pair", value)
        .agg(F.sum(signed_count).alias("_surplus"))
    )
    unmatched = count_diffs.groupBy("_pair").agg(
        F.sum(F.greatest("_surplus", F.lit(0))).alias("only_in_x"),
        F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("only_in_y"),
    )
    pairs = (
        explode_pair_ids(numbered_keys)
        .groupBy("_pair")
        .agg(F.min(key).alias("x_id"), F.max(key).alias("y_id"))
    )
    compared = (
        pairs.filter(F.col("x_id") < F.col("y_id"))
        .join(unmatched, "_pair")
        .drop("_pair")
    )
    return compared.withColumn(
        "same_multiset", (F.col("only_in_x") == 0) & (F.col("only_in_y") == 0)
    )
