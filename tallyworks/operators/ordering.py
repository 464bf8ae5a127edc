"""Sorting, row numbering and running totals that do not require a group to fit in one task.

Each group is split into ordered slices. Window functions run within each slice, and one summary row per slice
supplies the offset from the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.joins import equi_join
from tallyworks.session import estimated_bytes, is_file_scan
from tallyworks.sources.folders import materialize

SLICE_COLUMN = "_slice"
FILE_POSITION_COLUMN = "_place"

# Minimum and maximum number of positions per vector slice.
SHORTEST_SPAN, LONGEST_SPAN = 1 << 12, 1 << 22

SortOrder = Sequence[Column | str]

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
GroupAggregate = tuple[Callable[[Column], Column], Column]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_slice_offset(name: str) -> Column:
    return F.coalesce(name, F.lit(0)) + F.coalesce("_carried", F.lit(0))


def _materialize_slices(
    partitioned: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Materialize range-partitioned rows with their slice id, since recomputing would resample the range bounds.

    Also returns the grouping keys. If there are none, a constant column makes the whole table one group.
    """
    sliced = partitioned.withColumns(
        {SLICE_COLUMN: F.spark_partition_id(), "_all": F.lit(0)}
    )
    return materialize(sliced), keys or ["_all"]


def _compute_slice_offsets(
    sliced: DataFrame,
    keys: Sequence[str],
    weight: Column,
    aggregates: Mapping[str, GroupAggregate],
) -> DataFrame:
    """For each slice of a multi-slice group, compute the preceding weight (``_carried``) and the group aggregates."""
    window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum(weight).alias("_weight"),
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()],
    )
    offsets = summaries.select(
        *keys,
        SLICE_COLUMN,
        F.count("*").over(unbounded_frame(window)).alias("_slices"),
        F.sum("_weight").over(preceding_frame(window)).alias("_carried"),
        *[
            agg_fn(name).over(unbounded_frame(window)).alias(f"_whole{name}")
            for name, (agg_fn, _) in aggregates.items()
        ],
    )
    return offsets.filter(F.col("_slices") > 1).drop("_slices")


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    weight: Column,
    name: str,
    aggregates: Mapping[str, GroupAggregate] | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each group, plus any requested group aggregates.

    Slices are range partitions of roughly one task's share of the table, regardless of the value distribution.
    """
    aggregates = aggregates or {}
    sliced, keys = _materialize_slices(df.repartitionByRange(*keys, *order), keys)
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    slice_aggs = {
        agg_name: agg_fn(value).over(unbounded_frame(window))
        for agg_name, (agg_fn, value) in aggregates.items()
    }
    # Use one task per slice. Hash partitioning would assign several of these large slices to the same task.
    repartitioned = sliced.repartitionById(
        max(1, len(sliced.inputFiles())), F.col(SLICE_COLUMN)
    )
    local_sums = repartitioned.withColumns(
        {name: F.sum(weight).over(preceding_frame(window)), **slice_aggs}
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per task.
    offsets = F.broadcast(_compute_slice_offsets(sliced, keys, weight, aggregates))
    return equi_join(
        local_sums, offsets, [*keys, SLICE_COLUMN], "left", null_safe=True
    ).select(
        *df.columns,
        _add_slice_offset(name).alias(name),
        *[
            F.coalesce(f"_whole{agg_name}", agg_name).alias(agg_name)
            for agg_name in aggregates
        ],
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows of each group; null for the first row."""
    sliced, keys = _materialize_slices(df.repartitionByRange(*keys, *order), keys)
    repartitioned = sliced.repartitionById(
        max(1, len(sliced.inputFiles())), F.col(SLICE_COLUMN)
    )
    local_maxima = repartitioned.withColumn(
        name,
        F.max(value).over(
            preceding_frame(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order))
        ),
    )
    preceding_max = F.max(F.max(value)).over(
        preceding_frame(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    )
    slice_summaries = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(preceding_max.alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    joined = equi_join(
        local_maxima,
        F.broadcast(slice_summaries),
        [*keys, SLICE_COLUMN],
        "left",
        null_safe=True,
    )
    return joined.select(*df.columns, F.greatest(name, "_carried").alias(name))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Number the rows of each group in the given order, which should have no ties."""
    return with_preceding_sum(df, keys, order, F.lit(1), name).withColumn(
        name, F.col(name) + start
    )


def choose_slice_span(df: DataFrame) -> int:
    """Choose the positions per slice. The square root of the table size keeps both slice size and count small."""
    return min(max(math.isqrt(estimated_bytes(df)), SHORTEST_SPAN), LONGEST_SPAN)


def slice_by_position(
    df: DataFrame, keys: Sequence[str], position: str, span: int
) -> DataFrame:
    """Split each group into slices of ``span`` positions, dropping rows with a null key or position.

    Intended for dense vector indices. Sparse positions would each get their own slice.
    """
    sliced = df.withColumn(SLICE_COLUMN, integer_divide(F.col(position), span))
    # A downstream join would add these filters to one side only, preventing shuffle reuse between the sides.
    for name in (*keys, position, SLICE_COLUMN):
        sliced = sliced.filter(F.col(name).isNotNull())
    return sliced


def number_by_position(
    df: DataFrame, keys: Sequence[str], position: str, name: str, span: int
) -> DataFrame:
    """Number rows from 1 by an integer position that is unique within the group. Keys must not be null.

    Each slice covers ``span`` positions, so unlike ``number_rows`` this needs no sampling or materialization.
    """
    sliced = slice_by_position(df, keys, position, span)
    numbered = sliced.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*keys, SLICE_COLUMN).orderBy(position)),
    )
    joined = numbered.join(
        _compute_slice_offsets(sliced, keys, F.lit(1), {}),
        [*keys, SLICE_COLUMN],
        "left",
    )
    return joined.select(*df.columns, _add_slice_offset(name).alias(name))


def with_global_index(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Number all rows from 0 in the given order, with the sort as the only shuffle of the table."""
    # The lower 33 bits of a generated id hold the row index within its partition.
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sliced, keys = _materialize_slices(
        df.orderBy(*order).withColumn(name, local_index), ()
    )
    slice_offsets = F.broadcast(_compute_slice_offsets(sliced, keys, F.lit(1), {}))
    joined = sliced.join(slice_offsets, [*keys, SLICE_COLUMN], "left")
    return joined.select(*df.columns, _add_slice_offset(name).alias(name))


def number_sorted_files(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index to the rows of Parquet files written by a single sort, without shuffling them."""
    sliced = df.select(
        "*",
        F.col("_metadata.file_name").alias(SLICE_COLUMN),
        F.col("_metadata.row_index").alias(name),
    )
    offset = F.sum(F.count("*")).over(preceding_frame(Window.orderBy(SLICE_COLUMN)))
    file_offsets = F.broadcast(
        sliced.groupBy(SLICE_COLUMN).agg(offset.alias("_carried"))
    )
    return sliced.join(file_offsets, SLICE_COLUMN, "left").select(
        *df.columns, _add_slice_offset(name).alias(name)
    )


def file_position() -> Column:
    """Return a row's source position: its file split (``piece``) and a sequential id within that split (``row``)."""
    file_split = F.struct(
        "_metadata.file_name", "_metadata.file_path", "_metadata.file_block_start"
    )
    return F.struct(
        file_split.alias("piece"), F.monotonically_increasing_id().alias("row")
    ).alias(FILE_POSITION_COLUMN)


def number_in_file_order(df: DataFrame, name: str) -> DataFrame:
    """Replace the ``file_position`` column with a zero-based index ordered by file name, then by row in the file.

    Only one summary row per split is sorted. Rows are read twice and must have the same position in both reads.
    """
    positioned = df.withColumns(
        {
            "_piece": F.col(FILE_POSITION_COLUMN)["piece"],
            name: F.col(FILE_POSITION_COLUMN)["row"],
        }
    )
    splits = positioned.groupBy("_piece").agg(
        F.count("*").alias("_rows"), F.min(name).alias("_first")
    )
    offsets = with_preceding_sum(
        materialize(splits), [], ["_piece"], F.col("_rows"), "_before"
    )
    numbered = positioned.join(offsets, "_piece").withColumn(
        name, F.col(name) - F.col("_first") + F.col("_before")
    )
    return numbered.select(name, *df.drop(FILE_POSITION_COLUMN).columns)


def salted_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort with ties in arbitrary order. A plain sort would send all rows with the same sort key to one task.

    Ties are broken by a row's position in its file, which is stable across task retries. Input that is not a file
    scan is materialized first, which also avoids computing it twice, as a sort otherwise does.
    """
    materialized = df if is_file_scan(df) else materialize(df)
    return (
        materialized.withColumn("_origin", F.monotonically_increasing_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
