"""Row replication for very large repeat counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.session import get_shuffle_partitions

_FAN_OUT = 1 << 14


def replicate_rows(
    df: DataFrame, keys: Sequence[str], count_col: str, index_col: str
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``index_col``. ``keys`` must identify a row.

    Indices are exploded in stages from coarse to fine, with a repartition before the last stage,
    so no single array or task has to hold all copies of a row.
    """
    start = F.col(index_col)
    last_index = F.col(count_col).cast("bigint") - 1

    def explode_ranges(ranges: DataFrame, step: int) -> DataFrame:
        end = start + F.least(last_index - start, F.lit(step * _FAN_OUT - 1))
        return ranges.withColumn(
            index_col, F.explode(F.sequence(start, end, F.lit(step)))
        )

    coarse_ranges = df.filter(last_index >= 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(_FAN_OUT**3)))
    )
    fine_ranges = explode_ranges(explode_ranges(coarse_ranges, _FAN_OUT**2), _FAN_OUT)
    return explode_ranges(
        fine_ranges.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, index_col
        ),
        1,
    )
