"""Series jobs: distribution analysis and incremental tracking of the maximum value following a zero."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ordering import number_sorted_files, salted_sort
from tallyworks.operators.percentiles import compare_with_benchmark
from tallyworks.plans.series.tables import SERIES_POINTS
from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.files import read_numbers
from tallyworks.sources.folders import materialize, release
from tallyworks.sources.tables import Table, write_tables
from tallyworks.sources.versions import Versions
from tallyworks.streaming.changes import read_table_stream
from tallyworks.streaming.totals import maintain_tables

SORTED_VALUES = Table("sorted_values", "val DOUBLE")

BENCHMARK = 60
STUDY_PERCENTILES = {"p3": 3, "p4": 4, "p5": 5, "p10": 10, "p25": 25, "median": 50}


def distribution_report(
    values: DataFrame, benchmark: float = BENCHMARK, position_col: str | None = None
) -> DataFrame:
    """Return a one-row summary comparing the distribution of ``val`` with the benchmark.

    If each value's sorted position is already known, pass ``position_col`` to skip the sort.
    """
    report = compare_with_benchmark(
        values, "val", benchmark, STUDY_PERCENTILES, position=position_col
    )
    return report.drop("percentile_value")


def run_study(
    spark: SparkSession,
    path: str,
    output: str,
    benchmark: float = BENCHMARK,
    long_lines: bool = False,
) -> str:
    """Read numeric files, publish the ``sorted_values`` and ``report`` tables, and return their folder.

    The values are sorted only once: the report derives ranks from row positions in the sorted files.
    """
    values = materialize(read_numbers(spark, path, long_lines))
    with Versions(spark, output).publish() as folder:
        salted_sort(values, ["val"]).write.parquet(SORTED_VALUES.path(folder))
        release(values)
        ranked = number_sorted_files(SORTED_VALUES.read(spark, folder), "position")
        write_tables(
            {"report": distribution_report(ranked, benchmark, "position")}, folder
        )
    return folder


def _build_half_links(points: DataFrame) -> DataFrame:
    """Emit an incoming and an outgoing half-link per point. Link ``pos`` connects points ``pos - 1`` and ``pos``."""
    incoming = points.select("series_id", "pos", "val", F.lit(1).alias("arrived"))
    next_pos = F.try_add("pos", F.lit(1))
    is_zero = F.col("val") == 0
    outgoing = points.select(
        "series_id", next_pos.alias("pos"), is_zero.alias("from_zero")
    )
    return incoming.unionByName(outgoing, allowMissingColumns=True)


def _merge_half_links(half_links: DataFrame, *extra_aggs: Column) -> DataFrame:
    return half_links.groupBy("series_id", "pos").agg(
        *[F.max(name).alias(name) for name in ("val", "from_zero")], *extra_aggs
    )


def _is_incomplete_link() -> Column:
    return F.col("val").isNull() | F.col("from_zero").isNull()


def _merge_partial_results(partial_results: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "after_zero_count")]
    return partial_results.groupBy("series_id").agg(
        *sum_exprs, F.max("max_after_zero").alias("max_after_zero")
    )


def after_zero_state(spark: SparkSession, output: str) -> BucketedLog:
    """Return the state for ``update_max_after_zero``: each batch's partial ``results`` and incomplete ``links``."""
    return BucketedLog(
        spark, output, {"results": ["series_id"], "links": ["series_id", "pos"]}
    )


def compact_after_zero(spark: SparkSession, output: str) -> None:
    """Compact the state by merging partial results and dropping completed links."""
    state = after_zero_state(spark, output)
    state.rebase(
        {
            "results": _merge_partial_results(state.read("results")),
            "links": _merge_half_links(state.read("links")).filter(
                _is_incomplete_link()
            ),
        }
    )


def update_max_after_zero(
    spark: SparkSession, input_folder: str, output: str
) -> DataFrame:
    """Process new points from the input folder and return each series' maximum value following a zero.

    Adjacent points may arrive out of order and arbitrarily late. The state stores incomplete links, which mark the
    boundaries of the contiguous ranges seen so far. Each batch appends only the affected rows and looks up its links
    without shuffling the stored ones. The state is compacted when the appended changes outgrow the base.
    """
    state = after_zero_state(spark, output)

    def process_batch(points: DataFrame) -> dict[str, DataFrame]:
        half_links = _build_half_links(points).withColumn("stored", F.lit(False))
        if state.current():
            stored_links = state.matching("links", half_links).withColumn(
                "stored", F.lit(True)
            )
            half_links = half_links.unionByName(stored_links, allowMissingColumns=True)
        links = _merge_half_links(
            half_links,
            F.count("arrived").alias("n"),
            F.bool_or("stored").alias("stored"),
        )
        after_zero = F.when(F.col("from_zero"), F.col("val"))
        updates = links.withColumns(
            {
                "after_zero_count": after_zero.isNotNull().cast("int"),
                "max_after_zero": after_zero,
            }
        )
        # Also write links that complete a stored half-link, so that compaction can drop both.
        return {
            "results": _merge_partial_results(updates),
            "links": links.filter(_is_incomplete_link() | F.col("stored")).drop(
                "n", "stored"
            ),
        }

    maintain_tables(
        read_table_stream(spark, input_folder, SERIES_POINTS.ddl), state, process_batch
    )
    if state.outgrown("links", share=1):
        compact_after_zero(spark, output)
    return _merge_partial_results(state.read("results"))
