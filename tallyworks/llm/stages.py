"""Pipeline stages that run the operators and filter or update documents based on the results.

Each stage returns its input columns, unchanged unless documented otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_duplicates import find_near_duplicates
from tallyworks.llm.quality import apply_rules


def _apply_and_filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply the operator and filter its output, preserving input columns other than ``text`` in the ``row`` struct."""
    return operator(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    ).filter(condition)


def _restore_columns(df: DataFrame, docs: DataFrame, **overrides: Column) -> DataFrame:
    overrides.setdefault("text", F.col("text"))
    return df.select(
        [overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop documents that fail the default quality rules. Null and empty texts fail as too short."""
    return _restore_columns(_apply_and_filter(docs, apply_rules, F.col("kept")), docs)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that are near-duplicates of earlier ones, and recompute ``n_chars``.

    Documents that lose every line are dropped. Those that had no lines, such as null texts, are kept unchanged.
    """
    should_keep = (F.col("n_removed_lines") == 0) | (
        F.col("n_removed_lines") < F.col("n_lines")
    )
    deduped_df = _apply_and_filter(docs, remove_repeated_lines, should_keep)
    return _restore_columns(
        deduped_df,
        docs,
        text=F.col("kept_text"),
        n_chars=F.length("kept_text").cast("bigint"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are never grouped.

    Rows with the same id and text are deduplicated.
    """
    return _restore_columns(
        _apply_and_filter(docs, find_near_duplicates, F.col("kept")).dropDuplicates(
            ["doc_id", "text"]
        ),
        docs,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return _restore_columns(
        _apply_and_filter(
            docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
        ),
        docs,
    )
