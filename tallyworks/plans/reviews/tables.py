"""Schema, CSV readers and cleaning rules for the reviews table."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.functions.text import strip_symbols
from tallyworks.operators.cleaning import (
    nullify_missing,
    column_named,
    drop_empty_rows,
    fill_missing,
)
from tallyworks.sources.files import FILE_DATE, Paths, read_csv, read_csv_by_header
from tallyworks.sources.tables import Table, empty_table

REVIEWS = Table(
    "reviews",
    """review_id STRING, user_name STRING, content STRING, score INT, thumbs_up_count BIGINT,
    app_version STRING, reviewed_at STRING, reply_content STRING, file_date DATE""",
)

# Maps CSV header names to table column names where they differ.
HEADER_RENAMES = {"thumbsUpCount": "thumbs_up_count", "at": "reviewed_at"}

# Placeholder for missing strings in a cleaned review.
FILL_VALUE = "-"


def _clean_rows(
    reviews: DataFrame, text_col: str = "content", ignore: Sequence[str] = (FILE_DATE,)
) -> DataFrame:
    filled = fill_missing(drop_empty_rows(reviews, ignore), FILL_VALUE)
    return filled.withColumn(text_col, strip_symbols(column_named(text_col)))


def clean(reviews: DataFrame) -> DataFrame:
    """Drop empty rows, fill missing strings and strip symbols from the content.

    ``FILL_VALUE`` is itself a symbol, so missing content becomes an empty string. Missing numbers stay null.
    """
    return _clean_rows(nullify_missing(reviews))


def read_cleaned_csv(
    spark: SparkSession, path: Paths, file_date: date | None = None
) -> DataFrame:
    """Read and ``clean`` review files. Columns outside the table schema are kept as strings.

    The file date comes from the file name or a ``file_date=yyyy-MM-dd`` partition folder. For files with
    neither, ``file_date`` is required.
    """

    def rename_column(name: str) -> str:
        return HEADER_RENAMES.get(name, name)

    return _clean_rows(
        read_csv(
            spark,
            path,
            REVIEWS.schema,
            keep_others=True,
            rename=rename_column,
            dated=file_date or True,
        )
    )


def read_cleaned_columns(
    spark: SparkSession, path: str, time_col: str, text_col: str
) -> DataFrame:
    """Read and clean files with any header that includes ``time_col`` and ``text_col``. All columns are strings.

    All missing values are filled, so a null means the column is absent from the row's source file.
    """
    empty_df = empty_table(
        spark,
        StructType([StructField(name, StringType()) for name in (time_col, text_col)]),
    )
    cleaned_dfs = [
        _clean_rows(nullify_missing(df), text_col, ignore=())
        for df in read_csv_by_header(spark, path, [time_col, text_col])
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        cleaned_dfs or [empty_df],
    )
