"""Readers for JSON, CSV and numeric text files. A path can be a file, a directory (read recursively) or a glob."""

import csv
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.functions.text import full_match
from tallyworks.operators.cleaning import (
    nullify_missing,
    column_named,
    conform_to_schema,
    map_column_names,
)
from tallyworks.operators.ordering import file_position
from tallyworks.operators.profiling import infer_types
from tallyworks.sources.folders import escape_glob

Paths = str | list[str]

FILE_DATE = "file_date"

# RFC 4180 CSV. A row with the wrong number of fields, or a file with a mismatched header, fails the job.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PADDED_NUMBER_PATTERN = r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes each file once.

    By default Spark skips files a week older than the newest it has seen; this reader includes late-arriving files.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files that each contain one JSON array of objects.

    Fields are matched by name: extra fields are ignored and missing fields are null. Malformed JSON fails the
    job. Each file is parsed by a single task, so large inputs should be split into many files.
    """
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", recursiveFileLookup=True)
        .json(path)
    )


class _CsvLayout(NamedTuple):
    """A group of CSV files that share a header and line ending (CRLF or not)."""

    header: list[str]
    crlf: bool
    paths: Paths


def _names(header_line: str) -> list[str]:
    return next(csv.reader([header_line.partition("\r")[0]]))


def _detect_layouts(spark: SparkSession, path: Paths) -> list[_CsvLayout]:
    """Group files by their first non-empty line, which is read on the executors."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    headers_df = (
        lines_df.filter(~F.col("value").isin("", "\r"))
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(
            F.regexp_extract(F.min_by("value", "place"), r"^[^\r]*(\r\z)?", 0).alias(
                "line"
            )
        )
    )
    groups = (
        headers_df.groupBy("line")
        .agg(F.sort_array(F.collect_list("file_path")).alias("paths"))
        .collect()
    )
    return [
        _CsvLayout(
            _names(line),
            line.endswith("\r"),
            [escape_glob(unquote(uri)) for uri in uris] if groups[1:] else path,
        )
        for line, uris in sorted(groups, key=lambda group: group.paths)
    ]


def _file_date(default: date | None) -> Column:
    path = F.col("_metadata.file_path")
    partition_prefix = f"/{FILE_DATE}="
    partition_date = F.substring(
        F.substring_index(path, partition_prefix, -1), 1, len("yyyy-MM-dd")
    )
    filename_date = F.regexp_extract("_metadata.file_name", _DATE_PATTERN, 0)
    date_str = F.when(path.contains(partition_prefix), partition_date).otherwise(
        F.nullif(filename_date, F.lit(""))
    )
    fallback = (
        F.lit(default)
        if default
        else F.raise_error(F.format_string("%s has no date in its path", path))
    )
    return F.coalesce(date_str.try_cast("date"), fallback).alias(FILE_DATE)


def _read_layout(
    spark: SparkSession, layout: _CsvLayout, multiline: bool = True
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in layout.header])
    # Set CRLF explicitly: with auto-detection, the parser also normalizes it to LF inside quoted fields.
    line_sep_options = {"lineSep": "\r\n"} if layout.crlf else {}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **line_sep_options, multiLine=multiline)
        .csv(layout.paths)
    )


def read_csv_text(
    spark: SparkSession,
    path: Paths,
    expected_columns: Sequence[str] = (),
    *,
    rename: Callable[[str], str] = str,
    dated: bool | date = False,
    placed: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header into raw string columns. Line endings may differ between files.

    Args:
        expected_columns: Column names to use as the header when there are no input files yet.
        rename: Maps header names to column names. Name collisions raise an error.
        dated: Adds ``file_date``, from a ``file_date=yyyy-MM-dd`` partition directory or else from the file name.
            A file with neither fails the job, unless a fallback date is passed here.
        placed: Adds ``FILE_POSITION_COLUMN``, for use with ``number_in_file_order``.
        multiline: Allows line breaks inside quoted fields, but makes files non-splittable.
    """
    if multiline:
        layouts = _detect_layouts(spark, path)
    else:
        header_rows = spark.read.text(path, recursiveFileLookup=True).head(1)
        layouts = [_CsvLayout(_names(row.value), False, path) for row in header_rows]
    layouts = layouts or [_CsvLayout(list(expected_columns), False, path)]
    header = layouts[0].header
    columns = [
        column_named(old).alias(new)
        for old, new in zip(header, map_column_names(header, rename))
    ]
    if dated:
        columns.append(_file_date(None if dated is True else dated))
    if placed:
        columns.append(file_position())
    dfs = [
        _read_layout(spark, layout._replace(header=header), multiline).select(columns)
        for layout in layouts
    ]
    return reduce(DataFrame.union, dfs)


def read_csv_by_header(
    spark: SparkSession, path: Paths, required_columns: Sequence[str] = ()
) -> list[DataFrame]:
    """Read CSV files as strings, one DataFrame per header layout. Raise if a file is missing a required column."""
    layouts = _detect_layouts(spark, path)
    for layout in layouts:
        if missing_columns := [
            name
            for name in required_columns
            if name not in map_column_names(layout.header, str)
        ]:
            example_path = (
                layout.paths if isinstance(layout.paths, str) else layout.paths[0]
            )
            raise ValueError(
                f"{example_path} lacks the columns {missing_columns}; it has {layout.header}"
            )
    return [_read_layout(spark, layout) for layout in layouts]


def read_csv(
    spark: SparkSession,
    path: Paths,
    schema: StructType | None = None,
    keep_others: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files with a header into typed columns, treating markers such as ``NA`` as null.

    Columns are matched to the schema by name, as in ``conform_to_schema``. Without a schema, an extra pass
    infers the types from all values. ``options`` are forwarded to ``read_csv_text``.
    """
    if schema is None:
        return infer_types(read_csv_text(spark, path, **options))
    expected_columns = [name for name in schema.names if name != FILE_DATE]
    return conform_to_schema(
        nullify_missing(read_csv_text(spark, path, expected_columns, **options)),
        schema,
        keep_others=keep_others,
    )


def read_numbers(spark: SparkSession, path: str, long_lines: bool = False) -> DataFrame:
    """Read text files of comma-separated numbers into one double column, ``val``.

    Surrounding whitespace and blank lines are ignored. A non-numeric field fails the job. Input is split
    across tasks at line breaks or, with ``long_lines``, at commas, which supports arbitrarily long lines.
    """
    if long_lines:
        raw_df = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
        fields = F.split("value", r"(?<=\S)\s*[\r\n]\s*(?=\S)")
    else:
        raw_df = spark.read.text(path, recursiveFileLookup=True).filter(
            F.col("value").rlike(r"\S")
        )
        fields = F.split("value", ",")
    field = F.col("field")
    error_msg = F.format_string("'%s' in %s is not a number", field, F.col("file"))
    number = F.when(
        full_match(field, _PADDED_NUMBER_PATTERN), field.cast("double")
    ).otherwise(F.raise_error(error_msg))
    exploded_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"), F.explode(fields).alias("field")
    )
    return exploded_df.select(number.alias("val"))
