"""Review jobs: full and incremental loads, latest-version upserts and streaming aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.operators.cleaning import column_named
from tallyworks.operators.merge import KeyedTable, append_new_deliveries
from tallyworks.operators.ordering import salted_sort
from tallyworks.plans.reviews import reports
from tallyworks.plans.reviews.tables import (
    FILL_VALUE,
    REVIEWS,
    clean,
    read_cleaned_columns,
    read_cleaned_csv,
)
from tallyworks.sources.documents import (
    append_documents,
    read_documents,
    stream_sink_path,
)
from tallyworks.sources.exports import export_json
from tallyworks.sources.files import FILE_DATE
from tallyworks.sources.folders import materialize, release
from tallyworks.sources.versions import AppendOnlyTable, Versions
from tallyworks.streaming.changes import append_new_files, read_table_stream
from tallyworks.streaming.distinct import append_deduplicated, read_distinct
from tallyworks.streaming.totals import maintain_aggregate

# Rows with the same review id are compared on these columns, in order; the greatest is the latest version.
VERSION_ORDER = (FILE_DATE, "reviewed_at", "thumbs_up_count", "score", "content")


def read_collection(
    spark: SparkSession, collection: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read the cleaned reviews written by ``load`` and ``load_new_files``, with any ``extra`` source columns."""
    schema = StructType(
        [*REVIEWS.schema, *(StructField(name, StringType()) for name in extra)]
    )
    return read_documents(spark, collection, schema)


def _append_sorted(
    reviews: DataFrame, time_col: str, collection: str, omit_nulls: bool = False
) -> None:
    materialized = materialize(reviews)
    append_documents(
        salted_sort(materialized, [column_named(time_col)]), collection, omit_nulls
    )
    release(materialized)


def load(
    spark: SparkSession, csv_path: str, collection: str, file_date: date | None = None
) -> None:
    """Clean review files and append them to a JSON document collection, sorted by timestamp string."""
    _append_sorted(
        read_cleaned_csv(spark, csv_path, file_date), "reviewed_at", collection
    )


def load_all_columns(
    spark: SparkSession, csv_path: str, collection: str, time_col: str, text_col: str
) -> None:
    """Like ``load``, but for arbitrary headers. Each document keeps its source file's columns as strings."""
    _append_sorted(
        read_cleaned_columns(spark, csv_path, time_col, text_col),
        time_col,
        collection,
        omit_nulls=True,
    )


def load_new_files(
    spark: SparkSession, csv_folder: str, collection: str, file_date: date | None = None
) -> None:
    """Incrementally clean and append new files, loading each file exactly once across runs."""

    def write_batch(session: SparkSession, paths: list[str], folder: str) -> None:
        export_json(read_cleaned_csv(session, paths, file_date), folder)

    append_new_files(
        spark,
        csv_folder,
        write_batch,
        stream_sink_path(collection),
        f"{collection}/progress",
    )


def run_reports(spark: SparkSession, collection: str, output: str) -> str:
    """Publish the standard reports on a collection as a new version of the output folder, and return its path."""
    documents = read_collection(spark, collection)
    results = {
        "most_liked": reports.most_liked(documents),
        "short_reviews": reports.short_reviews(documents),
        "thumbs_by_timestamp": reports.thumbs_by_timestamp(documents),
        "rating_by_day": reports.rating_by_day(documents),
    }
    return Versions(spark, output).publish_tables(results)


def _get_latest_versions(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy("review_id")
        .agg(F.max(F.struct(*VERSION_ORDER)).alias("kept"))
        .select("review_id", "kept.*")
    )


def latest_reviews_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that stores the latest version of each review."""
    return KeyedTable(spark, folder, "review_id", _get_latest_versions)


def quarantine_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the quarantine table for cleaned rows that have no review id."""
    return AppendOnlyTable(spark, f"{folder}/quarantine")


def merge_latest(reviews: DataFrame, folder: str) -> None:
    """Clean daily reviews and upsert them into ``latest_reviews_table``. Rows without an id are quarantined."""
    spark = reviews.sparkSession
    cleaned = clean(reviews)
    has_id = F.col("review_id") != FILL_VALUE
    append_new_deliveries(
        quarantine_table(spark, folder), cleaned.filter(~has_id), FILE_DATE
    )
    latest_reviews_table(spark, folder).merge(cleaned.filter(has_id))


def update_daily_rating(
    spark: SparkSession, input_folder: str, output: str
) -> DataFrame:
    """Update the stored daily metrics with new reviews from the input folder, and return the metrics.

    The streaming state is only one row per calendar day, so no watermark is needed and late reviews are kept.
    """
    sink = Versions(spark, output)
    daily_metrics = reports.rating_and_lateness_by_day(
        read_table_stream(spark, input_folder, REVIEWS.ddl)
    )
    maintain_aggregate(daily_metrics, sink, "days", state_partitions=4)
    return sink.read("days")


def deduplicate_stream(
    spark: SparkSession, input_folder: str, output: str
) -> DataFrame:
    """Append new input rows, deduplicated across all files, and return all distinct rows so far."""
    review_stream = read_table_stream(spark, input_folder, REVIEWS.ddl).drop(FILE_DATE)
    append_deduplicated(review_stream, output)
    return read_distinct(spark, output, review_stream.schema)
