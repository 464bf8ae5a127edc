"""Incremental ingestion from append-only tables and landing directories."""

import json
import uuid
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.sources.files import file_stream_reader
from tallyworks.sources.folders import (
    list_names,
    escape_glob,
    get_fs_and_path,
    read_file,
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Callback that takes a micro-batch's session and input file paths, and writes their rows to a new directory.
WriteFiles = Callable[[SparkSession, list[str], str], None]


def read_table_stream(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows appended to a Parquet directory."""
    return file_stream_reader(spark).schema(schema).parquet(table_dir)


def start_available_now(
    writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that processes all data available since the last checkpoint and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def get_query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return a started query's ID, which is stable across restarts but changes if the checkpoint is lost."""
    return uuid.UUID(
        json.loads(read_file(spark, f"{checkpoint_dir}/metadata"))["id"]
    ).hex


def append_available(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, file_format: str = "parquet"
) -> StreamingQuery:
    """Append a stream's pending rows to a table exactly once.

    Offsets are committed only after the rows are written, and the file sink's metadata log hides files from
    incomplete batches. This query must be the table's only writer.
    """
    query = start_available_now(
        stream.writeStream.format(file_format).option("path", table_dir), checkpoint_dir
    )
    query.awaitTermination()
    return query


def append_new_files(
    spark: SparkSession,
    landing_dir: str,
    write_files: WriteFiles,
    table_dir: str,
    checkpoint_dir: str,
) -> None:
    """Ingest each new file into a table exactly once. This query must be the table's only writer.

    Only file paths are streamed, so ``write_files`` decides how to read each file. Its output is staged and then
    committed as a subdirectory of the table by a rename, which must be atomic, as for Spark's own checkpoints.
    """
    validation_errors = []

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_prefix = f"batch-{get_query_id(spark, checkpoint_dir)}-"
        existing_names = list_names(spark, table_dir)
        if any(
            name.startswith("batch-") and not name.startswith(batch_prefix)
            for name in existing_names
        ):
            raise RuntimeError(
                f"the progress in {checkpoint_dir} is not that of {table_dir}; rows would count twice"
            )
        if f"{batch_prefix}{batch_id}" in existing_names:
            return
        staging_dir = f"{table_dir}/_{uuid.uuid4().hex}"
        try:
            write_files(
                batch_df.sparkSession,
                [escape_glob(row.path) for row in batch_df.collect()],
                staging_dir,
            )
        except ValueError as error:
            validation_errors.append(error)
            raise
        fs, hadoop_path = get_fs_and_path(spark, staging_dir)
        if not fs.rename(
            hadoop_path,
            get_fs_and_path(spark, f"{table_dir}/{batch_prefix}{batch_id}")[1],
        ):
            raise OSError(f"could not publish {staging_dir}")

    paths_df = (
        file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing_dir)
        .select("path")
    )
    try:
        start_available_now(
            paths_df.writeStream.foreachBatch(append_batch), checkpoint_dir
        ).awaitTermination()
    except StreamingQueryException as query_error:
        # Re-raise the original ValueError so that an invalid file fails the same way as in a batch read.
        raise validation_errors[0] if validation_errors else query_error from None
