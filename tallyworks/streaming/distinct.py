"""Streaming deduplication across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.functions.text import row_digest
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.tables import empty_table
from tallyworks.streaming.changes import start_available_now

_DIGEST_COLUMN = "row_digest"


def _open_bucketed_log(spark: SparkSession, log_dir: str) -> BucketedLog:
    return BucketedLog(
        spark, log_dir, {"rows": [_DIGEST_COLUMN]}, get_shuffle_partitions(spark)
    )


def read_distinct(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """Read all rows that ``append_deduplicated`` has written to ``log_dir``."""
    bucketed_log = _open_bucketed_log(spark, log_dir)
    return (
        bucketed_log.read("rows").drop(_DIGEST_COLUMN)
        if bucketed_log.current()
        else empty_table(spark, schema)
    )


def append_deduplicated(stream: DataFrame, log_dir: str) -> None:
    """Append a stream's pending rows to a bucketed log, deduplicating against its entire history.

    The log's digest column serves as the state. It is bucketed, so only the incoming batch is shuffled, never
    the stored digests. Unlike streaming ``dropDuplicates``, duplicates within a batch are dropped map-side,
    so a heavily duplicated row causes no skew. Replaying a batch is idempotent, as its rows are already stored.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        bucketed_log = _open_bucketed_log(batch_df.sparkSession, log_dir)
        new_df = batch_df.withColumn(
            _DIGEST_COLUMN, row_digest(*batch_df.columns)
        ).dropDuplicates([_DIGEST_COLUMN])
        if bucketed_log.current():
            new_df = new_df.join(
                bucketed_log.matching("rows", new_df).select(_DIGEST_COLUMN),
                _DIGEST_COLUMN,
                "anti",
            )
        bucketed_log.publish_tables({"rows": new_df})

    start_available_now(
        stream.writeStream.foreachBatch(append_batch), f"{log_dir}/progress"
    ).awaitTermination()
