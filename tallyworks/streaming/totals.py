"""Materialized tables that are updated incrementally from a stream.

No watermarks are used, so late-arriving rows are never dropped.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyworks.session import settings
from tallyworks.sources.folders import scratch_scope
from tallyworks.sources.tables import empty_table
from tallyworks.sources.versions import Versions
from tallyworks.streaming.changes import start_available_now, get_query_id

# Transforms a micro-batch into the tables of the next version.
BatchTransform = Callable[[DataFrame], Mapping[str, DataFrame]]


def _get_last_published_batch(output: Versions) -> tuple[str | None, int]:
    """Return the query ID and batch ID of the last published batch, or ``(None, -1)`` if there is none."""
    matches = (
        re.search(r"-([0-9a-f]{32})-batch([0-9]+)$", path)
        for path in output.published()
    )
    return next(((match[1], int(match[2])) for match in matches if match), (None, -1))


def _start(
    stream: DataFrame, output: Versions, transform: BatchTransform, output_mode: str
) -> StreamingQuery:
    """Start a query that publishes a new version for each pending micro-batch.

    Version names include the query ID and batch ID, which makes publishing idempotent: if a run fails between
    publishing and committing its offsets, the next run detects the replayed batch and does not apply it twice.
    A query with a different ID, such as one that lost its checkpoint, is rejected.
    """
    checkpoint_dir = f"{output.folder}/progress"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id, (last_query_id, last_batch_id) = get_query_id(
            output.spark, checkpoint_dir
        ), _get_last_published_batch(output)
        if batch_id < last_batch_id or last_query_id not in (None, query_id):
            raise RuntimeError(
                f"the progress in {output.folder} is behind its tables; rows would count twice"
            )
        if batch_id > last_batch_id:
            with scratch_scope():
                output.publish_tables(
                    transform(batch_df), suffix=f"{query_id}-batch{batch_id}"
                )
        else:
            # A stateful query only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_available_now(writer, checkpoint_dir)


def _await_and_ensure_published(
    query: StreamingQuery,
    stream: DataFrame,
    output: Versions,
    transform: BatchTransform,
) -> None:
    query.awaitTermination()
    if not output.current():
        # No data has arrived yet; publish empty tables so that reads do not fail.
        output.publish_tables(transform(empty_table(output.spark, stream.schema)))


def maintain_tables(
    stream: DataFrame, output: Versions, transform: BatchTransform
) -> None:
    """Apply each pending micro-batch to the stored tables exactly once. The tables themselves hold the state."""
    _await_and_ensure_published(
        _start(stream, output, transform, "append"), stream, output, transform
    )


def maintain_aggregate(
    aggregate_df: DataFrame, output: Versions, table_name: str, state_partitions: int
) -> None:
    """Keep a table in sync with a low-cardinality streaming aggregation backed by Spark's state store.

    ``state_partitions`` overrides the session's shuffle partition count, since each partition writes its own
    state files.
    """

    def to_tables(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {table_name: batch_df}

    with settings(
        output.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        query = _start(aggregate_df, output, to_tables, "complete")
    _await_and_ensure_published(query, aggregate_df, output, to_tables)
