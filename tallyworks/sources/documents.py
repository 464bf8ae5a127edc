"""Document collections in JSON Lines format, suitable for import into document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.exports import export_json, read_json_lines
from tallyworks.sources.folders import exists
from tallyworks.sources.versions import AppendOnlyTable


def append_documents(df: DataFrame, collection: str, omit_nulls: bool = False) -> None:
    """Atomically append rows to a collection, preserving row order in the output files."""
    with AppendOnlyTable(df.sparkSession, collection).publish() as path:
        export_json(df, path, omit_nulls)


def stream_sink_path(collection: str) -> str:
    """Return the collection's streaming sink path.

    The sink needs its own folder because its metadata log would hide any other files from readers.
    """
    return f"{collection}/streamed"


def read_documents(
    spark: SparkSession, collection: str, schema: StructType
) -> DataFrame:
    """Read all documents in a collection, from both batch and streaming writes."""
    if not exists(spark, collection):
        raise FileNotFoundError(f"there is no collection in {collection}")
    batch_df = AppendOnlyTable(spark, collection).read(schema, "json")
    stream_path = stream_sink_path(collection)
    return (
        batch_df.union(read_json_lines(spark, stream_path, schema))
        if exists(spark, stream_path)
        else batch_df
    )
