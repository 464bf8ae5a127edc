"""A multi-hop pipeline in which each layer is loaded incrementally from the previous one."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.sources.tables import empty_table, table_path, write_tables
from tallyworks.sources.versions import Versions
from tallyworks.streaming.changes import (
    append_available,
    append_new_files,
    read_table_stream,
)


@dataclass(frozen=True)
class Layers:
    """Append-only tables that share a schema and base directory, each with its own checkpoint."""

    spark: SparkSession
    folder: str
    names: tuple[str, ...]
    schema: StructType

    @classmethod
    @contextmanager
    def rebuild(
        cls, output: Versions, names: tuple[str, ...], schema: StructType
    ) -> Iterator["Layers"]:
        """Yield new, empty layers with no checkpoints. They replace the current layers if the block succeeds."""
        with output.publish() as version_dir:
            write_tables(
                dict.fromkeys(names, empty_table(output.spark, schema)), version_dir
            )
            yield cls(output.spark, version_dir, names, schema)

    @classmethod
    def open(
        cls, output: Versions, names: tuple[str, ...], schema: StructType
    ) -> "Layers":
        """Return the current layers, creating empty ones if none exist."""
        if current_path := output.current():
            return cls(output.spark, current_path, names, schema)
        with cls.rebuild(output, names, schema) as layers:
            return layers

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            table_path(self.folder, name), recursiveFileLookup=True
        )

    def ingest(self, stream: DataFrame) -> StreamingQuery:
        """Append a stream's pending rows to the first layer."""
        return self._fill(self.names[0], stream)

    def ingest_files(
        self,
        landing_dir: str,
        read_files: Callable[[SparkSession, list[str]], DataFrame],
    ) -> None:
        """Load new files with ``read_files`` and append them to the first layer. Do not mix this with ``ingest``."""

        def write_files(
            spark: SparkSession, paths: list[str], staging_dir: str
        ) -> None:
            read_files(spark, paths).write.parquet(staging_dir)

        first_layer = self.names[0]
        append_new_files(
            self.spark,
            landing_dir,
            write_files,
            table_path(self.folder, first_layer),
            f"{self.folder}/progress/{first_layer}",
        )

    def promote(self, name: str) -> StreamingQuery:
        """Append unprocessed rows from the upstream layer to the named layer."""
        if name not in self.names[1:]:
            raise ValueError(
                f"rows are promoted to one of {self.names[1:]}, not to {name!r}"
            )
        upstream_layer = self.names[self.names.index(name) - 1]
        return self._fill(
            name,
            read_table_stream(
                self.spark, table_path(self.folder, upstream_layer), self.schema
            ),
        )

    def _fill(self, name: str, stream: DataFrame) -> StreamingQuery:
        return append_available(
            stream, table_path(self.folder, name), f"{self.folder}/progress/{name}"
        )
