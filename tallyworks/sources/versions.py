"""Versioned outputs that are published atomically.

A job writes to a new numbered version directory and then commits it with a marker file. Readers ignore
directories without the marker, so partial writes are never visible. Versions are never deleted, and each
output supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.folders import create_file, exists, list_names
from tallyworks.sources.tables import Tables, empty_table, read_parquet, write_tables

_VERSION_DIR_PATTERN = re.compile(r"v([0-9]{8})(-.*)?")
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class _PublishedDirectories:
    spark: SparkSession
    folder: str

    def _names(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.folder)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def published(self) -> Iterator[str]:
        """Return the paths of the published version directories, newest first."""
        paths = (f"{self.folder}/{name}" for name in reversed(self._names()))
        return (
            path for path in paths if exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        )

    @contextmanager
    def publish(self, suffix: str = "") -> Iterator[str]:
        """Yield the path of a new version directory and publish it if the block succeeds."""
        next_version = (
            max(
                (
                    int(_VERSION_DIR_PATTERN.fullmatch(name)[1])
                    for name in self._names()
                ),
                default=0,
            )
            + 1
        )
        path = f"{self.folder}/v{next_version:08d}{'-' + suffix if suffix else ''}"
        yield path
        create_file(self.spark, f"{path}/{_PUBLISHED_MARKER}")


class Versions(_PublishedDirectories):
    """An output stored as full snapshots. The latest published directory is the current version."""

    def current(self) -> str | None:
        """Return the path of the current version, or None if nothing has been published."""
        return next(self.published(), None)

    def require(self) -> str:
        """Return the path of the current version, raising ``FileNotFoundError`` if there is none."""
        current_path = self.current()
        if current_path is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return current_path

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, published or not, for retention cleanup."""
        current_path = self.current() or ""
        return [
            path
            for name in self._names()
            if (path := f"{self.folder}/{name}") < current_path
        ]

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the current version."""
        return read_parquet(self.spark, self.require(), table)

    def with_stored(self, rows: DataFrame, table: str) -> DataFrame:
        """Union ``rows`` with the stored table, or return them unchanged if nothing has been published."""
        return (
            rows.unionByName(self.read(table), allowMissingColumns=True)
            if self.current()
            else rows
        )

    def publish_tables(self, tables: Tables, suffix: str = "") -> str:
        """Atomically publish Parquet tables as a new version and return its path."""
        with self.publish(suffix) as path:
            write_tables(tables, path)
        return path


class AppendOnlyTable(_PublishedDirectories):
    """An append-only table made up of all published directories."""

    def add(self, rows: DataFrame, suffix: str = "") -> None:
        """Atomically append rows as Parquet."""
        with self.publish(suffix) as path:
            rows.write.parquet(path)

    def read(self, schema: StructType, file_format: str = "parquet") -> DataFrame:
        paths = list(self.published())
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.load(paths, file_format, schema, mode="FAILFAST")
