"""Bucketed tables that support small incremental writes without a rewrite or shuffle of existing data.

Tables consist of a base snapshot and subsequent change segments, each published as a subfolder. All segments use
the same hash bucketing, so joining or grouping on the bucket key does not shuffle the stored rows.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import estimated_bytes, get_shuffle_partitions
from tallyworks.sources.folders import (
    create_file,
    escape_glob,
    qualify_path,
    read_file,
    create_scratch_table,
)
from tallyworks.sources.tables import table_path
from tallyworks.sources.versions import Versions

# Target bucket size, used to choose the bucket count for a new base.
BUCKET_BYTES = 1 << 26

_SEGMENT_PATTERN = re.compile(r"v([0-9]{8})-(base|changes)([0-9]+)(?:-.*)?")


class Segment(NamedTuple):
    name: str
    number: int
    is_base: bool
    buckets: int


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit, leaving its files in place.

    This is needed because Spark stores bucketing metadata only in the catalog.
    """
    name = f"tallyworks_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedLog(Versions):
    """A set of tables, each bucketed by its key columns. Publishing appends to them; ``rebase`` replaces them.

    Attributes:
        buckets: Bucket count for a new base. Derived from the base's size by default.
        until: Segment number for time travel. Tables are read as of this segment, inclusive.
    """

    keys: Mapping[str, Sequence[str]]
    buckets: int | None = None
    until: int | None = None

    def history(self) -> Iterator[Segment]:
        """Yield all published segments, newest first."""
        for path in self.published():
            if not (match := _SEGMENT_PATTERN.fullmatch(path.rpartition("/")[2])):
                raise ValueError(f"{path} is no part of a bucketed table")
            if self.until is None or int(match[1]) <= self.until:
                yield Segment(
                    match[0], int(match[1]), match[2] == "base", int(match[3])
                )

    def segments(self) -> list[Segment]:
        """Return the latest base and its subsequent change segments, oldest first."""
        active_segments = []
        for segment in self.history():
            active_segments.insert(0, segment)
            if segment.is_base:
                break
        return active_segments

    def superseded(self) -> list[str]:
        """Return the paths older than the latest base, which are needed only to read earlier versions."""
        base_name = min((segment.name for segment in self.segments()), default="")
        return [f"{self.folder}/{name}" for name in self._names() if name < base_name]

    def read(self, table: str, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read a table bucketed by its key, optionally limited to ``segments`` that share the same base."""
        segments = self.segments() if segments is None else segments
        if not segments:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        schema_ddl = read_file(
            self.spark, f"{self.folder}/{segments[0].name}/{table}.ddl"
        )
        segment_names = ",".join(segment.name for segment in segments)
        with _temp_table_name(self.spark) as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema_ddl}) USING parquet OPTIONS (path :files) "
                f"CLUSTERED BY ({', '.join(self.keys[table])}) INTO {segments[0].buckets} BUCKETS",
                {
                    "files": table_path(
                        f"{escape_glob(qualify_path(self.spark, self.folder))}/{{{segment_names}}}",
                        table,
                    )
                },
            )
            return self.spark.table(temp_table)

    def matching(self, table: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``. Only the keys from ``df`` are shuffled."""
        key_cols = list(self.keys[table])
        return self.read(table).join(
            df.select(key_cols).hint("shuffle_hash"), key_cols, "semi"
        )

    def publish_tables(self, tables: Mapping[str, DataFrame], suffix: str = "") -> str:
        """Atomically append rows to all tables. The first write creates the base."""
        latest = next(self.history(), None)
        return (
            self._write(tables, "changes", latest.buckets, suffix)
            if latest
            else self.rebase(tables, suffix)
        )

    def rebase(self, tables: Mapping[str, DataFrame], suffix: str = "") -> str:
        """Atomically replace all tables with a new base."""
        buckets_by_size = min(
            max(map(estimated_bytes, tables.values())) // BUCKET_BYTES,
            get_shuffle_partitions(self.spark),
        )
        num_buckets = self.buckets or max(
            buckets_by_size, self.spark.sparkContext.defaultParallelism
        )
        return self._write(tables, "base", num_buckets, suffix)

    def outgrown(self, table: str, share: float, max_segments: int = 100) -> bool:
        """Return whether a table's changes have reached ``share`` times its base size or ``max_segments`` segments."""
        base, *changes = self.segments()
        if not changes or len(changes) >= max_segments:
            return bool(changes)
        return estimated_bytes(self.read(table, changes)) >= share * estimated_bytes(
            self.read(table, [base])
        )

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        segment_type: str,
        num_buckets: int,
        suffix: str,
    ) -> str:
        with self.publish(
            f"{segment_type}{num_buckets}{'-' + suffix if suffix else ''}"
        ) as path:
            for table, df in tables.items():
                key_cols = self.keys[table]
                # Store the schema separately because an empty table has no data files to infer it from.
                create_file(
                    self.spark, f"{path}/{table}.ddl", df.schema.toNullable().toDDL()
                )
                writer = df.repartition(num_buckets, *key_cols).write.bucketBy(
                    num_buckets, *key_cols
                )
                with _temp_table_name(self.spark) as temp_table:
                    writer.saveAsTable(
                        temp_table,
                        "parquet",
                        path=qualify_path(self.spark, table_path(path, table)),
                    )
        return path


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping or joining on ``key`` needs no further shuffle."""

    def write_bucketed(folder: str) -> DataFrame:
        log = BucketedLog(
            df.sparkSession,
            folder,
            {"rows": [key]},
            get_shuffle_partitions(df.sparkSession),
        )
        log.rebase({"rows": df})
        return log.read("rows")

    return create_scratch_table(df.sparkSession, write_bucketed)
