"""Upserts into stored Parquet tables."""

from collections.abc import Callable
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.tables import table_path
from tallyworks.sources.versions import AppendOnlyTable

# Reduces rows to one per key, preserving the columns. The result must not depend on row order or
# duplicates, which holds for any combination of ``min`` and ``max``.
Resolver = Callable[[DataFrame], DataFrame]

# Compact a table once its delta segments reach this fraction of the base segment's size.
COMPACTION_THRESHOLD = 0.1


class KeyedTable:
    """A merge-on-read table with one row per key. Merges are idempotent and order-independent.

    Parquet cannot be updated in place, and a daily batch should not rewrite years of data. Each batch is
    therefore written as a delta segment, bucketed like the base, and merged at read time until compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, resolve: Resolver):
        self.key, self.resolve = key, resolve
        self.log = BucketedLog(spark, f"{folder}/table", {"rows": [key]})

    def version(self) -> int:
        """Return the current version, which starts at 0 and increases with every merge."""
        return next((segment.number for segment in self.log.history()), 0)

    def rows(self, version: int | None = None) -> DataFrame:
        """Return one row per key as of ``version`` (latest by default). Reading requires no shuffle."""
        segments = replace(self.log, until=version).segments()
        if not segments or not segments[0].is_base:
            raise FileNotFoundError(f"{self.log.folder} has no rows of that version")
        base = self.log.read("rows", segments[:1])
        if len(segments) == 1:
            return base
        changed_keys = (
            self.log.read("rows", segments[1:]).select(self.key).hint("shuffle_hash")
        )
        rows_to_resolve = self.log.read("rows", segments).join(
            changed_keys, self.key, "semi"
        )
        return base.join(changed_keys, self.key, "anti").unionByName(
            self.resolve(rows_to_resolve)
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, inserting new keys and updating existing ones."""
        self.log.publish_tables({"rows": self.resolve(batch)})
        if self.log.outgrown("rows", COMPACTION_THRESHOLD):
            self.compact()

    def compact(self) -> None:
        """Compact the delta segments into the base so that reads become a plain scan."""
        self.log.rebase({"rows": self.resolve(self.log.read("rows"))})

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the keys upserted between two versions, with their rows as ``old`` (nullable) and ``new`` structs."""
        new = self.rows(until).select(self.key, F.struct("*").alias("new"))
        if not since:
            return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        new_segments = takewhile(
            lambda segment: segment.number > since,
            replace(self.log, until=until).history(),
        )
        delta_paths = [
            table_path(f"{self.log.folder}/{segment.name}", "rows")
            for segment in new_segments
            if not segment.is_base
        ]
        changed_keys = (
            self.log.spark.read.schema(new.select(self.key).schema)
            .parquet(*delta_paths)
            .distinct()
        )
        old = self.rows(since).select(self.key, F.struct("*").alias("old"))
        return new.join(changed_keys, self.key, "semi").join(
            old.join(changed_keys, self.key, "semi"), self.key, "left"
        )


def append_new_deliveries(
    table: AppendOnlyTable, batch: DataFrame, delivery_col: str
) -> None:
    """Append the rows not already in the table, respecting duplicate counts, so that replays are idempotent.

    Only stored rows whose ``delivery_col`` is null or within the batch's range are read.
    """
    min_delivery, max_delivery, row_count = batch.agg(
        F.min(delivery_col), F.max(delivery_col), F.count("*")
    ).first()
    if row_count:
        delivery_filter = (
            F.col(delivery_col).between(min_delivery, max_delivery)
            | F.col(delivery_col).isNull()
        )
        table.add(batch.exceptAll(table.read(batch.schema).filter(delivery_filter)))
