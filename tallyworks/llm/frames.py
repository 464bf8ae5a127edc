"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyworks.session import estimated_bytes, settings
from tallyworks.sources.buckets import materialize_bucketed
from tallyworks.sources.folders import materialize

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, collecting short lists falls back to sort-based aggregation after only 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}

# Bucketed tables are fully scanned several times, so skip compression and dictionary encoding for faster reads.
# Each task writes only a few buckets, so concurrent writers avoid sorting rows by bucket first.
_BUCKETING_CONF = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# A table with fewer bytes per core than this is likely to have too few input partitions.
_BYTES_PER_CORE = 1 << 22


def store(df: DataFrame, bucketed_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch table with skew join handling and shuffle file cleanup enabled."""
    with settings(
        df.sparkSession, _MATERIALIZE_CONF | (_BUCKETING_CONF if bucketed_by else {})
    ):
        return materialize_bucketed(df, bucketed_by) if bucketed_by else materialize(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Large DataFrames already have enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if estimated_bytes(df) < cores * _BYTES_PER_CORE else df
    )


def literal_rows(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def text_of(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key that handles duplicate and null IDs. Keys sort by ``id``, with nulls last."""
    return F.struct(
        F.col(id_column).isNull().alias("anonymous"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def extend(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, regardless of downstream filters."""
    new_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in new_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def enrich_from_matches(
    df: DataFrame, key: Column, matches: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``matches`` on ``key == doc`` and add the fields of ``func(match)``, passing null if unmatched."""
    name = unused_column_name(df, "found")
    joined = df.join(
        matches.select(F.struct("*").alias(name)).hint("shuffle_hash"),
        key == F.col(name)["doc"],
        "left",
    )
    return extend(joined, func(F.col(name))).drop(name)


def join_aggregates(rows: DataFrame, figures: DataFrame, key: str) -> DataFrame:
    """Join rows to aggregates on an integer join key that may be heavily skewed.

    Spark splits a hot key across tasks only if both sides of the join come directly from a shuffle. Recomputing
    the key hides the aggregate's partitioning from the optimizer, forcing another shuffle of that small side.
    """
    return rows.join(
        figures.withColumn(key, F.col(key).bitwiseXOR(0)).hint("shuffle_hash"), key
    )
