"""Helpers for reading and writing Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# DataFrames by table name. If building one triggers Spark jobs, pass a callable so that it is built concurrently.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``, which may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with the schema it was written with."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Table:
    """A table name and its schema as a DDL string."""

    name: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path(self, base_dir: str) -> str:
        return table_path(base_dir, self.name)

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(self.path(base_dir))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` so that each output file covers one sorted range.

    Parquet min/max statistics then enable data skipping for filters on the leading columns, much like a
    database index. Make the last column a unique key so that a skewed value can span multiple files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_tables(tables: Tables, base_dir: str) -> None:
    """Write new tables under ``base_dir`` concurrently to improve cluster utilization."""
    spark = SparkSession.active()

    def write_table(name: str) -> None:
        table = tables[name]
        (table if isinstance(table, DataFrame) else table()).write.parquet(
            table_path(base_dir, name)
        )

    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in tables
        ]
    for future in futures:
        future.result()
