"""Hadoop file system helpers, and scratch tables for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Maps each DataFrame returned by ``create_scratch_table`` to its backing directory.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Scratch tables created in the current thread's innermost ``scratch_scope``.
_SCOPED_SCRATCH_TABLES: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, content: str | bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory accessible to all executors. It is deleted when the application exits."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    scratch_dir = f"{shared_dir.rstrip('/')}/tallyworks-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def create_scratch_table(
    spark: SparkSession, write_and_read: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``write_and_read`` with a new scratch directory and return its DataFrame, registered for cleanup."""
    scratch_dir = create_scratch_folder(spark)
    scratch_df = write_and_read(scratch_dir)
    _SCRATCH_TABLES[scratch_df] = scratch_dir
    _SCOPED_SCRATCH_TABLES.get([]).append(scratch_df)
    return scratch_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic values,
    and gives the optimizer accurate size statistics.
    """

    def write_and_read(scratch_dir: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/rows")
        return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")

    return create_scratch_table(df.sparkSession, write_and_read)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if scratch_dir := _SCRATCH_TABLES.pop(table, None):
            fs, hadoop_path = get_fs_and_path(table.sparkSession, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, release the scratch tables created in the block, including those created inside operators.

    Tables added to the yielded list are retained and passed to the enclosing scope, if any.
    """
    created, retained = [], []
    token = _SCOPED_SCRATCH_TABLES.set(created)
    try:
        yield retained
    finally:
        _SCOPED_SCRATCH_TABLES.reset(token)
        _SCOPED_SCRATCH_TABLES.get([]).extend(retained)
        release(*(table for table in created if table not in retained))


def advance_state(
    state_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the next iteration's state, then release the previous state and any intermediate scratch tables."""
    with scratch_scope() as retained:
        retained.append(materialize(transform(state_df)))
    release(state_df)
    return retained[0]
