"""Helpers for running this package's functions on the executors' Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.folders import create_file, qualify_path, create_scratch_folder

# By default a batch of texts can reach 64 MB, and both the executor and its worker hold several copies in memory.
BATCH_BYTES = "4m"

_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size and ship the package to executors, which may not have it installed."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    if spark.sparkContext not in _PREPARED_CONTEXTS and _PACKAGE_DIR.is_dir():
        buffer = io.BytesIO()
        path = f"{create_scratch_folder(spark)}/{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _PREPARED_CONTEXTS.add(spark.sparkContext)


def batch_udf(schema: str) -> Callable[[Callable], Callable[..., Column]]:
    """Prepare the active session to run this package's code and return an ``arrow_udf`` decorator."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(schema)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Prepare the session to run this package's code and apply ``func`` with ``mapInArrow``."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)
