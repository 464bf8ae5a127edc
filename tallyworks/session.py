"""Spark session setup and the configuration helpers used by operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "tallyworks", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster resources are set through ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # The JVM does not JIT-compile larger methods, so they run slower than skipping whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Capturing the Python call site of every expression takes longer than running many of the plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict broadcast joins to hinted tables and those that AQE shuffle statistics show to be small.

    Spark's static estimates use compressed file sizes and ignore row growth from explodes, so a table that
    looks small can still be too large to collect on the driver.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with settings(
        spark,
        {
            static_key: "-1",
            aqe_key: spark.conf.get(aqe_key, None) or spark.conf.get(static_key),
        },
    ):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan with only projections, so that Spark's size estimate is reliable."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return node.nodeName() == "LogicalRelation"
