"""Profiling and type inference for string columns, based on a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import BIGINT_PATTERN, DOUBLE_PATTERN
from tallyworks.functions.text import full_match, null_if_missing
from tallyworks.operators.cleaning import column_named


def profile_columns(df: DataFrame) -> DataFrame:
    """Return counts by value type, the inferred type and the maximum length for each column of an all-string table.

    The table is scanned once, and only the partial aggregates are shuffled.
    """
    fields = df.unpivot(
        [], [column_named(name) for name in df.columns], "column_name", "field"
    )
    fields = fields.withColumn("field", null_if_missing(F.col("field")))
    field = F.col("field")
    kind = (
        F.when(field.isNull(), "missing")
        .when(~full_match(field, DOUBLE_PATTERN), "text")
        .when(full_match(field, BIGINT_PATTERN), "whole")
        .otherwise("number")
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    counts = (
        fields.select(
            "column_name", kind.alias("kind"), F.length(field).alias("length")
        )
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == k).alias(f"{k}_count")
                for k in ("missing", "whole", "number", "text")
            ],
            F.max("length").alias("max_length"),
        )
    )
    inferred_type = (
        F.when((F.col("text_count") > 0) | F.col("max_length").isNull(), "string")
        .when(F.col("number_count") > 0, "double")
        .otherwise("bigint")
    )
    return counts.select(
        *counts.columns[:-1], inferred_type.alias("inferred_type"), "max_length"
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string table to its inferred type. Missing values become null."""
    types = dict(profile_columns(df).select("column_name", "inferred_type").collect())
    return df.select(
        [
            null_if_missing(column_named(name)).cast(types[name]).alias(name)
            for name in df.columns
        ]
    )
