"""JSON and XML exporters and readers. Exports go to a new directory, with one file per partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tallyworks.functions.text import strip_invalid_xml_chars
from tallyworks.operators.cleaning import string_columns
from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.ordering import salted_sort
from tallyworks.sources.folders import create_file, materialize

ENTRIES_PER_OBJECT = 10_000

# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(df: DataFrame, path: str, omit_nulls: bool = False) -> None:
    """Write one JSON object per line."""
    df.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=omit_nulls).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", recursiveFileLookup=True)
        .json(path)
    )


def export_xml(df: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    """Write XML documents with one ``row_tag`` element per row under ``root_tag``, sorted by the first column.

    Strings are preserved, except that characters invalid in XML are stripped.
    """
    clean_df = materialize(
        df.withColumns(
            {name: strip_invalid_xml_chars(F.col(name)) for name in string_columns(df)}
        )
    )
    if clean_df.isEmpty():
        # Spark would write a zero-byte file, which is not valid XML.
        create_file(
            df.sparkSession,
            f"{path}/part-00000.xml",
            f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}/>\n',
        )
        return
    # An empty first partition also produces a zero-byte file; sorting ensures it is not empty.
    writer = salted_sort(clean_df, clean_df.columns[:1]).write.format("xml")
    writer.options(
        **_TIMESTAMP_OPTIONS,
        rootTag=root_tag,
        rowTag=row_tag,
        ignoreSurroundingSpaces=False,
    ).save(path)


def read_xml(
    spark: SparkSession, path: str, schema: StructType | str, row_tag: str
) -> DataFrame:
    reader = spark.read.format("xml").schema(schema)
    return reader.options(
        rowTag=row_tag, ignoreSurroundingSpaces=False, mode="FAILFAST"
    ).load(path)


def export_keyed_json(
    df: DataFrame,
    key_col: str,
    value_col: str,
    path: str,
    rejected_path: str,
    entries: int = ENTRIES_PER_OBJECT,
) -> None:
    """Write key-value pairs as JSON objects, one per line, with roughly ``entries`` pairs each.

    Object keys must be unique and non-null. Rows with a duplicate or null key go to ``rejected_path`` as records.
    """
    counted_df = materialize(
        with_group_aggregates(materialize(df), [key_col], {"_holders": F.count("*")})
    )
    is_valid = (F.col("_holders") == 1) & F.col(key_col).isNotNull()
    num_objects = counted_df.count() // entries + 1
    mapping = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(key_col, value_col)))
    )
    grouped = counted_df.filter(is_valid).groupBy(
        F.pmod(F.xxhash64(key_col), F.lit(num_objects))
    )
    grouped.agg(F.to_json(mapping).alias("object")).select("object").write.text(path)
    export_json(counted_df.filter(~is_valid).drop("_holders"), rejected_path)


def read_keyed_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a keyed JSON export as one row per entry. ``schema`` defines the key and value columns, in that order."""
    key_field, value_field = schema.fields
    mapping = F.from_json(
        "value", MapType(StringType(), value_field.dataType), {"mode": "FAILFAST"}
    )
    entries_df = spark.read.text(path).select(
        F.explode(mapping).alias(key_field.name, value_field.name)
    )
    return entries_df.withColumn(
        key_field.name, F.col(key_field.name).cast(key_field.dataType)
    )
