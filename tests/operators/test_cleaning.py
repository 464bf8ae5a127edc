import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.cleaning import (
    conform_to_schema,
    drop_empty_rows,
    fill_missing,
    uppercase_columns,
)
from tallyworks.operators.profiling import infer_types
from tests.support import assert_rows, make_df, collect_rows


def test_uppercase_columns_rejects_name_collisions(spark):
    assert uppercase_columns(spark.range(1).toDF("a.b")).columns == ["A.B"]
    with pytest.raises(ValueError, match="collide"):
        uppercase_columns(spark.range(1).select("id", F.lit(1).alias("Id")))


def test_conform_to_schema_matches_by_name_and_rejects_invalid_input(spark):
    raw_df = make_df(spark, "extra STRING, b STRING, a STRING", [("x", "2", "one")])
    target_schema = StructType.fromDDL("a STRING, b INT, c DATE")
    assert collect_rows(conform_to_schema(raw_df, target_schema, optional=["c"])) == [
        ("one", 2, None)
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        conform_to_schema(raw_df, target_schema)
    with pytest.raises(Exception, match="a is not a valid int: one"):
        conform_to_schema(raw_df, StructType.fromDDL("a INT")).collect()


def test_drops_empty_rows_and_fills_nulls(spark):
    df = drop_empty_rows(
        make_df(
            spark,
            "t STRING, n INT, day INT",
            [(None, None, 1), (None, 2, 1), ("a", None, 1)],
        ),
        ["day"],
    )
    assert_rows(fill_missing(df), [("-", 2, 1), ("a", None, 1)])
    assert_rows(fill_missing(df, stringify=True), [("-", "2", "1"), ("a", "-", "1")])


def test_types_are_inferred_from_all_values(spark):
    raw_df = make_df(
        spark,
        "`a.a` STRING, b STRING, c STRING, d STRING",
        [("1", "1", "1", "NA"), ("NA", "2.5", "x", None)],
    )
    inferred_df = infer_types(raw_df)
    assert inferred_df.dtypes == [
        ("a.a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert_rows(inferred_df, [(1, 1.0, "1", None), (None, 2.5, "x", None)])
