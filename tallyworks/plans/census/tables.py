"""Census table schema and CSV readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import bin_label
from tallyworks.operators.cleaning import nullify_missing, conform_to_schema
from tallyworks.operators.ordering import FILE_POSITION_COLUMN, number_in_file_order
from tallyworks.sources.files import read_csv_text
from tallyworks.sources.folders import materialize
from tallyworks.sources.tables import Table

CENSUS = Table(
    "census",
    """person_id BIGINT, age INT, workclass STRING, fnlwgt INT, education STRING, education_num INT,
    marital_status STRING, occupation STRING, relationship STRING, race STRING, sex STRING,
    capital_gain INT, capital_loss INT, hours_per_week INT, native_country STRING, salary STRING""",
)

HIGH_SALARY = ">50K"
LOW_SALARY = "<=50K"

# Age bins exclude the lower edge and include the upper edge.
AGE_EDGES = (1, 35, 70, 100)
AGE_LABELS = ("young", "adult", "retiree")


def is_high_earner() -> Column:
    """Return true for the high salary class and false for any other value, including null."""
    return F.col("salary").eqNullSafe(HIGH_SALARY)


def _read_raw_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    def normalize_name(name: str) -> str:
        return name.replace("-", "_")

    raw_df = read_csv_text(
        spark,
        path,
        CENSUS.schema.names,
        rename=normalize_name,
        placed=True,
        multiline=multiline,
    )
    return nullify_missing(raw_df)


def _with_row_numbers(raw_df: DataFrame, output_col: str) -> DataFrame:
    schema = StructType([*CENSUS.schema[1:], raw_df.schema[FILE_POSITION_COLUMN]])
    return number_in_file_order(
        materialize(conform_to_schema(raw_df, schema)), output_col
    )


def read_numbered_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read census CSV files and add a zero-based ``row_no``, ordered by file name and then position in the file.

    Row numbers do not depend on how records are split across files or how the read is partitioned.
    """
    return _with_row_numbers(_read_raw_csv(spark, path, multiline), "row_no")


def read_census_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read census CSV files, replacing header hyphens with underscores. Use row numbers if ``person-id`` is absent."""
    raw_df = _read_raw_csv(spark, path, multiline)
    return (
        conform_to_schema(raw_df, CENSUS.schema)
        if "person_id" in raw_df.columns
        else _with_row_numbers(raw_df, "person_id")
    )


def with_age_group(
    people: DataFrame,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    return people.withColumn("age_group", bin_label(F.col("age"), edges, labels))
