"""Normalize column names, types and missing values. All operators also support streaming DataFrames."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.functions.text import null_if_missing


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or backticks."""
    return F.col(_quote_identifier(name))


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def map_column_names(
    names: Sequence[str], rename_fn: Callable[[str], str]
) -> list[str]:
    """Apply ``rename_fn`` to each column name, raising ``ValueError`` on case-insensitive collisions."""
    new_names = [rename_fn(name) for name in names]
    name_counts = Counter(name.lower() for name in new_names)
    colliding = [
        old for old, new in zip(names, new_names) if name_counts[new.lower()] > 1
    ]
    if colliding:
        raise ValueError(f"column names collide: {colliding}")
    return new_names


def uppercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map_column_names(df.columns, str.upper))


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    optional: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Select, order and cast columns by name. Extra columns are dropped, or appended unchanged with ``keep_others``.

    A value that cannot be cast fails the job. A missing column raises ``ValueError`` unless it is
    listed in ``optional``, in which case it is filled with nulls.
    """
    input_types = dict(df.dtypes)
    missing_cols = [
        name
        for name in schema.names
        if name not in input_types and name not in optional
    ]
    if missing_cols:
        raise ValueError(
            f"the input lacks the columns {missing_cols}; it has {df.columns}"
        )

    def cast_field(field: StructField) -> Column:
        if field.name not in input_types:
            return F.lit(None).cast(field.dataType)
        value = column_named(field.name)
        target_type = field.dataType.simpleString()
        if input_types[field.name] == target_type:
            return value
        error_message = F.concat(
            F.lit(f"{field.name} is not a valid {target_type}: "), value.cast("string")
        )
        return F.when(
            value.isNotNull(),
            F.coalesce(value.try_cast(field.dataType), F.raise_error(error_message)),
        )

    extra_cols = [
        column_named(name)
        for name in df.columns
        if keep_others and name not in schema.names
    ]
    return df.select(
        [cast_field(field).alias(field.name) for field in schema] + extra_cols
    )


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace empty strings and placeholders such as ``NA`` with null in every string column."""
    return df.withColumns(
        {name: null_if_missing(column_named(name)) for name in string_columns(df)}
    )


def drop_empty_rows(df: DataFrame, ignore_cols: Sequence[str] = ()) -> DataFrame:
    """Drop rows in which every column outside ``ignore_cols`` is null."""
    return df.dropna(
        how="all",
        subset=[
            _quote_identifier(name) for name in df.columns if name not in ignore_cols
        ],
    )


def fill_missing(
    df: DataFrame, fill_value: str = "-", stringify: bool = False
) -> DataFrame:
    """Fill nulls in string columns. With ``stringify``, cast all columns to string first."""
    if stringify:
        df = df.withColumns(
            {name: column_named(name).cast("string") for name in df.columns}
        )
    return df.fillna(fill_value)
