"""Helpers for building inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import Table

# Disable automatic broadcast joins and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Strings covering every line break style, including leading and trailing breaks.
LINE_BREAKS = ["x\r\ny", "x\ry", "x\ny", "x\r", "x\r\n", "\r\n\r\nx", "x\n\r"]


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_partial_df(
    spark: SparkSession, table: Table, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the table's schema, populating the space-separated `columns` and leaving the rest null."""
    names = table.schema.names
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return make_df(
        spark, table.ddl, [tuple(map(record.get, names)) for record in records]
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    table, (columns, rows) = _to_arrow(result), run_sql(folder, sql)
    assert table.column_names == columns
    assert_rows(table, rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def write_csv(path: Path, rows: Iterable[Iterable], line_ending: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    return write_file(path, buffer.getvalue())


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for file in (checkpoint_dir / "commits").iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()
