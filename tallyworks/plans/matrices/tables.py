"""Matrix table schema.

Each set has up to three operands: the main sample ``x``, a second sample ``y``, and short rows ``b``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.tables import Table

MATRIX_ROWS = Table(
    "matrix_rows", "set_id BIGINT, operand STRING, row_no BIGINT, vals ARRAY<BIGINT>"
)


def operand(df: DataFrame, name: str) -> DataFrame:
    """Select the named operand matrix from each set."""
    return df.filter(F.col("operand") == name).drop("operand")
