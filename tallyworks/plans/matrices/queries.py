"""Matrix queries over a folder containing the ``matrix_rows`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import matrices
from tallyworks.operators.kmeans import kmeans
from tallyworks.operators.neighbours import approx_nearest_neighbours
from tallyworks.plans.matrices.tables import MATRIX_ROWS, operand

SET_KEYS = ("set_id",)
MATRIX_KEYS = ("set_id", "operand")


def _read_operands(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    df = MATRIX_ROWS.read(spark, folder)
    return [operand(df, name) for name in names]


def non_constant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows whose elements are not all equal."""
    return matrices.non_constant_rows(MATRIX_ROWS.read(spark, folder))


def unique_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the rows of each matrix and number them in lexicographic order."""
    return matrices.unique_rows(MATRIX_ROWS.read(spark, folder), MATRIX_KEYS)


def diagonal_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the product of each matrix's non-zero diagonal entries."""
    return matrices.diagonal_product(MATRIX_ROWS.read(spark, folder), MATRIX_KEYS)


def cartesian_product(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Cartesian product of the rows of ``b``."""
    return matrices.cartesian_product(*_read_operands(spark, folder, "b"), SET_KEYS)


def rows_overlapping_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of ``x`` that share at least one value with every row of ``b``."""
    return matrices.rows_overlapping_all(
        *_read_operands(spark, folder, "x", "b"), SET_KEYS
    )


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Euclidean distances between the rows of ``x`` and ``y``."""
    return matrices.pairwise_distances(
        *_read_operands(spark, folder, "x", "y"), SET_KEYS
    )


def nearest_rows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``x`` for each row of ``y``."""
    return matrices.nearest_rows(*_read_operands(spark, folder, "x", "y"), SET_KEYS, k)


def near_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    """Find an approximate nearest neighbour for each row of ``x``, excluding the row itself."""
    return approx_nearest_neighbours(*_read_operands(spark, folder, "x"), SET_KEYS)


def clusters(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Run k-means on ``x``, using the rows of ``y`` as initial centroids."""
    return kmeans(*_read_operands(spark, folder, "x", "y"), SET_KEYS, iterations)
