"""App catalogue queries over a folder containing the ``apps`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.apps import reports
from tallyworks.plans.apps.tables import APPS


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type of each column with supporting counts."""
    return reports.column_profile(APPS.read(spark, folder))


def unreadable_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return unparseable numeric values that the warehouse would load as null."""
    return reports.unreadable_numbers(APPS.read(spark, folder))


def new_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, distinct and new rows in each daily file."""
    return reports.new_rows_per_file(APPS.read(spark, folder))


def genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return listing counts, price statistics and the mean rating per genre."""
    return reports.genre_profile(APPS.read(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's prices with their validity intervals."""
    return reports.price_history(APPS.read(spark, folder))
