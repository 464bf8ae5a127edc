"""Census jobs that ingest CSV files and publish tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.census import reports
from tallyworks.plans.census.tables import (
    AGE_EDGES,
    AGE_LABELS,
    read_census_csv,
    read_numbered_csv,
    with_age_group,
)
from tallyworks.sources.folders import scratch_scope
from tallyworks.sources.tables import read_parquet
from tallyworks.sources.versions import Versions

# Each study report is published as a table named after its function.
STUDY_REPORTS = (
    reports.headline_figures,
    reports.age_profile,
    reports.high_earners_by_marriage,
    reports.high_earners_by_age_group,
    reports.hours_by_country,
    reports.occupation_sizes,
    reports.young_busy_occupations,
)


def load(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
    multiline: bool = True,
) -> DataFrame:
    """Load the census into the typed ``people`` table with an ``age_group`` column, and return the table."""
    with scratch_scope():
        people = with_age_group(
            read_census_csv(spark, csv_path, multiline), edges, labels
        )
        return read_parquet(
            spark,
            Versions(spark, output_path).publish_tables({"people": people}),
            "people",
        )


def load_with_row_numbers(
    spark: SparkSession, csv_path: str, output_path: str, multiline: bool = True
) -> DataFrame:
    """Load files without IDs into the typed ``people`` table with a stable ``row_no``, and return the table."""
    with scratch_scope():
        people = read_numbered_csv(spark, csv_path, multiline)
        return read_parquet(
            spark,
            Versions(spark, output_path).publish_tables({"people": people}),
            "people",
        )


def run_study(
    spark: SparkSession, csv_path: str, output_path: str, multiline: bool = True
) -> str:
    """Publish all study reports as one version under ``output_path``, and return that version's path.

    The CSV is parsed once and stored as Parquet, so each report reads only the columns it needs.
    """
    people = load(spark, csv_path, f"{output_path}/census", multiline=multiline)
    report_builders = {
        report.__name__: partial(report, people) for report in STUDY_REPORTS
    }
    return Versions(spark, f"{output_path}/answers").publish_tables(report_builders)
