"""Census queries over a folder containing the ``census`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.census import income_model, reports
from tallyworks.plans.census.tables import CENSUS
from tallyworks.sources.folders import create_scratch_folder


def answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts and shares for every string column."""
    return reports.answer_counts(CENSUS.read(spark, folder))


def age_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and standard deviation of age per salary class."""
    return reports.age_by_salary(CENSUS.read(spark, folder))


def high_earners_educated(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all high earners have higher education."""
    return reports.high_earners_educated(CENSUS.read(spark, folder))


def age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return age statistics by race, by sex and by both."""
    return reports.age_profile(CENSUS.read(spark, folder))


def high_earners_by_marriage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of high earners among married and unmarried people."""
    return reports.high_earners_by_marriage(CENSUS.read(spark, folder))


def longest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum weekly hours and the number of people and high earners working them."""
    return reports.longest_hours(CENSUS.read(spark, folder))


def hours_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean weekly hours by country and salary class."""
    return reports.hours_by_country(CENSUS.read(spark, folder))


def high_earners_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count high earners per age group and flag the groups with the highest count."""
    return reports.high_earners_by_age_group(CENSUS.read(spark, folder))


def occupation_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headcount, mean age and minimum weekly hours per occupation."""
    return reports.occupation_sizes(CENSUS.read(spark, folder))


def young_busy_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Return people in occupations with a mean age of at most 40 and minimum weekly hours above five."""
    return reports.young_busy_occupations(CENSUS.read(spark, folder))


def income_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Train the income model and score all rows, including those with an unknown salary class."""
    people = CENSUS.read(spark, folder)
    scored = income_model.score(
        income_model.train(people, create_scratch_folder(spark)), people
    )
    return scored.select(
        "person_id", income_model.is_holdout().alias("held_out"), "high_probability"
    )
