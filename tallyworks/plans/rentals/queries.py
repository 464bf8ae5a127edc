"""Entry points that run the rental reports on a folder containing the five rental tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.rentals import catalogue, circulation
from tallyworks.plans.rentals.recommendations import recommend
from tallyworks.plans.rentals.tables import (
    FILM_ACTORS,
    FILMS,
    INVENTORY,
    RENTALS,
    RENTERS,
)
from tallyworks.sources.folders import create_scratch_folder
from tallyworks.sources.tables import Table

REPORTING_CUTOFF = datetime(2025, 1, 1)
LAPSED_SINCE = datetime(2024, 7, 1)


def _read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [table.read(spark, folder) for table in tables]


def films_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count films per category name, sorted by count descending."""
    return catalogue.films_per_category(FILMS.read(spark, folder))


def top_actors_by_rental_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten actors by the total allowed rental duration of their films."""
    return catalogue.top_actors_by_rental_duration(
        *_read_tables(spark, folder, FILM_ACTORS, FILMS)
    )


def top_actor_names_by_rental_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten actor names by total allowed rental duration, merging actors who share a name."""
    return catalogue.top_actors_by_rental_duration(
        *_read_tables(spark, folder, FILM_ACTORS, FILMS), by=catalogue.ACTOR_NAME_KEYS
    )


def top_actors_by_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten actors by the total rental count of their films."""
    return catalogue.top_actors_by_rentals(
        *_read_tables(spark, folder, FILM_ACTORS, INVENTORY, RENTALS)
    )


def top_category_by_rental_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category with the highest total rental rate."""
    return catalogue.top_category_by_rental_rate(FILMS.read(spark, folder))


def top_category_name_by_rental_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category name with the highest total rental rate, merging categories that share a name."""
    return catalogue.top_category_by_rental_rate(
        FILMS.read(spark, folder), by=catalogue.CATEGORY_NAME_KEYS
    )


def top_category_by_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category with the highest revenue."""
    return catalogue.top_category_by_payments(
        *_read_tables(spark, folder, RENTALS, INVENTORY, FILMS)
    )


def films_not_in_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return films with no copies in inventory."""
    return catalogue.films_not_in_inventory(
        *_read_tables(spark, folder, FILMS, INVENTORY)
    )


def top_actors_in_children_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three actors by number of children's films, including ties."""
    return catalogue.top_actors_in_category(
        *_read_tables(spark, folder, FILM_ACTORS, FILMS)
    )


def top_actor_names_in_children_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actor names in the top three dense ranks by number of roles in children's films."""
    tables = _read_tables(spark, folder, FILM_ACTORS, FILMS)
    return catalogue.top_actors_in_category(
        *tables, dense=True, by=catalogue.ACTOR_NAME_KEYS
    )


def top_actor_counts_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actors in each category's top three dense ranks by film count."""
    return catalogue.top_actor_counts_per_category(
        *_read_tables(spark, folder, FILM_ACTORS, FILMS)
    )


def costar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group actors into connected components of the co-star graph."""
    return catalogue.costar_groups(FILM_ACTORS.read(spark, folder))


def stock_and_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return copy counts, rental counts and revenue per film, for deciding what to buy or retire."""
    return catalogue.stock_and_use(
        *_read_tables(spark, folder, FILMS, INVENTORY, RENTALS)
    )


def stockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each film's peak number of concurrently rented copies and its stockout count."""
    return circulation.stockouts(*_read_tables(spark, folder, INVENTORY, RENTALS))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping rentals of a copy, returns dated before their rental, and referential integrity violations."""
    return circulation.integrity_audit(
        *_read_tables(spark, folder, RENTALS, INVENTORY, FILMS, RENTERS)
    )


def rental_length_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duration statistics for returned rentals in each category."""
    return catalogue.rental_length_by_category(
        *_read_tables(spark, folder, RENTALS, INVENTORY, FILMS)
    )


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by category and month, including combinations with no rentals."""
    return catalogue.category_month_revenue(
        *_read_tables(spark, folder, RENTALS, INVENTORY, FILMS)
    )


def customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per category, by month and overall."""
    return catalogue.customer_reach(
        *_read_tables(spark, folder, RENTALS, INVENTORY, FILMS)
    )


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten stocked films per customer, excluding films they have already rented."""
    return recommend(*_read_tables(spark, folder, RENTALS, INVENTORY, FILMS))
