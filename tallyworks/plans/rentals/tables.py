"""The five rental tables and the joins shared by most reports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import elapsed_seconds
from tallyworks.operators.joins import skew_join
from tallyworks.sources.tables import Table

FILMS = Table(
    "films",
    """film_id BIGINT, title STRING, rental_duration INT, rental_rate DECIMAL(18,2),
    categories ARRAY<STRUCT<category_id: BIGINT, name: STRING>>""",
)
FILM_ACTORS = Table(
    "film_actors",
    "actor_id BIGINT, film_id BIGINT, first_name STRING, last_name STRING",
)
INVENTORY = Table("inventory", "inventory_id BIGINT, film_id BIGINT")
RENTERS = Table(
    "renters",
    "customer_id BIGINT, address_id BIGINT, city_id BIGINT, city STRING, active INT",
)
RENTALS = Table(
    "rentals",
    """rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT,
    return_date TIMESTAMP_NTZ, payments ARRAY<DECIMAL(18,2)>""",
)


@dataclass(frozen=True)
class RentalTables:
    films: DataFrame
    film_actors: DataFrame
    inventory: DataFrame
    renters: DataFrame
    rentals: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RentalTables":
        return cls(
            *(
                table.read(spark, folder)
                for table in (FILMS, FILM_ACTORS, INVENTORY, RENTERS, RENTALS)
            )
        )


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per entry, with ``category_id`` and ``category`` (name) columns."""
    return df.select("*", F.inline("categories").alias("category_id", "category")).drop(
        "categories"
    )


def get_returned_rentals(rentals: DataFrame) -> DataFrame:
    """Filter to returned rentals and add their duration in whole ``seconds``."""
    returned = rentals.filter(F.col("return_date").isNotNull())
    return returned.withColumn(
        "seconds", elapsed_seconds(F.col("rental_date"), F.col("return_date"))
    )


def totals_per_film(
    rentals: DataFrame, inventory: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute counts or sums per rented film, pre-aggregating by inventory item to reduce the join input."""
    item_totals = rentals.groupBy("inventory_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    sum_exprs = [F.sum(name).alias(name) for name in aggregates]
    return (
        item_totals.join(inventory, "inventory_id").groupBy("film_id").agg(*sum_exprs)
    )


def with_film(
    df: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    rentals: DataFrame | None = None,
) -> DataFrame:
    """Add the ``films`` columns via ``inventory_id``, dropping rows with no matching inventory item or film.

    Films are joined to inventory first so that ``df`` is shuffled at most once. If ``df`` is the result of
    another join, pass the source ``rentals`` for skew detection.
    """
    inventory_films = skew_join(
        inventory, films, ["film_id"], spread_by=["inventory_id"]
    )
    return skew_join(df, inventory_films, ["inventory_id"], skewed_like=rentals)


def with_category_id(
    df: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    rentals: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its film via ``inventory_id`` and explode to one row per ``category_id``."""
    joined = with_film(
        df, inventory, films.select("film_id", "categories.category_id"), rentals
    )
    return joined.withColumn("category_id", F.explode("category_id"))


def with_city(rentals: DataFrame, renters: DataFrame) -> DataFrame:
    """Add the renter's ``city`` to each rental, dropping rentals with no known city."""
    cities = renters.filter(F.col("city").isNotNull()).select("customer_id", "city")
    return skew_join(rentals, cities, ["customer_id"])
