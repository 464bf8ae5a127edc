"""Denormalize a rental database into the five tables used by the reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import conform_to_schema
from tallyworks.operators.joins import skew_join
from tallyworks.plans.rentals.tables import (
    FILM_ACTORS,
    FILMS,
    INVENTORY,
    RENTALS,
    RENTERS,
    RentalTables,
)

# Required source tables, each mapped to the column used to partition reads.
NORMALIZED_TABLES = {
    "actor": "actor_id",
    "address": "address_id",
    "category": "category_id",
    "city": "city_id",
    "customer": "customer_id",
    "film": "film_id",
    "film_actor": "film_id",
    "film_category": "film_id",
    "inventory": "inventory_id",
    "payment": "rental_id",
    "rental": "rental_id",
}


def _denormalize_films(
    film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    lookup = category.select("category_id", "name")
    joined = skew_join(
        film_category.select("film_id", "category_id"), lookup, ["category_id"]
    )
    category_arrays = joined.groupBy("film_id").agg(
        F.sort_array(F.collect_set(F.struct(*lookup.columns))).alias("categories")
    )
    return film.join(category_arrays, "film_id", "left").withColumn(
        "categories", F.coalesce("categories", F.array())
    )


def _denormalize_renters(
    customer: DataFrame, address: DataFrame, city: DataFrame
) -> DataFrame:
    address_cities = skew_join(
        address.select("address_id", "city_id"),
        city.select("city_id", "city"),
        ["city_id"],
        "left",
    )
    return skew_join(
        customer.select("customer_id", "address_id", "active"),
        address_cities,
        ["address_id"],
        "left",
    )


def _denormalize_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Add a ``payments`` array holding each rental's payment total, or an empty array if it has no payments."""
    payment_totals = payment.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    return rental.join(payment_totals, "rental_id", "left").withColumn(
        "payments", F.array_compact(F.array("paid"))
    )


def denormalize(tables: Mapping[str, DataFrame]) -> RentalTables:
    """Join lookup, bridge and payment tables to the main tables. Requires every table in ``NORMALIZED_TABLES``."""
    film_actors = skew_join(
        tables["film_actor"].select("actor_id", "film_id"),
        tables["actor"].select("actor_id", "first_name", "last_name"),
        ["actor_id"],
    )
    return RentalTables(
        films=conform_to_schema(
            _denormalize_films(
                tables["film"], tables["film_category"], tables["category"]
            ),
            FILMS.schema,
        ),
        film_actors=conform_to_schema(film_actors, FILM_ACTORS.schema),
        inventory=conform_to_schema(tables["inventory"], INVENTORY.schema),
        renters=conform_to_schema(
            _denormalize_renters(tables["customer"], tables["address"], tables["city"]),
            RENTERS.schema,
        ),
        rentals=conform_to_schema(
            _denormalize_rentals(tables["rental"], tables["payment"]), RENTALS.schema
        ),
    )
