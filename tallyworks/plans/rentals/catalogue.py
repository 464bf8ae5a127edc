"""Reports on films, categories and actors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import sum_amounts
from tallyworks.operators.components import components_by_shared_group
from tallyworks.operators.joins import count_children, skew_join
from tallyworks.operators.percentiles import describe
from tallyworks.operators.ranking import top_k, top_k_with_ties
from tallyworks.operators.sketches import distinct_rollup
from tallyworks.plans.rentals.tables import (
    explode_categories,
    get_returned_rentals,
    totals_per_film,
    with_category_id,
)

# Grouping keys for actors and categories. Grouping by name alone merges distinct ids that share a name.
ACTOR_KEYS = ("actor_id", "first_name", "last_name")
ACTOR_NAME_KEYS = ("first_name", "last_name")
CATEGORY_KEYS = ("category_id", "category")
CATEGORY_NAME_KEYS = ("category",)

CHILDREN_CATEGORY_ID = 3
MONEY_TYPE = "decimal(38,2)"


def total_revenue() -> Column:
    """Return an aggregate expression for the exact sum of all rental payments."""
    return F.sum(sum_amounts(F.col("payments")))


def _rental_month() -> Column:
    return month_start(F.col("rental_date")).alias("rental_month")


def _join_actors_to_films(film_actors: DataFrame, films: DataFrame) -> DataFrame:
    return skew_join(film_actors, films, ["film_id"], spread_by=["actor_id"])


def _top_actors(
    film_actors: DataFrame,
    film_metrics: DataFrame,
    metric: str,
    k: int,
    by: Sequence[str],
) -> DataFrame:
    totals = (
        _join_actors_to_films(film_actors, film_metrics)
        .groupBy(*by)
        .agg(F.sum(metric).alias(metric))
    )
    return top_k(totals, [F.desc(metric), *by], k)


def _top_category(films: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    totals = (
        explode_categories(films)
        .groupBy(*by)
        .agg(F.sum(metric).cast(MONEY_TYPE).alias(metric))
    )
    return totals.orderBy(F.desc(metric), *by).limit(1)


def films_per_category(films: DataFrame) -> DataFrame:
    """Count films per category name, sorted by count descending."""
    counts = (
        explode_categories(films)
        .groupBy("category")
        .agg(F.count("*").alias("film_count"))
    )
    return counts.orderBy(F.desc("film_count"), "category")


def top_actors_by_rental_duration(
    film_actors: DataFrame,
    films: DataFrame,
    k: int = 10,
    by: Sequence[str] = ACTOR_KEYS,
) -> DataFrame:
    """Return the top k actors by the total allowed rental duration of their films, in days."""
    durations = films.select(
        "film_id", F.col("rental_duration").alias("total_duration")
    )
    return _top_actors(film_actors, durations, "total_duration", k, by)


def top_actors_by_rentals(
    film_actors: DataFrame,
    inventory: DataFrame,
    rentals: DataFrame,
    k: int = 10,
    by: Sequence[str] = ACTOR_KEYS,
) -> DataFrame:
    """Return the top k actors by the total rental count of their films."""
    counts = totals_per_film(rentals, inventory, {"rental_count": F.count("*")})
    return _top_actors(film_actors, counts, "rental_count", k, by)


def top_category_by_rental_rate(
    films: DataFrame, by: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Return the category with the highest total rental rate."""
    return _top_category(
        films.withColumnRenamed("rental_rate", "total_rate"), "total_rate", by
    )


def top_category_by_payments(
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    by: Sequence[str] = CATEGORY_KEYS,
) -> DataFrame:
    """Return the category with the highest revenue."""
    film_revenue = totals_per_film(rentals, inventory, {"total_paid": total_revenue()})
    return _top_category(film_revenue.join(films, "film_id"), "total_paid", by)


def films_not_in_inventory(films: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return films with no copies in inventory, sorted by title."""
    stocked_ids = inventory.select("film_id").distinct()
    return (
        films.select("film_id", "title")
        .join(stocked_ids, "film_id", "anti")
        .orderBy("title", "film_id")
    )


def top_actors_in_category(
    film_actors: DataFrame,
    films: DataFrame,
    category_id: int = CHILDREN_CATEGORY_ID,
    k: int = 3,
    dense: bool = False,
    by: Sequence[str] = ACTOR_KEYS,
) -> DataFrame:
    """Return a category's top k actors by film count, including ties. Set ``dense`` to use dense ranking."""
    category_films = films.filter(
        F.array_contains("categories.category_id", category_id)
    ).select("film_id")
    counts = (
        _join_actors_to_films(film_actors, category_films)
        .groupBy(*by)
        .agg(F.count("*").alias("film_count"))
    )
    return top_k_with_ties(counts, "film_count", k, dense=dense)


def top_actor_counts_per_category(
    film_actors: DataFrame, films: DataFrame, k: int = 3
) -> DataFrame:
    """Return the actors in each category's top k dense ranks by film count."""
    roles = _join_actors_to_films(
        film_actors, films.select("film_id", "categories.category_id")
    )
    counts = (
        roles.withColumn("category_id", F.explode("category_id"))
        .groupBy("category_id", *ACTOR_KEYS)
        .agg(F.count("*").alias("film_count"))
    )
    top_actors = top_k_with_ties(counts, "film_count", k, ["category_id"], dense=True)
    return top_actors.select("category_id", "place", *ACTOR_KEYS, "film_count")


def costar_groups(film_actors: DataFrame) -> DataFrame:
    """Find the connected components of the co-star graph, each identified by its minimum actor id."""
    return components_by_shared_group(film_actors, "actor_id", "film_id").toDF(
        "actor_id", "group_id", "group_size"
    )


def stock_and_use(
    films: DataFrame, inventory: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Return each film's revenue and its counts of copies, never-rented copies, rentals and open rentals."""
    rental_aggs = {
        "rental_count": F.count("*"),
        "open_count": F.count_if(F.col("return_date").isNull()),
        "total_paid": total_revenue(),
    }
    copy_metrics = count_children(inventory, rentals, ["inventory_id"], rental_aggs)
    film_aggs = {
        "copies": F.count("*"),
        "idle_copies": F.count_if(F.col("rental_count") == 0),
        **{name: F.sum(name) for name in rental_aggs},
    }
    return count_children(
        films.select("film_id", "title"), copy_metrics, ["film_id"], film_aggs
    )


def rental_length_by_category(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Compute per-category duration statistics for returned rentals, in seconds, with exact quartiles."""
    durations = get_returned_rentals(rentals).select("inventory_id", "seconds")
    stats = describe(
        with_category_id(durations, inventory, films), "seconds", ["category_id"]
    )
    return stats.withColumnsRenamed(
        {name: f"{name}_seconds" for name in ("mean", "std", "min", "max")}
    )


def category_month_revenue(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Return rental count and revenue for every category in every month with rentals, including empty pairs."""
    with_month = rentals.select(
        "inventory_id", _rental_month(), sum_amounts(F.col("payments")).alias("paid")
    )
    # The list size is bounded by the number of calendar months, regardless of rental volume.
    months = (
        with_month.select("rental_month")
        .distinct()
        .agg(F.collect_list("rental_month"))
        .scalar()
    )
    categories = films.select(
        F.explode("categories.category_id").alias("category_id")
    ).distinct()
    grid = categories.withColumn("months", months).select(
        "category_id", F.explode("months").alias("rental_month")
    )
    aggs = {"rental_count": F.count("*"), "total_paid": F.sum("paid")}
    return count_children(
        grid,
        with_category_id(with_month, inventory, films),
        ["category_id", "rental_month"],
        aggs,
    )


def customer_reach(
    rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Count rentals and approximate distinct customers by category and month; category totals have a null month."""
    with_month = rentals.select("inventory_id", "customer_id", _rental_month())
    reach = distinct_rollup(
        with_category_id(with_month, inventory, films),
        ["category_id"],
        "rental_month",
        "customer_id",
    )
    return reach.withColumnsRenamed(
        {"count": "rental_count", "estimate": "customer_estimate"}
    )
