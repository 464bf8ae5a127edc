from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.plans.rentals import queries, recommendations, sql
from tallyworks.plans.rentals.recommendations import hit_rate, recommend
from tallyworks.plans.rentals.tables import FILMS, INVENTORY, RENTALS, RentalTables
from tallyworks.sources.folders import materialize
from tests.support import assert_rows, make_partial_df, collect_rows, run_sql

# A small normalized database of synthetic test data.
NORMALIZED_ROWS = {
    "actor (actor_id INT, first_name VARCHAR(9), last_name VARCHAR(9))": "(1, 'Al', 'Bo'), (2, 'Al', 'Bo')",
    "address (address_id INT, city_id SMALLINT)": "(1, 1), (2, 2)",
    "category (category_id INT, name VARCHAR(9))": "(3, 'Children'), (4, 'Unused')",
    "city (city_id INT, city VARCHAR(9))": "(1, 'al-Town'), (2, 'Other')",
    "customer (customer_id INT, address_id INT, active INT)": "(1, 1, 0), (2, 2, 1)",
    "film (film_id INT, title VARCHAR(9), rental_duration SMALLINT, rental_rate DECIMAL(4,2))": (
        "(1, 'One', 3, 0.99), (2, 'Two', 4, 2.99)"
    ),
    "film_actor (actor_id INT, film_id INT)": "(1, 1), (1, 2), (2, 1)",
    "film_category (film_id INT, category_id INT)": "(1, 3)",
    "inventory (inventory_id INT, film_id INT, store_id INT)": "(1, 1, 1)",
    "payment (rental_id INT, amount DECIMAL(5,2))": "(1, 1.5), (1, 1.5)",
    "rental (rental_id INT, rental_date TIMESTAMP, inventory_id INT, customer_id INT, return_date TIMESTAMP)": (
        "(1, '2024-01-01 10:00:00', 1, 1, '2024-01-01 11:00:00'), (2, '2024-01-02 10:00:00', 1, 1, NULL)"
    ),
}


def test_customer_reach_approximates_exact_counts(spark, sample_tables):
    exact = {
        (category, month): rest
        for category, month, *rest in run_sql(sample_tables, sql.EXACT_CUSTOMER_REACH)[
            1
        ]
    }
    estimated = collect_rows(queries.customer_reach(spark, sample_tables))
    assert len(estimated) == len(exact)
    for category, month, rental_count, estimate in estimated:
        assert rental_count == exact[category, month][0]
        assert estimate == pytest.approx(exact[category, month][1], rel=0.05, abs=2)


@pytest.mark.parametrize("order", [1, -1])
def test_recommend_scores_all_film_categories_regardless_of_order(spark, order):
    catalog = {1: [7], 2: [8], 3: [8, 7][::order], 4: [9]}
    films = make_partial_df(
        spark,
        FILMS,
        "film_id categories",
        [(f, [(c, "") for c in cs]) for f, cs in catalog.items()],
    )
    inventory = make_partial_df(
        spark, INVENTORY, "inventory_id film_id", [(film, film) for film in catalog]
    )
    rentals = make_partial_df(spark, RENTALS, "customer_id inventory_id", [(1, 1)])
    # Category 7 has a 50% overall share. After one rental from it, its lift is 1.25, versus 0.75 for the others.
    expected = [(1, 1, 3, 0.2), (1, 2, 2, 0.15), (1, 3, 4, 0.15)]
    assert_rows(recommend(rentals, inventory, films, loyalty=0.5), expected)


def test_top_recommendation_need_not_rank_first_in_any_category(spark):
    # Customer 0 rented from categories 7 and 8. Film 3 is in both, ranked below films 10-19 and 20-29 respectively.
    catalog = {1: [7], 2: [8], 3: [7, 8]} | {
        film: [min(6 + film // 10, 9)] for film in range(10, 45)
    }
    rented = [
        film
        for film, categories in catalog.items()
        if film > 2
        for _ in range(7 if 9 in categories else 3)
    ] + [3] * 3
    films = make_partial_df(
        spark,
        FILMS,
        "film_id categories",
        [(f, [(c, "") for c in cs]) for f, cs in catalog.items()],
    )
    inventory = make_partial_df(
        spark, INVENTORY, "inventory_id film_id", [(film, film) for film in catalog]
    )
    rentals = make_partial_df(
        spark,
        RENTALS,
        "customer_id inventory_id",
        [(0, 1), (0, 2), *enumerate(rented, 1)],
    )
    top_rows = sorted(
        row[:3]
        for row in collect_rows(recommend(rentals, inventory, films, k=1, loyalty=0.5))
    )
    assert top_rows[0] == (0, 1, 3)
    full_ranking = recommend(rentals, inventory, films, k=len(catalog), loyalty=0.5)
    assert top_rows == sorted(
        row[:3] for row in collect_rows(full_ranking.filter("place = 1"))
    )


def _make_rental_tables(spark):
    """Build rentals, inventory and 60 films with up to three categories each. Customer 1 rented nearly every film."""
    catalog = {film: {film % 3, film % 4, film % 5} for film in range(60)}
    rental_rows = [
        (customer, film)
        for customer in range(1, 30)
        for film in range(customer % 7, 56, customer)
    ]
    return (
        make_partial_df(spark, RENTALS, "customer_id inventory_id", rental_rows),
        make_partial_df(
            spark, INVENTORY, "inventory_id film_id", [(film, film) for film in catalog]
        ),
        make_partial_df(
            spark,
            FILMS,
            "film_id categories",
            [(f, [(c, "") for c in cs]) for f, cs in catalog.items()],
        ),
    )


def _find_broadcast_plans(node):
    if node.nodeName() == "BroadcastExchange":
        yield node.toString()
    for child_index in range(node.children().size()):
        yield from _find_broadcast_plans(node.children().apply(child_index))


def test_candidates_are_not_broadcast_even_with_few_customers(spark, monkeypatch):
    broadcasts = []
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def record_broadcasts(df):
        plan = df._jdf.queryExecution().executedPlan()
        broadcasts.extend(
            _find_broadcast_plans(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", record_broadcasts)
    assert recommend(*_make_rental_tables(spark), k=2, loyalty=0.5).count() == 29 * 2
    assert broadcasts and not [plan for plan in broadcasts if "explode(seen" in plan]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_recommend_finds_films_outside_broadcast_top_entries(spark, monkeypatch):
    full_ranking = recommend(*_make_rental_tables(spark), k=60, loyalty=0.5)
    monkeypatch.setattr(recommendations, "TOP_ENTRIES", 12)
    assert_rows(
        recommend(*_make_rental_tables(spark), k=3, loyalty=0.5),
        collect_rows(full_ranking.filter("place <= 3")),
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_tables):
    tables = RentalTables.read(spark, sample_tables)
    is_train = F.year("rental_date") < 2024

    def evaluate_hit_rate(loyalty):
        recommended_df = recommend(
            tables.rentals.filter(is_train),
            tables.inventory,
            tables.films,
            loyalty=loyalty,
        )
        return hit_rate(
            recommended_df, tables.rentals.filter(~is_train), tables.inventory
        )

    assert evaluate_hit_rate(loyalty=None) > evaluate_hit_rate(loyalty=0.0) + 0.05
