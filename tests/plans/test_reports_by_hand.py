"""Test reports on small synthetic datasets against hand-written schemas and expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallyworks.plans.apps import queries as apps
from tallyworks.plans.apps.tables import APPS
from tallyworks.plans.census import queries as census
from tallyworks.plans.census.tables import CENSUS
from tallyworks.plans.rentals import queries as rentals
from tallyworks.plans.rentals.tables import (
    FILM_ACTORS,
    FILMS,
    INVENTORY,
    RENTALS,
    RENTERS,
)
from tallyworks.plans.reviews import queries as reviews
from tallyworks.plans.reviews.tables import REVIEWS
from tallyworks.plans.series import queries as series
from tallyworks.plans.series.tables import SERIES_POINTS
from tests.support import assert_rows, make_partial_df

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)
DRAMA = (1, "Drama")
CHILDREN = (3, "Children")
OTHER_DRAMA = (5, "Drama")
FIRST, SECOND, THIRD, FOURTH = (date(2024, 12, day) for day in (1, 2, 3, 4))


def write(spark, folder, table, rows, columns=None) -> str:
    make_partial_df(
        spark, table, columns or " ".join(table.schema.names), rows
    ).write.parquet(table.path(str(folder)))
    return str(folder)


def assert_table(result, expected_ddl, expected_rows):
    assert (
        result.schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    )
    assert_rows(result, expected_rows)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("shop")
    films = [
        (1, "One", 2, Decimal(3), [DRAMA, CHILDREN]),
        (2, "Two", 1, Decimal(1), [CHILDREN]),
        (3, "Three", 4, Decimal(2), [OTHER_DRAMA]),
    ]
    write(spark, folder, FILMS, films)
    film_actors = [
        (1, 1, "Al", "Bo"),
        (2, 2, "Al", "Bo"),
        (2, 3, "Al", "Bo"),
        (3, 1, "Cy", "Do"),
        (3, 3, "Cy", "Do"),
    ]
    write(spark, folder, FILM_ACTORS, film_actors)
    write(spark, folder, INVENTORY, [(10, 1), (11, 1), (20, 2)])
    write(
        spark,
        folder,
        RENTERS,
        [(1, "a-town", 1), (2, "a-town", 1), (3, "Bay-side", 1)],
        "customer_id city active",
    )
    rental_rows = [
        (1, JUNE, 10, 1, JUNE + 2 * DAY, [Decimal(5), Decimal(-1)]),
        (2, JUNE + DAY, 10, 1, JUNE + 3 * DAY + TICK, []),
        (3, JULY - TICK, 20, 1, None, [Decimal(1)]),
        (4, JULY, 10, 2, JULY + DAY, [Decimal(5)]),
        (5, JULY, 20, 3, JULY + DAY / 2, [Decimal(-1)]),
    ]
    return write(spark, folder, RENTALS, rental_rows)


def test_integrity_audit_and_stockouts_handle_overlapping_rentals(
    spark, tmp_path, as_if_large
):
    write(spark, tmp_path, FILMS, [(1,)], "film_id")
    write(spark, tmp_path, RENTERS, [(1,)], "customer_id")
    write(spark, tmp_path, INVENTORY, [(10, 1), (11, 1), (20, 2), (30, 3)])
    intervals = [
        (10, 0, 5),
        (10, 1, 5),
        (10, 2, 3),
        (10, 5, 9),
        (11, 4, 6),
        (11, 8, None),
        (11, 20, 21),
    ]
    intervals += [(20, 3, 2), (99, 0, 1)]
    rental_rows = [
        (
            rental_id,
            JUNE + start * DAY,
            inventory_id,
            1 + (inventory_id == 99),
            end and JUNE + end * DAY,
            [],
        )
        for rental_id, (inventory_id, start, end) in enumerate(intervals)
    ]
    folder = write(spark, tmp_path, RENTALS, rental_rows)
    assert_table(
        rentals.integrity_audit(spark, folder),
        "rental_id BIGINT, inventory_id BIGINT, violation STRING, other_rental_id BIGINT",
        [
            (1, 10, "copy_still_out", 0),
            (2, 10, "copy_still_out", 0),
            (6, 11, "copy_still_out", 5),
        ]
        + [(7, 20, "returned_before_rented", None), (7, 20, "unknown_film", None)]
        + [(8, 99, "unknown_copy", None), (8, 99, "unknown_customer", None)],
    )
    assert_table(
        rentals.stockouts(spark, folder),
        "film_id BIGINT, copies BIGINT, peak_out BIGINT, peak_at TIMESTAMP_NTZ, stockouts BIGINT",
        [(1, 2, 2, JUNE + 4 * DAY, 2), (2, 1, 0, None, 0), (3, 1, 0, None, 0)],
    )


def test_census_reports(spark, tmp_path):
    people = [
        (35, "Married-civ", "Male", 40, "Peru", ">50K"),
        (36, "Never-married", "Male", 20, "Peru", ">50K"),
        (70, "Married-AF", "Female", None, "Peru", None),
        (101, "married", "male", 10, "?", ">50K"),
        (71, None, "Male", 50, None, ">50K."),
    ]
    folder = write(
        spark,
        tmp_path,
        CENSUS,
        people,
        "age marital_status sex hours_per_week native_country salary",
    )
    assert_table(
        census.high_earners_by_marriage(spark, folder),
        "population STRING, married BOOLEAN, people BIGINT, high_earners BIGINT, high_share DOUBLE",
        [
            ("all", True, 2, 1, 0.5),
            ("all", False, 2, 2, 1.0),
            ("men", True, 1, 1, 1.0),
            ("men", False, 1, 1, 1.0),
        ],
    )
    assert_table(
        census.hours_by_country(spark, folder),
        "native_country STRING, high_earner BOOLEAN, people BIGINT, mean_hours DOUBLE",
        [("Peru", True, 2, 30.0), ("Peru", False, 1, None), ("?", True, 1, 10.0)],
    )
    assert_table(
        census.high_earners_by_age_group(spark, folder),
        "age_group STRING, high_earners BIGINT, is_top BOOLEAN",
        [("young", 1, True), ("adult", 1, True), ("retiree", 0, False)],
    )


def test_review_reports(spark, tmp_path):
    noon = "2024-12-01 12:00:00"
    invalid_ts = "2024-02-30 00:00:00"
    midnight = datetime(2024, 12, 1)
    rows = [
        ("a", "ok 👍", 5, 4, noon, FIRST),
        ("b", "👍", 2, None, noon, FIRST),
        ("NA", "", None, None, None, FIRST),
    ]
    rows += [("c", None, None, 1, "null", SECOND), ("d", "x", 1, 7, invalid_ts, SECOND)]
    folder = write(
        spark,
        tmp_path,
        REVIEWS,
        rows,
        "review_id content score thumbs_up_count reviewed_at file_date",
    )
    assert_table(
        reviews.most_liked(spark, folder),
        "place INT, review_id STRING, reviewed_at STRING, content STRING, thumbs_up_count BIGINT",
        [
            (1, "d", invalid_ts, "x", 7),
            (2, "a", noon, "ok ", 4),
            (3, "c", "-", "", 1),
            (4, "b", noon, "", None),
        ],
    )
    assert_table(
        reviews.thumbs_by_timestamp(spark, folder),
        "reviewed_at STRING, review_count BIGINT, mean_thumbs DOUBLE",
        [(noon, 2, 4.0), ("-", 1, 1.0), (invalid_ts, 1, 7.0)],
    )
    assert_table(
        reviews.rating_by_day(spark, folder),
        "review_day TIMESTAMP_NTZ, review_count BIGINT, mean_score DOUBLE, mean_thumbs DOUBLE",
        [(midnight, 2, 3.5, 4.0)],
    )
    assert_table(
        reviews.cleaning_audit(spark, folder),
        """file_date DATE, rows_read BIGINT, rows_dropped BIGINT, fields_filled BIGINT, contents_changed BIGINT,
        contents_emptied BIGINT, chars_removed BIGINT""",
        [(FIRST, 3, 1, 6, 2, 1, 2), (SECOND, 2, 0, 8, 0, 0, 0)],
    )


def test_most_liked_breaks_fifth_place_tie_on_cleaned_content(spark, tmp_path):
    rows = [*[("top", 9)] * 4, ("(b", 3), ("a", 3), ("c", 3), ("", 2), ("", None)]
    result = reviews.most_liked(
        spark, write(spark, tmp_path, REVIEWS, rows, "content thumbs_up_count")
    )
    assert_rows(
        result.select("place", "content"),
        [(1, "top"), (2, "top"), (3, "top"), (4, "top"), (5, "a")],
    )


def test_app_reports(spark, tmp_path):
    rows = [("x", "7", "1", "4", "Games", day) for day in (FIRST, FIRST, FOURTH)]
    rows += [
        ("x", "7.0", "0", "NA", "Games", SECOND),
        ("x", "7", "3", "1", "Games", SECOND),
    ]
    rows += [
        ("x", "7", "3.00", None, "Games", THIRD),
        ("y", "8", "Free", None, "News", THIRD),
    ]
    columns = "_id ios_app_id price_usd total_average_rating primary_genre file_date"
    folder = write(spark, tmp_path, APPS, rows, columns)
    assert_table(
        apps.genre_profile(spark, folder),
        """primary_genre STRING, listings BIGINT, app_count BIGINT, free_share DOUBLE, median_paid_price DOUBLE,
        mean_rating DOUBLE""",
        [("Games", 6, 1, 1 / 6, 1.0, 3.25), ("News", 1, 1, None, None, None)],
    )
    assert_table(
        apps.price_history(spark, folder),
        "ios_app_id DECIMAL(38,0), valid_from DATE, valid_to DATE, price_usd DOUBLE",
        [(7, FIRST, SECOND, 1.0), (7, SECOND, FOURTH, 3.0), (7, FOURTH, None, 1.0)],
    )
    assert_table(
        apps.new_rows_per_file(spark, folder),
        "file_date DATE, row_count BIGINT, distinct_count BIGINT, new_count BIGINT",
        [(FIRST, 2, 1, 1), (SECOND, 2, 2, 2), (THIRD, 2, 2, 2), (FOURTH, 1, 1, 0)],
    )


def test_compares_consecutive_series(spark, tmp_path):
    vectors = {2: [5, 8, 3, 8], 10: [3, 8, 8, 5], 11: [3, 8, 5, 5, 5]}
    points = [
        (series_id, pos, val)
        for series_id, vector in vectors.items()
        for pos, val in enumerate(vector)
    ]
    assert_table(
        series.neighbours_compared(
            spark, write(spark, tmp_path, SERIES_POINTS, points)
        ),
        "x_id BIGINT, y_id BIGINT, only_in_x BIGINT, only_in_y BIGINT, same_multiset BOOLEAN",
        [(2, 10, 0, 0, True), (10, 11, 1, 2, False)],
    )
