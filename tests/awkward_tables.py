"""Small synthetic test tables covering edge cases: ties, nulls, boundary values and special characters."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyworks.plans.apps.tables import FIELD_TYPES

MAX_LONG = 2**63 - 1

TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "nan",
        " NA",
        "-",
        "?",
        "#1",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
    ),
    *(
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "<b>&amp;</b>",
        "]]>",
        "\x01",
        "\x85",
        " ",
        "﻿",
        "￿",
    ),
    *("ok", "😀", "é", "Дом", "𝐀𝐁", "𝐀𝐁c", "five5", "x_y.z!?"),
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        "N/A",
        "0",
        "0.00",
        "-0",
        "7",
        "7.0",
        "007",
        "7.5",
        "-1",
        "1e5",
        "1E+99",
        "1e100",
        ".5",
        "5.",
    ),
    *(
        "+5",
        " 5",
        "5\n",
        "1,204",
        "Free",
        "Infinity",
        "١٢",
        "9" * 18,
        "9" * 19,
        "9" * 38,
        "9" * 39,
    ),
]
TIME_TEXTS = [
    *(
        None,
        "NA",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-12-19 00:00:00",
        "2024-12-19 23:59:59",
    ),
    *(
        "2024-02-29 12:00:00",
        "2023-02-29 12:00:00",
        "2024-12-19 24:00:00",
        "2024-12-19 10:00:60",
        "2024-12-19",
    ),
    *(
        "2024-12-19T10:00:00",
        "2024-12-19 10:00:00\n",
        "2024-1-9 1:00:00",
        "0000-01-01 00:00:00",
        "19/12/2024",
    ),
]
BIRTHDAYS = [
    *(
        datetime(2004, 2, 29),
        datetime(2003, 2, 28),
        datetime(2003, 1, 31),
        datetime(2000, 3, 15, 23, 59, 59, 999999),
    ),
    *(
        datetime(2000, 3, 16),
        datetime(2006, 4, 2, 2, 30),
        datetime(1899, 12, 31, 0, 0, 0, 1),
        datetime(2031, 12, 31),
    ),
]
FILE_DATES = [date(2024, 12, day) for day in (1, 14, 15, 19, 20, 28)]


def _generate_rooms(rng: Random) -> list[tuple]:
    names = [
        *TEXTS,
        "Guest suite",
        "Guest suite",
        "guest suite",
        "Guest suite ",
        "🏠" * 30,
        "x" * 31,
        "Twin",
        "Twin",
    ]
    return [
        *enumerate(names),
        (None, "No id"),
        (None, "No id"),
        (70, "Two"),
        (70, "Names"),
        (MAX_LONG, "Last"),
    ]


def _generate_students(rng: Random) -> list[tuple]:
    def maybe_pick_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    return [
        (
            maybe_pick_edge_case([None, 1, -MAX_LONG], student_id),
            maybe_pick_edge_case(["x" * 101, "😀" * 100], rng.choice(TEXTS)),
            maybe_pick_edge_case([None, 70, 999, MAX_LONG], rng.randrange(44)),
            maybe_pick_edge_case([None, "", "m", "Male", "⚧"], rng.choice("MF")),
            maybe_pick_edge_case([None], rng.choice(BIRTHDAYS)),
        )
        for student_id in range(240)
    ]


def _generate_films(rng: Random) -> list[tuple]:
    categories = [
        {"category_id": category_id, "name": name}
        for category_id, name in enumerate(["Drama", "Drama", "", "Children"])
    ]
    rates = [None, Decimal("0.99"), Decimal("9999999999999999.99")]
    films = [
        (
            film_id,
            rng.choice(TEXTS[1:]),
            rng.choice([None, 0, 3, 3, 50_000]),
            rng.choice(rates),
            rng.sample(categories, rng.randrange(4)),
        )
        for film_id in range(30)
    ]
    return [
        *films,
        (40, "Never stocked", None, None, [{"category_id": 9, "name": "Unrated"}]),
    ]


def _generate_film_actors(rng: Random) -> list[tuple]:
    actor_film_pairs = {(rng.randrange(-3, 40), rng.randrange(34)) for _ in range(55)}
    return [
        (actor_id, film_id, "Ab" if actor_id % 2 else "", "Cd")
        for actor_id, film_id in sorted(actor_film_pairs)
    ]


def _generate_inventory(rng: Random) -> list[tuple]:
    return [(inventory_id, rng.randrange(34)) for inventory_id in range(50)]


def _generate_renters(rng: Random) -> list[tuple]:
    cities = [None, "", "a-b", "Abc", "abc", " abc", "x-y", "x–y", "аbc"]
    return [
        (
            renter_id,
            renter_id // 2,
            rng.choice([None, 1]),
            rng.choice(cities),
            rng.choice([None, 0, 1, 1, 2]),
        )
        for renter_id in range(50)
    ]


def _generate_rentals(rng: Random) -> list[tuple]:
    start_times = [
        datetime(2024, 3, 8, 2, 30),
        datetime(2024, 6, 28),
        datetime(2023, 12, 29, 23, 59, 59, 500000),
    ]
    durations = [
        timedelta(seconds=s)
        for s in (0, -1.5, 0.9, 86_400, 3 * 86_400, 3 * 86_400 + 0.000001, 40_000_000)
    ]
    amounts = [
        Decimal("2.49"),
        Decimal("-2.49"),
        Decimal("0.00"),
        Decimal("9999999999999999.99"),
    ]
    rentals = []
    for rental_id in [*range(160), -MAX_LONG, 10**15, MAX_LONG]:
        start = rng.choice(start_times) + timedelta(days=rng.randrange(5))
        end = start + rng.choice(durations) if rng.random() < 0.8 else None
        payments = rng.choices(amounts, [9, 2, 2, 1], k=rng.randrange(3))
        rentals.append(
            (
                rental_id,
                start,
                rng.randrange(54),
                rng.choice([1, rng.randrange(54)]),
                end,
                payments,
            )
        )
    return rentals


def _generate_census(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = [
        (
            person_id,
            choice([None, -1, 0, 1, 2, 20, 35, 36, 70, 71, 100, 101]),
            choice(TEXTS),
            choice([None, 2**31 - 1]),
            choice(TEXTS),
            choice([None, 1, 10, 11, 16]),
            choice([None, "Married-civ", "Never-married", " Married", "married"]),
            choice([None, "?", "NA", "Sales", "Crafts", "Farming"]),
            choice(TEXTS),
            choice([None, "NA", "Asian-Pac-Islander", "Other"]),
            choice([None, "Male", "Female", "male"]),
            choice([None, 0, -5, 2**31 - 1]),
            0,
            choice([None, 6, 40, 99]),
            choice([None, "", "?", "United-States"]),
            choice([None, ">50K", "<=50K", ">50K."]),
        )
        for person_id in range(-10, 110)
    ]
    return [
        *rows,
        (200, *[None] * 8, "Ageless", *[None] * 6),
        (201, 30, *[None] * 7, "Alone", *[None] * 6),
    ]


def _generate_reviews(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = [
        (
            choice([None, "-", "NA", "r1", "r1 ", "R1", f"r{i}"]),
            choice(TEXTS),
            choice(TEXTS),
            choice([None, 0, 1, 5, 9]),
            choice([None, 0, 7, MAX_LONG]),
            choice([None, "", "1.0"]),
            choice(TIME_TEXTS),
            choice(TEXTS),
        )
        for i in range(120)
    ]
    rows += (
        [(None,) * 8] * 3
        + [("", "NA", "n/a", None, None, "NULL", "NaN", "")]
        + rows[:20]
    )
    return [(*row, choice(FILE_DATES)) for row in rows]


def _generate_apps(rng: Random) -> list[tuple]:
    value_pools = [
        TEXTS if data_type == "STRING" else NUMBER_TEXTS
        for data_type in FIELD_TYPES.values()
    ]
    value_pools[list(FIELD_TYPES).index("primary_genre")] = [
        None,
        "NA",
        "Games",
        "games",
        "Trips",
    ]
    value_pools[list(FIELD_TYPES).index("age_rating")] = ["4", "-12", "NA"]
    value_pools[list(FIELD_TYPES).index("languages")] = [None, ""]
    rows = [tuple(map(rng.choice, value_pools)) for _ in range(200)]
    return [
        (*row, rng.choice(FILE_DATES))
        for row in rows + rows[:30] + [(None,) * 19, ("",) * 19] * 2
    ]


def _generate_series_points(rng: Random) -> list[tuple]:
    series = [
        [0],
        [61],
        [60, 60],
        [0, 100],
        [50, 70, 70],
        [3, 8, 8, 5],
        [5, 8, 3, 8],
        [3, 8, 5, 5],
        [-4, -4],
        [0, 0, -1],
    ]
    series += [[MAX_LONG, 0, -MAX_LONG - 1], [59] + [159] * 4]
    points = [
        (series_id, pos, val)
        for series_id, values in enumerate(series)
        for pos, val in enumerate(values)
    ]
    for series_id, start_pos in (
        (20, 0),
        (21, 65_500),
        (22, 2**40 - 40),
        (23, -30),
        (24, MAX_LONG - 79),
    ):
        offsets = [offset for offset in range(80) if rng.random() < 0.9 or offset == 79]
        points += [
            (series_id, start_pos + offset, rng.choice([0, 0, 0, 5, 60, 61, 10**11]))
            for offset in offsets
        ]
    return rng.sample(points, len(points))


def _generate_matrix_rows(rng: Random) -> list[tuple]:
    rows = []
    for set_id in range(24):
        base, spread = rng.choice(
            [(0, 2), (0, 2), (4_000_000_000, 3), (0, 4_000_000_000), (2**60, 5)]
        )
        for operand, row_limit in (("x", 14), ("y", 4), ("b", 4), ("other", 2)):
            for row_no in rng.sample([*range(14), 2**40], rng.randrange(row_limit)):
                width = rng.choice([0, 1, 2, 3, 3, 3, 3, 3])
                rows.append(
                    (
                        set_id,
                        operand,
                        row_no,
                        [base + rng.randint(-spread, spread) for _ in range(width)],
                    )
                )
    return rows
