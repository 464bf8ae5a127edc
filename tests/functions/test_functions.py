import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.functions import aggregates, dates, numbers, text, vectors
from tests.support import make_df, collect_rows


def evaluate(spark, data_type, values, column_fn):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, f"x {data_type}", zip(values)).select(column_fn(F.col("x")))
        )
    ]


def test_strip_symbols_matches_python_regex(spark):
    # Only use characters from early Unicode versions, which Python and the JVM classify identically.
    stable_chars = (
        c
        for c in map(chr, range(0x1D800))
        if unicodedata.ucd_3_2_0.category(c) == unicodedata.category(c)
    )
    input_text = "".join(
        c for c in stable_chars if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert evaluate(spark, "STRING", [input_text], text.strip_symbols) == [
        re.sub(r"[^\w\s.,?!]", "", input_text)
    ]


def test_only_exact_null_markers_become_null(spark):
    values = [*text.NULL_MARKERS, " NA", "Null", "?", "NA,", None]
    assert evaluate(spark, "STRING", values, text.null_if_missing) == [None] * 8 + [
        " NA",
        "Null",
        "?",
        "NA,",
        None,
    ]


def test_utf16_length_counts_surrogate_pairs_as_two(spark):
    assert evaluate(spark, "STRING", ["", "é", "𝐀b", None], text.utf16_length) == [
        0,
        1,
        3,
        None,
    ]


def test_row_digest_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("null", None),
        ('a","b":"', None),
    ]
    digests = collect_rows(
        make_df(spark, "a STRING, b STRING", rows + rows).select(
            text.row_digest("a", "b")
        )
    )
    assert len(set(digests)) == len(rows)


def test_number_parsers_return_null_for_invalid_input(spark):
    values = [
        "7",
        "7.0",
        "7.5",
        "-1e2",
        " 7",
        "7\n",
        "1,204",
        "Infinity",
        "9" * 38,
        "9" * 39,
    ]
    assert evaluate(spark, "STRING", values, numbers.parse_double) == [
        7,
        7,
        7.5,
        -100,
        *[None] * 4,
        1e38,
        1e39,
    ]
    assert evaluate(spark, "STRING", values, numbers.parse_whole_decimal) == [
        7,
        7,
        *[None] * 6,
        Decimal("9" * 38),
        None,
    ]


def test_bin_label_matches_pandas_cut(spark):
    ages = [0, 1, 2, 35, 36, 70, 71, 100, 101, None]
    edges = [1, 35, 70, 100]
    labels = ["a", "b", "c"]
    expected = [
        None if pd.isna(label) else label
        for label in pd.cut(pd.Series(ages), edges, labels=labels)
    ]
    assert (
        evaluate(spark, "INT", ages, lambda age: numbers.bin_label(age, edges, labels))
        == expected
    )


@pytest.mark.parametrize(
    ("edges", "labels"), [([1, 2], ["a", "b"]), ([2, 1], ["a"]), ([1], [])]
)
def test_bin_label_rejects_invalid_bins(spark, edges, labels):
    with pytest.raises(ValueError):
        numbers.bin_label(F.col("x"), edges, labels)


def test_calendar_age_borrows_days_from_birth_month(spark):
    birth_dates = [
        datetime(2004, 2, 29),
        datetime(2003, 2, 28),
        datetime(2000, 3, 15, 23),
        datetime(2025, 3, 16),
        None,
    ]
    ages_df = make_df(spark, "x TIMESTAMP_NTZ", zip(birth_dates)).select(
        *dates.calendar_age(F.col("x"), date(2025, 3, 15))
    )
    assert collect_rows(ages_df) == [
        (252, 15),
        (264, 15),
        (300, 0),
        (-1, 30),
        (None, None),
    ]


def test_elapsed_seconds_ignores_dst_and_truncates_fractions(spark):
    start = datetime(2024, 3, 10, 1, 30)
    end_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 30, 0, 900000),
        datetime(2024, 3, 10, 1, 29, 58, 500000),
    ]
    seconds = evaluate(
        spark,
        "TIMESTAMP_NTZ",
        end_times,
        lambda end: dates.elapsed_seconds(dates.timestamp_ntz_literal(start), end),
    )
    assert seconds == [3600, 7200, -1]


def test_total_duration_avoids_interval_overflow(spark):
    start = dates.timestamp_ntz_literal(datetime(2020, 1, 1))
    end = dates.timestamp_ntz_literal(datetime(2024, 1, 1))
    assert collect_rows(
        spark.range(200_000).agg(aggregates.total_duration(start, end))
    ) == [(200_000 * 1461 * 86_400,)]


def test_share_and_holds_for_all_ignore_nulls(spark):
    df = make_df(spark, "x INT", zip([1, 2, 3, 4, None]))
    x = F.col("x")
    agg_exprs = (
        aggregates.share(x > 3),
        aggregates.holds_for_all(x > 0),
        aggregates.holds_for_all(x > 1),
    )
    assert collect_rows(df.agg(*agg_exprs)) == [(0.25, True, False)]
    assert collect_rows(df.where(x > 9).agg(*agg_exprs)) == [(None, True, True)]


def test_squared_distance_handles_extreme_integers(spark):
    pairs = [([2**62, 5], [2**62 + 3, 1]), ([2**63 - 1], [-(2**63)]), ([], [])]
    distances_df = make_df(spark, "a ARRAY<BIGINT>, b ARRAY<BIGINT>", pairs).select(
        vectors.squared_distance(F.col("a"), F.col("b"))
    )
    assert collect_rows(distances_df) == [(25.0,), (2.0**128,), (0.0,)]
