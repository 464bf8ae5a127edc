import random

import numpy as np
import pytest

from tallyworks.llm import queries, sql
from tallyworks.llm.decontamination import WuManber, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_matches_sql, make_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_contamination(text, items):
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    ids_by_ngram = {}
    for item_id, item_text in items:
        if item_words := tokenize(item_text, WORD_PATTERN):
            for i in range(max(len(item_words) - 9, 1)):
                ids_by_ngram.setdefault(tuple(item_words[i : i + 10]), set()).add(
                    item_id
                )
    for size in {len(ngram) for ngram in ids_by_ngram}:
        for i in range(len(words) - size + 1):
            if item_ids := ids_by_ngram.get(tuple(words[i : i + size])):
                matched_positions.update(range(i, i + size))
                matched_ids.update(item_ids)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


def benchmark(spark, items):
    return make_df(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    words = rng.integers(2, size=3000)
    patterns = np.unique(rng.integers(2, size=(4, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(words, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.stack(WuManber(patterns).search(words), axis=1).tolist()) == expected
    )


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(1000, size=(500, 10))).stops(
                rng.integers(1000, size=100_000)
            )
        )
        < 2000
    )


@pytest.mark.parametrize("block_bytes", [1 << 22, 400])
def test_contamination_matches_reference_across_block_sizes(spark, block_bytes):
    rng = random.Random(5)
    long_texts = [generate_text(rng, size) for size in (10, 11, 25, 40, 12)]
    items = [
        (2, long_texts[0]),
        (10, long_texts[0]),
        (10, long_texts[1]),
        (3, long_texts[2]),
        (3, long_texts[2]),
        (4, long_texts[3]),
        (None, long_texts[4]),
    ]
    items += [
        (5, "Zebra"),
        (6, "red, GREEN; blue"),
        (7, None),
        (8, "?!"),
        (9, "ha " * 12),
        (11, "ÉCOLE"),
    ]
    words = long_texts[0].split()
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, 30) + " " + item.replace(" ", ",\n") for item in long_texts
    ]
    texts += [
        " ".join(words[:5]),
        " ".join(words[5:]),
        " ".join(words[1:]),
        "zebras zebra",
        "Red green-blue",
        "red green",
    ]
    texts += [
        "ha " * 9,
        "ha " * 700,
        generate_text(rng, 100_000) + " " + " ".join(long_texts[3].split()[7:18]),
        "école",
        "école",
    ]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS hit_words"
    )
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark(spark, items), block_bytes=block_bytes)
    )
    actual = [
        (row.n_words, row.hit_words, row.item_ids, row.contaminated) for row in rows
    ]
    assert actual == [reference_contamination(text, items) for text in texts]
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "word")])
    ).isEmpty()
    rows = find_contamination(
        documents(spark, ["word", "word"], [None, None]), benchmark(spark, [])
    ).collect()
    assert [row[2:] for row in rows] == [(1, [], [], False)] * 2


def test_benchmark_overlap_query_matches_sql(spark, sample_tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_tables),
        sample_tables,
        sql.BENCHMARK_OVERLAP,
    )
