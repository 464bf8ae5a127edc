import hashlib
import random
import re
from collections import Counter

import pytest

from tallyworks.llm import queries
from tallyworks.llm.repeated_spans import remove_repeated_spans
from tallyworks.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def reference_span_removal(texts, length):
    """Yield each text's removed spans and remaining bytes by counting all sliding byte windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes


def cuts(rows):
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    ]


@pytest.mark.parametrize("length", [16, 50, 400])
def test_span_removal_matches_reference(spark, as_if_large, length):
    rng = random.Random(length)

    def random_string(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    texts = list(EDGE_CASE_TEXTS)
    for size in [
        length - 2,
        length - 1,
        length,
        length + 1,
        length + 9,
        3 * length,
    ] * 6:
        passage = random_string(size)
        texts += [
            random_string(rng.choice([0, 1, 70, length]))
            + passage
            + random_string(rng.choice([0, 1, 70]))
            for _ in range(2)
        ]
    original = generate_text(rng, length)
    shared_span = random_string(length + 20)
    texts += [apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(12)]
    texts += [random_string(30) + shared_span + random_string(30) for _ in range(150)]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "ab" * length,
        "é" * length + random_string(9),
        "the " * (length // 4 + 1),
    ]
    texts += [
        (repeated_span := random_string(length)) + random_string(5) + repeated_span,
        *["".join(rng.choices("01", k=900)) for _ in range(5)],
    ]
    texts += [
        original[:length] + random_string(6000) + original,
        *[random_string(length + 5)] * 3,
        *[random_string(length - 1)] * 2,
    ]
    result = remove_repeated_spans(documents(spark, texts), length, piece_bytes=1000)
    assert cuts(collect_sorted_by_id(result)) == list(
        reference_span_removal(texts, length)
    )


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    rng = random.Random(3)
    a = generate_text(rng, 100)
    b = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    texts = [a, a, long_text + b, "ä" + b, "Ĥ" + b]
    ids = [1, 1, 2, 3, None]
    rows = collect_sorted_by_id(
        remove_repeated_spans(with_conflicting_columns(documents(spark, texts, ids)))
    )
    assert cuts(rows) == list(reference_span_removal(texts, 400))
    assert [row.kept_text for row in rows] == ["", "", long_text, "�", "�"]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_repeated_passages_query_hashes_remaining_bytes(spark, sample_tables):
    texts = [
        doc.text for doc in collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, reference_span_removal(texts, 400))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, sample_tables))
    ] == expected
