import random
import re
from collections import Counter
from functools import partial

import pytest

from tallyworks.llm import frames, line_dedup, queries
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.sources.folders import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    brute_force_clusters,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_executed_plan, collect_rows


@pytest.fixture(params=[False, True], ids=["native", "numpy"])
def remove(request):
    return partial(remove_repeated_lines, sign_in_python=request.param)


def reference_line_dedup(texts):
    lines = {
        (doc_id, line_index): line
        for doc_id, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        key: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for key, line in lines.items()
    }
    representatives = brute_force_clusters(shingle_sets, "0.8")
    return [
        "\n".join(
            line
            for line_index, line in enumerate(text.split("\n"))
            if representatives[doc_id, line_index] == (doc_id, line_index)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_line_dedup_matches_brute_force(spark, as_if_large, remove):
    rng = random.Random(8)
    footer, edited_line = generate_text(rng, 25), generate_text(rng, 50)
    lines = (
        [generate_text(rng, rng.randint(1, 60)) for _ in range(100)]
        + [footer] * 60
        + ["ok", "ok", "OK", "\U0001f600" * 9]
    )
    lines += [apply_random_edits(rng, footer, rng.randint(1, 3)) for _ in range(120)]
    lines += [edited_line := apply_random_edits(rng, edited_line, 1) for _ in range(40)]
    lines += [
        f"This entry was posted in the general forum by member {rng.getrandbits(40)}"
        for _ in range(76)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    rows = collect_sorted_by_id(remove(documents(spark, texts)))
    assert [row.kept_text for row in rows] == reference_line_dedup(texts)
    assert all(
        (row.n_lines, row.n_removed_lines) == (5, 5 - len(row.kept_text.splitlines()))
        for row in rows
    )


def test_high_recall_at_threshold_and_no_false_positives(spark, remove):
    rng = random.Random(9)
    lines = [
        "".join(rng.choices("abcdefghij中é\U0001f600", k=107)) for _ in range(1200)
    ]
    # Each line has 100 shingles and its 87-character prefix has 80, giving a Jaccard similarity of 0.8.
    texts = [f"{line}\n{line[:87]}" for line in lines[:1000]] + [
        f"{line}\n{line[:86]}" for line in lines[1000:]
    ]
    removed_counts = [
        row.n_removed_lines
        for row in collect_sorted_by_id(remove(documents(spark, texts)))
    ]
    assert sum(removed_counts[:1000]) >= 990 and not any(removed_counts[1000:])


def test_high_recall_for_short_lines(spark, remove):
    rng = random.Random(11)
    lengths = range(12, 31)
    pairs_per_length = 500
    lines = [
        "".join(rng.choices("abcdefghij中é\U0001f600", k=length))
        for length in lengths
        for _ in range(pairs_per_length)
    ]
    # The second line has at least 11 characters and drops up to 20% of the first line's shingles.
    texts = [f"{line}\n{line[: -((len(line) - 7) // 5)]}" for line in lines]
    rows = collect_sorted_by_id(remove(documents(spark, texts)))
    misses_by_length = Counter(
        len(line)
        for line, row in zip(lines, rows, strict=True)
        if not row.n_removed_lines
    )
    assert misses_by_length.total() <= 0.005 * len(lines) and all(
        count <= 0.02 * pairs_per_length for count in misses_by_length.values()
    ), misses_by_length


def test_repetitive_lines_are_compared_by_distinct_shingles(spark, remove):
    rng = random.Random(10)
    phrases = [
        "".join(rng.choices("abcdefghij", k=rng.randint(20, 400))) for _ in range(200)
    ]
    texts = [f"{phrase * 40}\n{phrase * rng.randint(3, 30)}!" for phrase in phrases]
    assert [
        row.kept_text for row in collect_sorted_by_id(remove(documents(spark, texts)))
    ] == [p * 40 for p in phrases]


def test_handles_edge_case_rows(spark, remove):
    long_text = generate_text(random.Random(1), 40_000)
    texts = [
        None,
        "",
        " \n\n",
        "a\n\na\n \nb\n",
        "c\nc",
        "c\nc",
        long_text,
        long_text + "!",
        "b\nd",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, 5, 6, None])
    )
    rows = collect_sorted_by_id(remove(docs))
    assert [(row.n_lines, row.n_removed_lines, row.kept_text) for row in rows] == [
        (0, 0, None),
        (0, 0, ""),
        (0, 0, " \n\n"),
        (3, 1, "a\n\n \nb\n"),
        (2, 1, "c"),
        (2, 1, "c"),
        (1, 0, long_text),
        (1, 1, ""),
        (2, 1, "d"),
    ]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_deduplicated_lines_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    plans = []
    line = generate_text(random.Random(12), 30)

    def spy_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", spy_materialize)
    documents(spark, [line, f"{line}!\nnew"]).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert [row.text for row in collect_sorted_by_id(result)] == [line, "new"]
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow", "".join([*plans, get_executed_plan(result)])
    )


def test_minhash_signature_is_independent_of_initial_round_count(spark, monkeypatch):
    rng = random.Random(14)
    texts = [generate_text(rng, num_words) for num_words in range(1, 80)] + [
        "é",
        "=" * 900,
        "to and fro " * 90,
    ]
    lines_df = make_df(spark, "node BIGINT, line STRING", enumerate(texts))
    signatures = []
    for samples_per_value in (1, line_dedup._THROWS_PER_VALUE, 10_000):
        monkeypatch.setattr(line_dedup, "_THROWS_PER_VALUE", samples_per_value)
        signatures.append(
            sorted(
                collect_rows(line_dedup._compute_minhash_native(lines_df, 8, 8, 3, 21))
            )
        )
    assert (
        len(signatures[0]) == len(texts)
        and signatures[0] == signatures[1] == signatures[2]
    )


def test_small_edit_to_long_line_compares_few_shingles(spark):
    line = generate_text(random.Random(15), 2000)
    pairs_df = make_df(
        spark, "of_a STRING, of_b STRING", [(line, f"{line[:5000]}#{line[5000:]}")]
    )
    row = line_dedup._with_affix_and_middle_shingles(pairs_df, 8).first()
    assert (len(row.middle_a), len(row.middle_b)) == (7, 8) and len(row.ends) < 100


@pytest.mark.parametrize("width, percent", [(8, 80), (1, 100), (3, 95)])
def test_pair_verification_matches_exact_jaccard(spark, width, percent):
    rng, pairs = random.Random(width), []

    def generate_segment():
        letters = rng.choices("abcdé\U0001f600", k=rng.choice([0, 1, 2, 7, 8, 30, 90]))
        return "".join(letters) * rng.choice([1, 1, 1, 40])

    while len(pairs) < 1500:
        prefix, suffix, middle = (
            generate_segment(),
            generate_segment(),
            generate_segment(),
        )
        a, b = (
            prefix
            + rng.choice(["", "a", generate_segment()])
            + middle
            + rng.choice(["", "b"])
            + suffix
            for _ in range(2)
        )
        if a and b and a != b:
            pairs.append((len(pairs), 0, a, b))

    def is_similar(*lines):
        x, y = (
            {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}
            for line in lines
        )
        return 100 * len(x & y) >= percent * len(x | y)

    pairs_df = make_df(spark, "a BIGINT, b BIGINT, of_a STRING, of_b STRING", pairs)
    shingle_fn = partial(line_dedup.shingle_hashes, width=width)
    linker = line_dedup._LineLinker(
        pairs_df, percent / 100, None, shingles=shingle_fn, width=width
    )
    assert sorted(collect_rows(linker._judge(pairs_df))) == [
        (a, b, is_similar(*lines)) for a, b, *lines in pairs
    ]
