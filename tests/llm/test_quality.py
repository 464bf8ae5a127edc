import random
import re
from collections import Counter

import pytest

from tallyworks.llm import queries
from tallyworks.llm.quality import QualityRule, apply_rules
from tallyworks.llm.tables import DOCUMENTS
from tallyworks.sources.tables import read_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c\x00 a b c",
        "x\nx\nx \n\n\nx",
        generate_text(rng, 100_000),
    ]
    texts += [
        "".join(rng.choices(["a", "A", "\x01", "#", " ", " ", "\n", "\r", "é"], k=150))
        for _ in range(60)
    ]
    rows = collect_sorted_by_id(
        apply_rules(with_conflicting_columns(documents(spark, texts)))
    )
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ]
    assert counts == [reference_quality_counts(text or "") for text in texts]
    assert_conflicting_columns_preserved(rows)


def test_each_quality_issue_fails_expected_rules(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 12) for _ in range(10)]
    valid_text = "\n".join(lines)
    cases = {
        valid_text: [],
        None: ["words"],
        lines[0]: ["words"],
        valid_text + " x#" * 2 + "#" * 20: ["symbols_per_word"],
        valid_text.upper(): ["capital_share", "stop_word_share"],
        valid_text + " " + valid_text: ["repeated_word_share"],
        valid_text + "\nagain" * 14: ["repeated_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
        valid_text + " " + "x" * 2000: ["mean_word_length"],
        valid_text
        + "".join(f" {number}" for number in range(1000, 1040)): [
            "letterless_word_share"
        ],
    }
    rows = collect_sorted_by_id(apply_rules(documents(spark, cases)))
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_bounds_are_inclusive_and_output_overwrites_existing_columns(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"]).selectExpr(
        "*", "'old' AS kept"
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(apply_rules(docs, [QualityRule("words", 2, 3)]))
    ] == [False, True, True, False]
    assert all(row.kept for row in apply_rules(docs, []).collect())
    assert apply_rules(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="unknown measures"):
        apply_rules(docs, [QualityRule("charm", 1)])


def test_quality_filter_is_single_pass_without_shuffle_or_udfs(spark, sample_tables):
    plan = get_executed_plan(
        apply_rules(DOCUMENTS.read(spark, sample_tables))
        .filter("kept")
        .select("doc_id")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("sort_array") == 1


def test_default_rules_agree_with_labels(spark, sample_tables):
    quality_df = queries.quality_verdicts(spark, sample_tables).filter("n_words >= 50")
    labelled_df = quality_df.join(
        read_parquet(spark, sample_tables, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
