import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.hash_arrays import HashArrays
from tallyworks.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from tallyworks.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import get_executed_plan

START, END = 0, 1


class ReferenceKneserNey:
    def __init__(self, texts, order):
        padded = [(START, *tokenize(text), END) for text in texts]
        counts = Counter(
            t[i : i + n]
            for t in padded
            for n in range(1, order + 1)
            for i in range(len(t) - n + 1)
        )
        del counts[(START,)]
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.order = order
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram)][adjusted_count] += 1
        self.taken = {
            n: (0, *estimate_discounts([counts_of_counts[n][k] for k in (1, 2, 3, 4)]))
            for n in range(1, order + 1)
        }
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.taken[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(word, 0),
            self.sums[context],
        )
        return (
            count
            - self.taken[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        tokens = (START, *tokenize(text), END)
        return sum(
            math.log10(
                self.probability(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            )
            for i in range(1, len(tokens))
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 200, 10])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_normalized_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_texts = (
        [generate_text(rng, rng.randint(1, 80)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + ["the same the same"] * 70
    )
    train_texts.append(generate_text(rng, 50_000))
    texts = train_texts[140:] + [
        generate_text(rng, 40),
        "never seen before",
        "x" * 100_000,
    ]
    LanguageModel.train(
        documents(spark, train_texts), str(tmp_path), order, shard_bytes=40_000
    )
    rows = collect_sorted_by_id(
        LanguageModel.load(spark, str(tmp_path)).score(
            with_conflicting_columns(documents(spark, texts))
        )
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in rows]
    )
    assert_conflicting_columns_preserved(rows)
    for context in [(), ("the",), ("the", "same"), (START, "the")]:
        vocabulary = [*reference.followers[()], "unknown word"]
        assert sum(
            reference.probability(context[: order - 1], word) for word in vocabulary
        ) == pytest.approx(1)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tmp_path):
    rng = random.Random(0)
    phrases = [generate_text(rng, 4) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(220)]
    shuffled = [" ".join(rng.sample(text.split(), 32)) for text in texts[200:]]
    model = LanguageModel.train(documents(spark, texts[:200]), str(tmp_path))
    perplexities = [
        row.perplexity
        for row in collect_sorted_by_id(
            model.score(documents(spark, texts[200:] + shuffled))
        )
    ]
    assert 10 * max(perplexities[:20]) < min(perplexities[20:])
    assert "Exchange" not in get_executed_plan(
        model.score(spark.range(1).selectExpr("string(id) AS text"))
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).isEmpty()
    row = model.score(documents(spark, ["two words"], [None])).first()
    assert (model.train_tokens, row.n_tokens, row.n_known, row.score) == (0, 3, 0, 0)


def test_hashes_differing_only_in_low_bits_do_not_collide(spark, tmp_path):
    hashes = np.array([5, 6, 9, 5, 2**64 - 1], np.uint64)
    table = HashArrays.at(spark, str(tmp_path), shards=3, width=1)
    entries = (hashes, [np.array([0.5, 2, 3, 0.5, 4])])
    assert table.write(
        spark.range(1, numPartitions=1),
        lambda rows: (entries for _ in rows),
        lambda v: [len(v)],
    ) == [4]
    lookup_keys = np.array([9, 7, 6, 5, 2**64 - 1, 2**63, 2**64 - 2], np.uint64)
    assert table.lookup(lookup_keys).ravel().tolist() == [3, 0, 2, 1, 4, 0, 0]


def test_shards_are_memory_mapped(spark, tmp_path):
    table = HashArrays.at(spark, str(tmp_path), shards=1, width=1)
    hashes = np.array([7], np.uint64)
    table.write(
        spark.range(1, numPartitions=1),
        lambda rows: ((hashes, [[1234.0]]) for _ in rows),
        lambda _: [],
    )
    assert table.lookup(hashes) == 1234
    with open(tmp_path / "0.arrow", "r+b") as file:
        file.seek(file.read().index(np.float64(1234).tobytes()))
        file.write(np.float64(5678).tobytes())
    assert table.lookup(hashes) == 5678


def test_query_trains_on_four_folds_and_scores_all_documents(spark, sample_tables):
    docs = collect_sorted_by_id(DOCUMENTS.read(spark, sample_tables))
    tokenized_docs = [[*tokenize(doc.text), END] for doc in docs]
    held_out_mask = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_tables))
    for row, tokens, is_held_out in zip(
        rows, tokenized_docs, held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected)
