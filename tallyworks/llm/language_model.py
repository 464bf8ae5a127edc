"""Perplexity under an n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Null text is treated as
empty and yields only the end token. Rows are not deduplicated, so every occurrence is counted.

N-grams are counted in one pass per order, highest first. Kneser-Ney needs continuation counts: the number of
*distinct* longer n-grams that extend an n-gram. Each occurrence of a longer n-gram with count c contributes 1/c,
so only hashes and numbers are shuffled, and no task has to collect all continuations of a word or context.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    Words,
    chain,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
)
from tallyworks.llm.frames import extend
from tallyworks.llm.hash_arrays import Entries, HashArrays
from tallyworks.llm.workers import batch_udf
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.folders import create_file, read_file
from tallyworks.sources.versions import Versions

# Column indices of an n-gram's row. ADJUSTED is the number of distinct words that precede it, or its COUNT if it
# is of the highest order or starts a text. Below the highest order, FOLLOWING sums the adjusted counts of the
# n-grams that continue it, and FOLLOWERS holds how many of those counts are 1, 2, and 3 or more.
COUNT = 0
ADJUSTED = 1
FOLLOWING = 2
FOLLOWERS = slice(3, 6)

# Default discounts for when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE, perplexity DOUBLE"


@dataclass(frozen=True)
class _Tokens:
    """Concatenated texts, each wrapped in start and end tokens. ``depth`` is the offset from the start token."""

    hashes: np.ndarray
    depth: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.split(texts)
        counts = np.diff(words.bounds)
        bounds = counts_to_offsets(counts + 2)
        hashes = np.full(bounds[-1], _END, np.uint64)
        hashes[bounds[:-1]] = _START
        hashes[concat_ranges(bounds[:-1] + 1, counts)] = words.hashes()
        return cls(hashes, concat_ranges(np.zeros_like(counts), counts + 2), bounds)

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Only valid where ``depth >= n - 1``."""
        return (
            self.hashes if n == 1 else chain(np.roll(self.grams(n - 1), 1), self.hashes)
        )


def _ngram_entries(
    batches: Iterator[pa.RecordBatch], n: int, longer: HashArrays | None
) -> Iterator[Entries]:
    """Yield the hash of each n-gram occurrence and its contribution to that n-gram's counts."""
    for texts in iter_chunks(batch.column(0) for batch in batches):
        tokens = _Tokens.of(texts)
        columns = [tokens.depth > 0] * 2
        if longer:
            rows, has_extension = longer.lookup(tokens.grams(n + 1)), tokens.depth >= n
            weight = has_extension / np.maximum(rows[:, COUNT], 1)
            bucket = np.minimum(rows[:, ADJUSTED], 3)
            columns[ADJUSTED] = np.where(has_extension, weight, columns[COUNT])
            columns += [
                np.roll(weight * stat, -1)
                for stat in (rows[:, ADJUSTED], bucket == 1, bucket == 2, bucket == 3)
            ]
        is_complete = tokens.depth >= n - 1
        yield tokens.grams(n)[is_complete], (column[is_complete] for column in columns)


def _summarize(rows: np.ndarray) -> list[int]:
    """Return the raw and adjusted count totals, then how many adjusted counts are 1, 2, 3, 4, and 5 or more."""
    count_of_counts = np.bincount(
        np.minimum(rows[:, ADJUSTED], 5).astype(np.int64), minlength=6
    )
    return [
        int(rows[:, COUNT].sum()),
        int(rows[:, ADJUSTED].sum()),
        *count_of_counts[1:].tolist(),
    ]


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for adjusted counts of 1, 2, and 3 or more from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts[:4]):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram language model with a count table and summary statistics per order, starting with unigrams."""

    tables: Sequence[HashArrays]
    summaries: Sequence[Sequence[int]]

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        folder: str,
        order: int = 3,
        text_col: str = "text",
        shard_bytes: int = 1 << 23,
    ) -> "LanguageModel":
        """Count all n-grams in the documents and publish the model as a new version in a shared folder.

        One shard is created per ``shard_bytes`` of text, and each task holds one shard in memory at a time.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs_df.sparkSession
        texts_df = docs_df.select(text_col)
        total_bytes = texts_df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        shards = max(
            math.ceil(total_bytes / shard_bytes),
            min(get_shuffle_partitions(spark), 1 + (total_bytes >> 17)),
        )
        manifest, longer = [], None
        with Versions(spark, folder).publish() as path:
            for n in range(order, 0, -1):
                name = f"order-{n}-{uuid.uuid4().hex}"
                table = HashArrays.at(
                    spark,
                    f"{path}/{name}",
                    shards,
                    FOLLOWERS.stop if longer else FOLLOWING,
                )
                summary = table.write(
                    texts_df, partial(_ngram_entries, n=n, longer=longer), _summarize
                )
                manifest.insert(
                    0,
                    {
                        "name": name,
                        "shards": shards,
                        "width": table.width,
                        "summary": summary,
                    },
                )
                longer = table.share(spark)
            create_file(spark, f"{path}/model.json", json.dumps(manifest))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the latest model version published in a folder."""
        path = Versions(spark, folder).require()
        manifest = json.loads(read_file(spark, f"{path}/model.json"))
        tables = [
            HashArrays.at(
                spark, f"{path}/{entry['name']}", entry["shards"], entry["width"]
            )
            for entry in manifest
        ]
        return cls(
            [table.share(spark) for table in tables],
            [entry["summary"] for entry in manifest],
        )

    @property
    def train_tokens(self) -> int:
        return self.summaries[0][COUNT]

    @property
    def vocabulary(self) -> int:
        return sum(self.summaries[0][2:])

    def score(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each full document's log10 probability as ``score`` and its per-token ``perplexity``, without a shuffle.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and a baseline ``unigram_score`` based on
        raw token counts with add-0.5 smoothing. All out-of-vocabulary words are treated as the same token.
        """

        @batch_udf(_SCORES_SCHEMA)
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._scores, iter_chunks(batches))

        return extend(docs_df, score_batches(text_col))

    def _probabilities(self, tokens: _Tokens, unigrams: np.ndarray) -> np.ndarray:
        _, total, n1, n2, *n3_plus = self.summaries[0]
        contexts = np.array([[0, 0, total, n1, n2, sum(n3_plus)]], np.float64)
        probability = np.full(len(unigrams), 1 / (self.vocabulary + 1))
        for n, (table, summary) in enumerate(zip(self.tables, self.summaries), 1):
            rows = table.lookup(tokens.grams(n)) if n > 1 else unigrams
            discounts = np.array([0, *estimate_discounts(summary[2:])])
            discounted_counts = (
                rows[:, ADJUSTED]
                - discounts[np.minimum(rows[:, ADJUSTED], 3).astype(np.int64)]
            )
            interpolated_counts = (
                discounted_counts
                + (contexts[:, FOLLOWERS] * discounts[1:]).sum(axis=1) * probability
            )
            has_known_context = (tokens.depth >= n - 1) & (contexts[:, FOLLOWING] > 0)
            np.divide(
                interpolated_counts,
                contexts[:, FOLLOWING],
                out=probability,
                where=has_known_context,
            )
            contexts = np.roll(rows, 1, axis=0)
        return probability

    def _scores(self, texts: pa.Array) -> pa.Array:
        tokens = _Tokens.of(texts)
        unigrams = self.tables[0].lookup(tokens.hashes)
        unigram_probs = (unigrams[:, COUNT] + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary + 1)
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(tokens.depth > 0, values, 0), tokens.bounds[:-1]
            )

        n_tokens = np.diff(tokens.bounds) - 1
        score = sum_per_text(np.log10(self._probabilities(tokens, unigrams)))
        columns = {
            "n_tokens": n_tokens,
            "n_known": sum_per_text(unigrams[:, COUNT] > 0),
            "unigram_score": sum_per_text(np.log10(unigram_probs)),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
        return pa.record_batch(columns).to_struct_array()
