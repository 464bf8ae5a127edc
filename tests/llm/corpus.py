"""Synthetic text generators, test helpers and reference implementations for the LLM operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi re tu sa ne vo é ß po gri dan fel ush".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "one",
    "One  TWO\x0bthree",
    "ÉCOLE école x \U0001f600 \x00 中文",
]

# Names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "node",
    "found",
    "root",
    "bucket",
    "data",
    "line",
    "row",
    "size",
    "a.b",
    "_key",
    "start",
    "index",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in", "that"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def brute_force_clusters(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the minimum key in its connected component, using all-pairs Jaccard similarity."""
    clusters = {key: {key} for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        if (
            set_a
            and clusters[a] is not clusters[b]
            and len(set_a & set_b) >= Fraction(threshold) * len(set_a | set_b)
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {key: min(cluster) for key, cluster in clusters.items()}
