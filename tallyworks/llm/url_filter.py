"""URL filtering using only built-in DataFrame functions.

Explicit rules take precedence. All other URLs are classified by a logistic regression on the hashed character
n-grams of the host and path, with the weights embedded in the query plan as a literal array.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.frames import extend, let, index_range, text_of
from tallyworks.operators.learning import fit_with_ridge

GRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> Column:
    """Extract the host and path after the first ``://``, excluding the query and fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(text_of(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.struct(
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def _ngram_hashes(parts: Column) -> Column:
    """Return the distinct n-gram hashes of the host and path. Punctuation is a word boundary; digit runs become 0."""

    def hash_ngrams(part: str, utf32: Column) -> Column:
        def hash_ngrams_of_size(n: int) -> Column:
            starts = index_range((F.length(utf32) / 4).cast("int") - n + 1)
            return F.transform(
                starts,
                lambda start: F.hash(
                    F.lit(part), F.substring(utf32, 4 * start + 1, 4 * n)
                ),
            )

        return F.concat(*map(hash_ngrams_of_size, GRAM_SIZES))

    def encode_part(part: str) -> Column:
        normalized = F.regexp_replace(
            F.lower(F.make_valid_utf8(parts[part])), "[0-9]+", "0"
        )
        return F.encode(
            F.regexp_replace(F.format_string(" %s ", normalized), r"[^\p{L}0]+", " "),
            "UTF-32",
        )

    return F.array_distinct(
        F.concat(
            *[
                let(encode_part(part), partial(hash_ngrams, part))
                for part in ("host", "path")
            ]
        )
    )


def _longest_matching_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), parts["host"]).endswith(f".{rule.host}") & parts[
            "path"
        ].startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


@dataclass(frozen=True)
class UrlFilter:
    """Logistic regression URL classifier with one weight per n-gram hash bucket."""

    weights: Sequence[float]
    intercept: float

    @classmethod
    def train(cls, labelled_df: DataFrame, n_buckets: int = 1 << 15) -> "UrlFilter":
        """Train on all rows with a non-null ``url`` and ``blocked`` label."""
        examples = labelled_df.dropna(subset=["url", "blocked"]).select(
            let(host_and_path("url"), _ngram_hashes).alias("grams"),
            F.col("blocked").cast("double").alias("label"),
        )
        if examples.select("label").distinct().count() < 2:
            raise ValueError(
                "the labelled URLs must include both blocked and allowed ones"
            )
        hashing_tf = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=n_buckets
        )
        model = fit_with_ridge(
            examples, [hashing_tf], LogisticRegression(maxIter=30)
        ).stages[-1]
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def _probability(self, parts: Column) -> Column:
        weights = F.split(
            F.lit(" ".join(f"{weight:.6g}" for weight in self.weights)), " "
        ).cast("array<double>")

        def add_weight(acc: Column, ngram_hash: Column) -> Column:
            # Matches the bucket that HashingTF assigns to an integer.
            return acc + weights[F.pmod(F.hash(ngram_hash), F.lit(len(self.weights)))]

        return 1 / (
            1
            + F.exp(
                -F.aggregate(_ngram_hashes(parts), F.lit(self.intercept), add_weight)
            )
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        url: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add ``host``, ``path``, the longest matching ``rule``, the ``verdict`` and the ``block_probability``.

        If no rule matches, a URL is blocked when its probability is at least ``threshold``. Block rules win ties
        on length. A null or malformed URL has no n-grams and gets the model's prior. Rows are classified
        independently, without a shuffle.
        """

        def build_result(parts: Column, rule: Column, probability: Column) -> Column:
            verdict = F.coalesce(
                rule["verdict"],
                F.when(probability >= threshold, "block").otherwise("allow"),
            )
            return F.struct(
                parts["host"].alias("host"),
                parts["path"].alias("path"),
                rule["name"].alias("rule"),
                verdict.alias("verdict"),
                probability.alias("block_probability"),
            )

        def classify(parts: Column) -> Column:
            return let(
                self._probability(parts),
                partial(build_result, parts, _longest_matching_rule(parts, rules)),
            )

        return extend(pages, let(host_and_path(url), classify))
