"""Text quality rules: a table of thresholds, compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and must contain at least one word.
"""

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.frames import extend, let, index_range, text_of

_WHITESPACE = r"\x20\x09-\x0D"
_REPEAT_WINDOW = 3

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as is are was this by from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de du et un une est que qui dans pour pas sur au par avec en
    el los las y del se por con no una para es al su
    """.split())


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds for a metric."""

    measure: str
    least: float = -math.inf
    most: float = math.inf


DEFAULT_RULES = (
    QualityRule("words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("letterless_word_share", most=0.2),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.04),
    QualityRule("repeated_word_share", most=0.5),
    QualityRule("repeated_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)

# Maps each metric to its (numerator, denominator) counts. Plain counts have no denominator.
METRICS = {
    "words": ("n_words", None),
    "lines": ("n_lines", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def _count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram is suffixed with a tab and its position, so that sorting makes identical trigrams adjacent.
    """

    def encode_ngram(i: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, i + 1, _REPEAT_WINDOW))
        return F.concat(ngram, F.lit("\t"), i.cast("string"))

    def count_covered_words(entries: Column) -> Column:
        def ngram_at(i: Column) -> Column:
            return F.substring_index(entries[i], "\t", 1)

        def span_at(i: Column) -> Column:
            start = F.substring_index(entries[i], "\t", -1).cast("int")
            return F.sequence(start, start + (_REPEAT_WINDOW - 1))

        dups = F.filter(
            index_range(F.size(entries) - 1), lambda i: ngram_at(i) == ngram_at(i + 1)
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(dups, lambda i: F.concat(span_at(i), span_at(i + 1)))
                )
            )
        )

    return let(
        F.sort_array(
            F.transform(index_range(F.size(words) - (_REPEAT_WINDOW - 1)), encode_ngram)
        ),
        count_covered_words,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": _count(words, lambda word: ~word.rlike(r"\p{L}")),
        "n_stop_words": _count(words, lambda word: word.isin(sorted(stop_words))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count(lines, lambda line: line.rlike(r"^\s*[-*•‣▪◦]\s")),
        "n_ellipsis_lines": _count(
            lines,
            lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"),
        ),
    }


def _apply_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def flag_violation(rule: QualityRule) -> Column:
        numerator, denominator = METRICS[rule.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        return F.when(~value.between(rule.least, rule.most), F.lit(rule.measure))

    failed_rules = F.array_compact(
        F.array(*map(flag_violation, rules)).cast("array<string>")
    )
    return counts.withField("failed_rules", failed_rules).withField(
        "kept", F.size(failed_rules) == 0
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the counts used by ``METRICS``, the failing metric names as ``failed_rules``, and a ``kept`` flag.

    Each row is evaluated independently on its full text, without a shuffle. Null text is treated as empty. A ratio
    with a zero denominator violates no rule, and bounds are inclusive. Stop words are matched exactly, including
    case, so an all-uppercase text has none.
    """
    if unknown_metrics := {rule.measure for rule in rules} - METRICS.keys():
        raise ValueError(f"unknown measures: {sorted(unknown_metrics)}")
    full_text = text_of(text)
    words_and_lines = F.struct(
        F.regexp_extract_all(full_text, F.lit(f"[^{_WHITESPACE}]+"), 0).alias("words"),
        F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ).alias("lines"),
    )

    def build_counts(parts: Column) -> Column:
        counts = _compute_text_counts(
            full_text, parts["words"], parts["lines"], stop_words
        )
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return extend(
        docs,
        let(
            let(words_and_lines, build_counts),
            lambda counts: _apply_rules(counts, rules),
        ),
    )
